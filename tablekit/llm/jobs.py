"""Ready-made jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import bpe, decontamination, embedding_dedup, embedding_whitening, hidden_markov, language_id, simhash, source_divergence, substring_dedup, suffix_dedup, token_counts, toxicity
from tablekit.llm.batches import id_and_bytes
from tablekit.llm.sampling import fold
from tablekit.llm.tables import stored
from tablekit.sources.tables import load_table


def vocabulary_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of ids and text allow comparing corpora cheaply."""
    encoded = bpe.encode(load_table(spark, data_dir, "documents"), vocabulary_path(), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a language model trained on four fifths of them; the rest are held out."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    training = id_and_bytes(docs.where(fold("doc_id") != 1), "doc_id", "text")
    counts = stored(hidden_markov.count_words(training), "word-counts")
    found = hidden_markov.score(docs, hidden_markov.train(training, counts, least_gain=0.01), counts)
    return found.withColumn("held_out", fold("doc_id") == 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontamination.find_contamination(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def learn_toxicity(spark: SparkSession, data_dir: str) -> toxicity.FactorizationMachine:
    """Fit the toxicity model to the labelled documents outside the held-out fifth."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    return toxicity.train_toxicity(docs.where(fold("doc_id") != 0), labels.where(fold("doc_id") != 0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels are held out for evaluation."""
    found = toxicity.score_toxicity(load_table(spark, data_dir, "documents"), learn_toxicity(spark, data_dir))
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in three bits or fewer."""
    found = simhash.near_duplicates(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents are held out for evaluation."""
    docs = load_table(spark, data_dir, "documents")
    network = language_id.train_languages(docs.where(fold("doc_id") != 0))
    return language_id.identify_languages(docs, network).select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model, for sizing a training run."""
    return token_counts.count_tokens(load_table(spark, data_dir, "documents"), vocabulary_path())


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of equal label with a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicate_vectors(load_table(spark, data_dir, "embeddings")).withColumnRenamed("component", "component_id")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take out of every document the runs of 35 words that occur elsewhere too."""
    found = substring_dedup.remove_repeated_passages(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("passages.n").alias("n_words"), "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take out of every document the strings of 400 bytes that occur elsewhere too."""
    found = suffix_dedup.remove_repeated_strings(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("strings.n").alias("n_bytes"), "strings.n_removed", "strings.n_spans", F.sha2("strings.kept", 256).alias("kept_sha256"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the wording of each source is from the other sources of its language, and the terms that set it apart."""
    return source_divergence.source_divergences(load_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding.

    Entries are read as whole steps of 1/64, so sums are exact and vectors that
    differ by less count once in the fit; the shift makes all of them positive.
    """
    vectors = embedding_whitening.on_grid(load_table(spark, data_dir, "embeddings"), steps=64, shift=1_000_000)
    return embedding_whitening.whiten(vectors, most=16)
