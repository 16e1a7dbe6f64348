"""Stages that make a training corpus of raw documents.

Each stage takes ``(spark, docs, data_dir)``, works on all of ``docs`` and
returns it with the same columns, but for the last, which returns tokens.
Extra columns stay as they are, whatever their names. An empty table gives an
empty table. Rows with a null text count as empty documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import bpe, decontamination, jobs, simhash, suffix_dedup, toxicity
from tablekit.sources.tables import load_table

#: Bytes of a repeated string that is cut out: 99 of 100 passages of 50 words are longer.
REPEATED_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labelled ones, scores below one half; all of them if there are no labels."""
    return docs.where(toxicity.toxicity_of(spark, jobs.learn_toxicity(spark, data_dir), docs["text"]) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in three bits or fewer."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long strings that stand elsewhere too; other texts, white space included, stay as they are."""
    found = "strings"
    while found in docs.columns:
        found += "_"
    cut = F.col(f"{found}.n_removed") > 0
    text = F.when(cut, F.col(f"{found}.kept").cast("string")).otherwise(F.col("text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    made = suffix_dedup.remove_repeated_strings(docs, REPEATED_BYTES, result=found, whole_characters=True)
    return made.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    return decontamination.without_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    return bpe.encode(docs, jobs.vocabulary_path(), decoded=True)
