"""Repeated passages and strings against a plain count of all windows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.llm.substring_dedup import remove_repeated_passages
from tablekit.llm.suffix_dedup import remove_repeated_strings


def texts_with_copies(seed: int) -> list[str | None]:
    """Made-up texts over few words that share passages, beside odd ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bb", "ccc", "dé", "e f", "g"]) + str(rng.randrange(40))
    shared = [" ".join(word() for _ in range(rng.randrange(5, 60))) for _ in range(4)]
    found = []
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randrange(0, 30))) for _ in range(3)]
        parts.insert(rng.randrange(3), rng.choice(shared))
        found.append(rng.choice([" ", "\n", "  "]).join(parts))
    return [*found, found[0], found[0], None, None, "", " ", "x", "z" * 300, "y z " * 90, "a b c " * 50, "long " + " ".join(map(str, range(20_000)))]


def expected(items: list, window: int) -> list[tuple[list, int]]:
    """What is left of each sequence and how many runs were removed."""
    counts = Counter(tuple(x[k : k + window]) for x in items for k in range(len(x) - window + 1))
    found = []
    for x in items:
        gone = [False] * len(x)
        for k in range(len(x) - window + 1):
            if counts[tuple(x[k : k + window])] > 1:
                gone[k : k + window] = [True] * window
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found.append(([v for v, g in zip(x, gone) if not g], runs))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_words(spark, seed):
    texts = texts_with_copies(seed)
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, passages string")
    rows = {r.doc_id: r.passages for r in remove_repeated_passages(docs, 12).collect()}
    words = [(t or "").encode().split() for t in texts]
    for k, (kept, runs) in enumerate(expected(words, 12)):
        assert (rows[k].n, rows[k].n_removed, rows[k].n_spans, bytes(rows[k].kept)) == (len(words[k]), len(words[k]) - len(kept), runs, b" ".join(kept)), texts[k]


@pytest.mark.parametrize("length", [16, 37, 50, 400])
def test_bytes(spark, length):
    texts = texts_with_copies(length)[:-1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r.strings for r in remove_repeated_strings(docs, length).collect()}
    data = [(t or "").encode() for t in texts]
    for k, (kept, runs) in enumerate(expected(data, length)):
        assert (rows[k].n, rows[k].n_removed, rows[k].n_spans, bytes(rows[k].kept)) == (len(data[k]), len(data[k]) - len(kept), runs, bytes(kept)), texts[k]


def test_repeated_ids_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text + " end"), (1, "other")], "doc_id long, text string")
    rows = remove_repeated_passages(docs).select("doc_id", F.col("passages.kept").cast("string").alias("kept")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, [type(rows[0])(doc_id=i, kept=k) for i, k in [(None, ""), (None, ""), (1, "end"), (1, "other")]]))
    assert remove_repeated_strings(docs.limit(0)).count() == 0
