"""Removal of benchmark passages from training documents.

Every run of ten words of a benchmark item is a window. The windows' hashes
are broadcast in parts of a fixed size; each document's own windows are looked
up in them and hits are verified word by word. All work is done by DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.tables import stored

WINDOW = 10
#: Windows that are broadcast at once; a larger benchmark is looked up in several parts.
WINDOWS_AT_ONCE = 200_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words with A-Z as a-z, cut at every ASCII character that is no letter or digit; none for a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER), SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows ``(length, words, items, part)``; an item of fewer words, but not none, is one window."""
    items = benchmark.select(F.coalesce(benchmark[id_col].cast("string"), F.lit("")).alias("item"), words(benchmark[text_col]).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    each = items.select("item", F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - length + 1), lambda k: F.slice("w", k, length))).alias("words"))
    found = each.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return found.select(F.size("words").alias("length"), "words", "items")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row ``(id_col, text_hash, n_words, n_hit, items, contaminated)`` per row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists the items these belong to, as sorted text. Null and empty
    texts have no words. Rows that repeat an id and text each keep their row.
    """
    windows = stored(benchmark_windows(benchmark, window, item_col, item_text_col), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect()) or [window]
    parts = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    whole = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"), words(docs[text_col]).alias("w"))
    hashed = whole.select("id", "text_hash", "w", F.transform("w", lambda x: F.xxhash64(x)).alias("h"))
    # One more row than words marks the document itself, so that one without hits stays.
    starts = hashed.select("id", "text_hash", "w", "h", F.size("w").alias("n"), F.posexplode(F.concat("h", F.array(F.lit(0).cast("long")))).alias("at", "one"))
    runs = starts.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("length")) if len(lengths) > 1 else starts.withColumn("length", F.lit(lengths[0]))
    key = F.when(F.col("at") + F.col("length") <= F.col("n"), F.xxhash64(F.slice("h", F.col("at") + 1, F.col("length"))))
    found = None
    for part in range(parts):
        known = windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part) if parts > 1 else windows
        known = known.select(F.xxhash64(F.transform("words", lambda x: F.xxhash64(x))).alias("key"), F.col("length").alias("known_length"), "words", "items")
        same = (key == F.col("key")) & (F.col("length") == F.col("known_length")) & (F.slice("w", F.col("at") + 1, F.col("length")) == F.col("words"))
        marks = (F.col("at") == F.col("n")) & (F.col("length") == lengths[0]) & F.lit(part == 0)
        hits = runs.join(F.broadcast(known), same, "left").where(marks | F.col("items").isNotNull())
        hits = hits.select("id", "text_hash", "n", "at", "length", "items", marks.alias("whole"))
        found = hits if found is None else found.unionByName(hits)
    hit = F.when(~F.col("whole"), F.struct("at", "length"))
    docs_found = found.groupBy("id", "text_hash", "n").agg(
        F.count_if("whole").alias("copies"), F.array_sort(F.collect_set(hit)).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    covered = F.aggregate("hits", zero, lambda a, h: F.struct(F.greatest(a["end"], h["at"] + h["length"]).alias("end"), (a["hit"] + F.greatest(F.lit(0), h["at"] + h["length"] - F.greatest(a["end"], h["at"]))).alias("hit")), lambda a: a["hit"])
    return docs_found.select(
        F.col("id").alias(id_col), "text_hash", F.col("n").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"), "items", (F.size("hits") > 0).alias("contaminated"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window."""
    bad = find_contamination(docs, benchmark, window, id_col, text_col, **columns).where("contaminated").select(F.col(id_col).alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct()
    return docs.join(bad, docs[id_col].eqNullSafe(F.col("bad_id")) & (F.xxhash64(docs[text_col]) == F.col("bad_hash")), "left_anti")
