"""How far the wording of each source of documents departs from the other sources of its language.

Pairs of sources are compared in a cube: a task owns one cell of (block of
sources, block of sources, block of terms), receives the counts of both blocks
for these terms, and adds up its part of every pair's divergence. The parts are
then summed along the terms. No task sees a whole vocabulary or all sources.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.batches import slices
from tablekit.llm.tables import stored

SOURCES_IN_BLOCK, TERMS_IN_BLOCK = 32, 8192
#: Distinct terms that a task holds before it hands their counts on.
TERMS_AT_ONCE = 300_000
#: Shares of terms are whole numbers of billionths, found by long division in three steps of a thousand.
STEP, STEPS = 1000, 3
LOWER_OR_SPACE = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame, text_col: str = "text", language_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term in a source, and documents that hold it.

    Terms are runs of letters and non-ASCII characters with A-Z as a-z.
    Null texts, languages and sources are empty. Rows may repeat a key.
    """
    named = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(n) for c, n in ((language_col, "lang"), (source_col, "source"))), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for part, texts in slices(batches):
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                total, holders = seen.setdefault((lang, source), (Counter(), Counter()))
                held -= len(total)
                words = text.translate(LOWER_OR_SPACE).split()
                total.update(words)
                holders.update(set(words))
                held += len(total)
            if held > TERMS_AT_ONCE:
                yield from counted(seen)
                seen, held = {}, 0
        yield from counted(seen)

    def counted(seen: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, holders) in seen.items():
            terms = pa.array(list(total), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(total), pa.string()), pa.array([source] * len(total), pa.string()), terms, pa.array(list(total.values()), pa.int64()), pa.array([holders[t] for t in total], pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )

    return named.mapInArrow(run, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count, total, divide=lambda a, b: a // b):
    """One more than ``count / total`` in billionths, rounded down, without numbers much larger than ``total``."""
    found = 0
    for _ in range(STEPS):
        digit = divide(count * STEP, total)
        found, count = found * STEP + digit, count * STEP - digit * total
    return found + 1


def whole(a, b):
    """``a / b`` of two columns, rounded down."""
    return F.call_function("div", a, b)


def compare_cell(table: pa.Table) -> pa.Table:
    """The part of the divergences that the terms of one cell add, for each ordered pair of its sources."""
    sides = []
    for row in range(table.num_rows):
        members = table["members"][row].values
        totals = members.field("total").to_numpy(zero_copy_only=False) + table["vocabulary"][row].as_py()
        shares = np.repeat(share(1, np.maximum(totals, 1))[:, None], table["width"][row].as_py(), axis=1)
        if (counts := table["counts"][row].values) is not None:
            slot, at, n = (counts.field(c).to_numpy(zero_copy_only=False) for c in ("slot", "at", "n"))
            shares[slot, at] = share(n + 1, totals[slot])
        sides.append((members.field("source").to_pylist(), shares))
    found = []
    for names, shares in sides:
        others, q = sides[-1] if names is sides[0][0] else sides[0]
        for name, p in zip(names, shares):
            values = ((p - q) ** 2 // q).sum(axis=1)
            found += [(name, other, int(value)) for other, value in zip(others, values) if other != name]
    columns = list(zip(*found)) or [(), (), ()]
    lang = pa.array([table["lang"][0].as_py()] * len(found), pa.string())
    return pa.table([lang, pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())], ["lang", "source", "item", "value"])


def source_divergences(docs: DataFrame, least_docs: int = 3, most_terms: int = 200, text_col: str = "text", language_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Divergences ``(lang, source, part, item, value, rank)`` of the sources of each language.

    A language's vocabulary are the terms in at least ``least_docs`` of its
    documents. A source gives each of them the share p of its occurrences, with
    one occurrence more than counted, in billionths. The divergence of p from q
    is the sum of (p - q)^2 / q, each term rounded down. Rows of part ``pair``
    compare a source with each other one (q); rows of part ``term`` list the
    terms that a source uses more than its language does (q), up to the rank
    ``most_terms``. Ranks fall with the value, ties follow by item. Sources
    without terms take part; an empty table gives no rows.
    """
    counts = term_counts(docs, text_col, language_col, source_col)
    by_term = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"), F.collect_list(F.struct("source", "n")).alias("found"))
    kept = stored(by_term.where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("all").alias("lang_total"))
    entries = kept.select("lang", "term", "all", F.inline("found"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(F.coalesce(docs[language_col].cast("string"), F.lit("")).alias("lang"), F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source")).distinct()
    sized = groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0, ["total", "vocabulary", "lang_total"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(sized.withColumn("place", place), "sources")

    terms = _term_part(entries, groups).where(F.col("rank") <= most_terms)
    pairs = _pair_part(kept, groups)
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


def _rank():
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")


def _term_part(entries: DataFrame, groups: DataFrame) -> DataFrame:
    p = share(F.col("n") + 1, F.col("total") + F.col("vocabulary"), whole)
    q = share(F.col("all") + 1, F.col("lang_total") + F.col("vocabulary"), whole)
    shares = entries.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    return shares.select("lang", "source", F.lit("term").alias("part"), "item", whole((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value")).select("*", _rank())


def _pair_part(kept: DataFrame, groups: DataFrame) -> DataFrame:
    placed = groups.withColumn("side", F.floor(F.col("place") / SOURCES_IN_BLOCK)).withColumn("slot", F.col("place") % SOURCES_IN_BLOCK)
    blocks = F.greatest(F.ceil(F.col("vocabulary") / TERMS_IN_BLOCK), F.lit(1))
    # Every block of sources has a slice of every block of terms, so that terms which none of them uses count too.
    sides = placed.groupBy("lang", "side").agg(F.first("vocabulary").alias("vocabulary"), F.sort_array(F.collect_list(F.struct("slot", "source", "total"))).alias("members"))
    sides = sides.join(placed.groupBy("lang").agg((F.max("side") + 1).alias("sides")), "lang")
    wanted = sides.select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    in_block = kept.join(groups.select("lang", blocks.alias("blocks")).distinct(), "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
    at = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    numbered = in_block.select("lang", "block", at.alias("at"), "found")
    widths = in_block.groupBy("lang", "block").agg(F.count("*").alias("width"))
    counts = numbered.select("lang", "block", "at", F.inline("found")).join(placed.select("lang", "source", "side", "slot"), ["lang", "source"])
    counts = counts.groupBy("lang", "side", "block").agg(F.collect_list(F.struct("slot", "at", "n")).alias("counts"))
    cut = wanted.join(widths, ["lang", "block"], "left").join(counts, ["lang", "side", "block"], "left").fillna(0, ["width"])
    cell = F.transform(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1), lambda other: F.struct(F.least("side", other).alias("low"), F.greatest("side", other).alias("high")))
    cells = cut.select("lang", "side", "block", "vocabulary", "members", "width", "counts", F.inline(cell))
    parts = cells.groupBy("lang", "low", "high", "block").applyInArrow(compare_cell, "lang string, source string, item string, value long")
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", _rank())
