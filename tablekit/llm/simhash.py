"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by meet-in-the-middle ball
hashing: each emits every variant of itself within half the radius, and two
near fingerprints share a variant. An odd radius has no half, so one of three
blocks of bits is masked out at a time: of three differing bits, two at most
lie outside the block that has most of them, and half of two is one flip.
Fingerprints with a common variant are compared in full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.batches import id_and_bytes, slices
from tablekit.llm.components import connected_components
from tablekit.llm.tables import stored

SHINGLES_AT_ONCE = 1 << 16
MASKED_BLOCKS = ((0, 22), (22, 43), (43, 64))


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words.

    A-Z count as a-z, words end at ASCII white space, repeats count, and a text
    with fewer words is one shingle. Each shingle is hashed with XXH64, seed 42.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, k, None) for k in range(min(shingle_words, len(words)))))
    hashes = map(lambda run: xxhash.xxh64_intdigest(run, 42), map(b" ".join, runs))
    ones, total = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), ">u8")):
        ones += np.unpackbits(some.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        total += len(some)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, text_sum long, fingerprint long)`` per row of ``docs``; a null text counts as empty.

    ``text_sum`` is the text's CRC-32, which tells rows that repeat an id apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            found = np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            sums = pa.array([zlib.crc32(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id"), sums, pa.array(found)], ["id", "text_sum", "fingerprint"])

    rows = id_and_bytes(docs, id_col, text_col)
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text_sum long, fingerprint long")
    return found.select(F.col("id").alias(id_col), "text_sum", "fingerprint")


def _variants(max_bits: int) -> list[tuple[int, int]]:
    """Pairs (kept bits, flipped bits): a variant is ``fingerprint & kept ^ flipped``, tagged with its block in the bits masked out."""
    if not 0 <= max_bits <= 3:
        raise ValueError("fingerprints are compared at 0 to 3 differing bits")
    whole = (1 << 64) - 1
    if max_bits == 0:
        return [(whole, 0)]
    if max_bits < 3:
        return [(whole, flip) for flip in (0, *(1 << b for b in range(64)))]
    found = []
    for block, (low, high) in enumerate(MASKED_BLOCKS):
        kept = whole ^ ((1 << high) - (1 << low))
        tag = block << low
        found += [(kept, tag ^ flip) for flip in (0, *(1 << b for b in range(64) if kept >> b & 1))]
    return found


def _linked(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``max_bits`` among distinct fingerprints, at most one less than there are."""
    group = np.arange(len(prints))
    ends: list[tuple[int, int]] = []
    for k in range(1, len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints[:k] ^ prints[k]) <= max_bits)
        for g in np.unique(group[near]):
            ends.append((k, near[group[near] == g][0]))
            group[: k + 1][group[: k + 1] == g] = k
    found = np.array(ends, np.int64).reshape(-1, 2)
    return prints[found[:, 0]], prints[found[:, 1]]


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` of each other, directly or by way of others.

    ``prints`` has one distinct column ``fingerprint``. Rows of a variant are
    compared inside the task that sorts them, which emits no more links than
    the variant has fingerprints.
    """
    masks = _variants(max_bits)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    each = F.explode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(signed(kept))).bitwiseXOR(F.lit(signed(flip))) for kept, flip in masks)))
    dealt = prints.select(each.alias("variant"), "fingerprint").repartition("variant").sortWithinPartitions("variant", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(k).to_numpy() for k in range(2)])], axis=1)
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            held = rows[:, last:]
            yield compare(rows[:, :last])
        yield compare(held)

    def compare(rows: np.ndarray) -> pa.RecordBatch:
        variant, prints = rows[0], rows[1].view(np.uint64)
        starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]]) if len(variant) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(variant)])
        twos = starts[sizes == 2]
        near = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= max_bits]
        found = [(prints[near], prints[near + 1])]
        found += [_linked(prints[s : s + n], max_bits) for s, n in zip(starts[sizes > 2], sizes[sizes > 2])]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Stored fingerprints by id, and for each distinct one the fingerprint that names its group and the group's smallest id."""
    found = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = stored(found.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    reach = connected_components(near_links(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    named = first.join(reach, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("group"), "first")
    least = named.groupBy("group").agg(F.min("first").alias("component"))
    return found, named.join(least, "group").select("fingerprint", "group", "component")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, fingerprint long, component)`` per row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` or fewer are linked;
    ``component`` is the smallest non-null id reachable over links (null if
    there is none). Null and empty texts share the fingerprint zero and so
    belong together. Documents with the same fingerprint are one node of the
    graph, so a large group of copies adds no pairs.
    """
    found, groups = _grouped(docs, shingle_words, max_bits, id_col, text_col)
    return found.join(groups, "fingerprint").select(id_col, "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id, a null id last.

    Of rows that repeat this id within a group any one stays.
    """
    found, groups = _grouped(docs, shingle_words, max_bits, id_col, text_col)
    best = found.join(groups, "fingerprint").groupBy("group").agg(F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), "text_sum")).alias("best"))
    chosen = best.select(F.coalesce(F.col("best.id").cast("string"), F.lit("")).alias("id_key"), F.col("best.text_sum").alias("sum_key"))
    whole = docs.select(F.struct("*").alias("doc"), F.coalesce(docs[id_col].cast("string"), F.lit("")).alias("id_key"), F.crc32(F.coalesce(docs[text_col].cast("binary"), F.lit(b""))).alias("sum_key"))
    kept = whole.join(chosen, ["id_key", "sum_key"], "left_semi").dropDuplicates(["id_key", "sum_key"])
    return kept.select("doc.*")
