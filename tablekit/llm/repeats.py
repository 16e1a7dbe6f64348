"""Long passages that occur more than once in a corpus.

A window is a fixed number of consecutive elements (words or bytes) of one
document. Every window has an anchor, the run of a few elements in it with the
smallest hash, so equal windows have equal anchors wherever they stand. The
consecutive windows of one anchor form a unit. Units that occur as a whole
more than once are repeats throughout, and one of them stands for all in what
follows. Where one anchor has different units, their text is fetched, grouped
by anchor, and compared window by window.

So the rows that move are one per anchor, and no pairs of documents are
formed. Copies that lie in one task are settled there and are dealt out by
document, so that a large group of copies doesn't gather in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.batches import slices
from tablekit.llm.tables import stored

MIXER = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 100_000


class Reading(Protocol):
    """How texts are read as elements and how units of one anchor are compared."""

    window: int
    anchor: int

    def elements(self, text: bytes) -> np.ndarray: ...

    def content(self, elements: np.ndarray, first: int, windows: int) -> bytes: ...

    def repeated(self, contents: list[bytes]) -> list[np.ndarray]: ...


def rolling(elements: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` elements."""
    power, have = MIXER, 1
    hashes = (elements.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    found, done = None, 0
    while True:
        if size & have:
            part = hashes[done : len(elements) - size + done + 1]
            found = part.copy() if found is None else found * np.uint64(power) + part
            done += have
        if have * 2 > size:
            break
        hashes = hashes[:-have] * np.uint64(power) + hashes[have:]
        have, power = have * 2, power * power % (1 << 64)
    return found


def sliding(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    have = 1
    while have * 2 <= size:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (size - have)], values[size - have :]) if size > have else values


def units(elements: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The units of a document: anchor hash, first window and number of windows."""
    if len(elements) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = rolling(elements, anchor)
    order = ((hashes ^ hashes >> np.uint64(31)) * np.uint64(MIXER) >> np.uint64(32)).astype(np.uint32)
    least = sliding(order, window - anchor + 1)
    # The anchor changes when a smaller hash enters at the end or the anchor itself is left behind.
    entered = np.flatnonzero(least[1:] < least[:-1]) + 1
    left = np.r_[0, np.flatnonzero((order[: len(least) - 1] == least[:-1]) & (least[1:] >= least[:-1])) + 1]
    span = window - anchor + 1
    found = np.array([s + int(order[s : s + span].argmin()) for s in left.tolist()], np.int64)
    first = np.r_[left, entered]
    by_first = np.argsort(first)
    first, at = first[by_first], np.r_[found, entered + span - 1][by_first]
    return hashes[at], first, np.diff(np.r_[first, len(least)])


def whole_groups(batches: Iterator[pa.RecordBatch], share: Callable[[pa.RecordBatch], float]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``anchor`` in blocks that hold each anchor whole; a block ends when its shares reach one."""
    held, full = [], 0.0
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            held.append(batch.slice(at, 512))
            full += share(held[-1])
            if full >= 1:
                block = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                keys = block.column("anchor").to_numpy()
                last = int(np.searchsorted(keys, keys[-1]))
                if last:
                    yield block.slice(0, last)
                held, full = [block.slice(last)], 0.0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def repeated_spans(docs: DataFrame, reading: Reading) -> DataFrame:
    """``(id, sum, spans)`` for documents with repeats: ``spans`` are starts and ends of elements, in turn, and may overlap.

    ``docs`` has columns ``id``, ``sum`` (the text's CRC-32) and ``text`` (bytes).
    """
    id_type = docs.schema["id"].dataType.simpleString()
    window, anchor = reading.window, reading.anchor

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            rows: list[tuple[np.ndarray, ...]] = []
            for k, text in enumerate(texts):
                elements = reading.elements(text)
                hashes, first, count = units(elements, window, anchor)
                whole = [xxhash.xxh64_intdigest(elements[f : f + n + window - 1].tobytes()) for f, n in zip(first.tolist(), count.tolist())]
                rows.append((np.full(len(first), k), hashes.view(np.int64), np.array(whole, np.uint64).view(np.int64), first.astype(np.int32), count.astype(np.int32)))
            owner, anchors, whole, first, count = (np.concatenate(x) for x in zip(*rows))
            _, one, place, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            settled = times[place] > 1
            sent = ~settled
            sent[one] = True
            # A settled unit keeps one row that stands for it; the others only report themselves.
            deal = np.where(sent, anchors, np.int64(MIXER >> 1) * (owner + part.num_rows) ^ first)
            yield pa.RecordBatch.from_arrays([
                pa.array(deal), pa.array(whole), part.column("id").take(pa.array(owner)), part.column("sum").take(pa.array(owner)),
                pa.array(first), pa.array(count), pa.array(np.where(sent, np.where(settled, 2, 1), 0).astype(np.int8)),
            ], ["anchor", "unit", "id", "sum", "first", "windows", "times"])

    dealt = docs.mapInArrow(find, f"anchor long, unit long, id {id_type}, sum long, first int, windows int, times byte").repartition("anchor").sortWithinPartitions("anchor", "unit")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, lambda b: b.num_rows / BLOCK_ROWS):
            anchors, kinds, times = (block.column(c).to_numpy() for c in ("anchor", "unit", "times"))
            compared = np.flatnonzero(times)
            new_anchor = np.r_[True, np.diff(anchors[compared]) != 0][: len(compared)]
            new_unit = new_anchor | np.r_[True, np.diff(kinds[compared]) != 0][: len(compared)]
            unit, group = np.cumsum(new_unit) - 1, np.cumsum(new_anchor) - 1
            copied = np.bincount(unit, times[compared])[unit] > 1
            mixed = np.bincount(group, new_unit)[group] > 1
            copies = np.sort(np.r_[np.flatnonzero(times == 0), compared[copied]])
            asked = compared[mixed & new_unit]
            rows = pa.array(np.r_[copies, asked])
            some = block.select(["anchor", "id", "sum", "first", "windows"]).take(rows)
            marks = np.r_[np.zeros(len(copies), bool), np.ones(len(asked), bool)], np.r_[np.zeros(len(copies), bool), ~copied[mixed & new_unit]]
            yield pa.RecordBatch.from_arrays([*some.columns, *map(pa.array, marks)], [*some.schema.names, "asked", "open"])

    judged = stored(dealt.mapInArrow(judge, f"anchor long, id {id_type}, sum long, first int, windows int, asked boolean, open boolean"), "units")
    whole = judged.where("not asked").select("id", "sum", F.col("first").alias("start"), (F.col("first") + F.col("windows") + window - 1).alias("end"))
    asked = judged.where("asked").select("id", "sum", F.struct("anchor", "first", "windows", "open").alias("unit"))
    asked = asked.groupBy("id", "sum").agg(F.collect_list("unit").alias("units")).withColumnsRenamed({"id": "asked_id", "sum": "asked_sum"})
    texts = docs.join(asked, docs.id.eqNullSafe(asked.asked_id) & (docs["sum"] == asked.asked_sum)).select("id", "sum", "text", "units")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, some in slices(batches):
            lists = part.column("units")
            flat, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
            owner = pa.array(np.repeat(np.arange(len(some)), sizes))
            first, count = flat.field("first").to_numpy(), flat.field("windows").to_numpy()
            contents, at = [], 0
            for text, n in zip(some, sizes):
                elements = reading.elements(text)
                contents += [reading.content(elements, f, c) for f, c in zip(first[at : at + n].tolist(), count[at : at + n].tolist())]
                at += n
            yield pa.RecordBatch.from_arrays([flat.field("anchor"), part.column("id").take(owner), part.column("sum").take(owner), flat.field("first"), flat.field("open"), pa.array(contents, pa.binary())], ["anchor", "id", "sum", "first", "open", "content"])

    met = texts.mapInArrow(fetch, f"anchor long, id {id_type}, sum long, first int, open boolean, content binary").repartition("anchor").sortWithinPartitions("anchor")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(spans, whole_groups(batches, lambda b: b.column("content").nbytes / BLOCK_BYTES))

    def spans(block: pa.RecordBatch) -> pa.RecordBatch:
        flags = reading.repeated(block.column("content").to_pylist())
        wanted = block.column("open").to_numpy(zero_copy_only=False)
        rows, starts, ends = [], [], []
        for k in np.flatnonzero(wanted):
            edges = np.flatnonzero(np.diff(np.r_[0, flags[k], 0]))
            rows += [k] * (len(edges) // 2)
            starts.append(edges[::2])
            ends.append(edges[1::2] + window - 1)
        rows = np.array(rows, np.int64)
        first = block.column("first").to_numpy()[rows]
        start, end = (first + np.concatenate([*x, np.empty(0, np.int64)]) for x in (starts, ends))
        return pa.RecordBatch.from_arrays([block.column("id").take(pa.array(rows)), block.column("sum").take(pa.array(rows)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["id", "sum", "start", "end"])

    parts = whole.unionByName(met.mapInArrow(compare, f"id {id_type}, sum long, start int, end int"))
    return parts.groupBy("id", "sum").agg(F.flatten(F.array_sort(F.collect_set(F.array("start", "end")))).alias("spans"))


def merged(spans: np.ndarray | None) -> np.ndarray:
    """Sorted spans (starts and ends in turn) joined where they touch or overlap, as rows."""
    if spans is None or not len(spans):
        return np.empty((0, 2), np.int64)
    start, end = np.asarray(spans, np.int64).reshape(-1, 2).T
    reach = np.maximum.accumulate(end)
    new = np.r_[True, start[1:] > reach[:-1]]
    return np.stack([start[new], reach[np.r_[new[1:], True]]], axis=1)


def with_repeats(docs: DataFrame, reading: Reading, cut, result: str, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the struct ``result`` of (n, n_removed, n_spans, kept): the text without repeats, made by ``cut(text, spans)``."""
    keyed = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text")).withColumn("sum", F.crc32("text"))
    found = repeated_spans(keyed, reading)

    @F.pandas_udf("n long, n_removed long, n_spans long, kept binary")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(t, merged(s)) for t, s in zip(texts, spans)], columns=["n", "n_removed", "n_spans", "kept"])

    whole = docs.select(F.struct("*").alias("doc"), F.crc32(F.coalesce(docs[text_col].cast("binary"), F.lit(b""))).alias("sum"))
    found = found.withColumnsRenamed({"id": "found_id", "sum": "found_sum"})
    both = whole.join(found, F.col("doc")[id_col].eqNullSafe(found.found_id) & (whole["sum"] == found.found_sum), "left")
    made = kept(F.coalesce(F.col("doc")[text_col].cast("binary"), F.lit(b"")), "spans")
    return both.select("doc", made.alias("made")).select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != result), F.col("made").alias(result))
