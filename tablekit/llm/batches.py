"""Helpers for operators that read texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def id_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns ``id`` and ``text``, the text as UTF-8 bytes and a null text as empty."""
    return docs.select(
        docs[id_col].alias("id"),
        F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text"),
    )


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about two megabytes of text, to bound a task's memory.

    One text is never cut, so a slice holds at least one whole text.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            yield part, part.column(column).to_pylist()
            start = stop
