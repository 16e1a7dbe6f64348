"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, most_labels: int = 1000) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, the same ones on each run.

    Rows are chosen by a hash of the column ``id``. Labels are counted first, so rare
    ones are kept whole. Rows without a label are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = known.groupBy(label).count().limit(most_labels + 1).collect()
    if len(counts) > most_labels:
        raise ValueError(f"more than {most_labels} different labels")
    if not counts:
        return known
    share = F.create_map(*(F.lit(x) for r in counts for x in (r[label], min(1.0, per_label / r["count"]))))
    place = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    return known.where(place < share[F.col(label)])


def fold(id_col: str, folds: int = 5):
    """The remainder of the id's CRC-32, written as text, by ``folds``; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(folds))
