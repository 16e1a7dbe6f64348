"""Joins: equi-joins of every kind, a size-checked lookup join, an as-of join
and a distinct count across a join.

Join strategy is left to Spark: with adaptive execution on, a side whose
measured shuffle output is small is broadcast at run time and skewed
partitions are split. An explicit broadcast hint is only given to a side
whose row count has been checked against a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tablekit.operators.windows import _SEG, _join_summary, _segmented, bucket
from tablekit.session import cut_lineage

# Largest lookup table (rows) that is broadcast to every task by hint.
BROADCAST_MAX_ROWS = 1_000_000


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner equi-join on shared column names (or any join condition)."""
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left outer join: every left row, right columns null on a miss."""
    return left.join(right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Right outer join."""
    return left.join(right, on, "right")


def join_full(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Full outer join."""
    return left.join(right, on, "full")


def join_cross(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product. Only meant for two small, bounded tables."""
    return left.crossJoin(right)


def broadcast_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value: str,
    order: str | None = None,
    df_key: str | None = None,
    out: str | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Label each row of ``df`` from a small dictionary; null on a miss.

    When the dictionary repeats a key, the entry with the largest ``order``
    (its line number) wins, i.e. the last one. The deduplicated dictionary is
    broadcast only after its row count is checked against ``max_rows``;
    larger dictionaries fall back to a shuffled join.
    """
    if order is not None:
        lookup = lookup.groupBy(key).agg(F.max_by(value, order).alias(value))
    else:
        lookup = lookup.dropDuplicates([key])
    lookup = lookup.select(F.col(key).alias("_lk"), F.col(value).alias(out or value))
    if lookup.count() <= max_rows:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, F.col(df_key or key) == F.col("_lk"), "left")
    return joined.drop("_lk")


def distinct_count_after_join(
    facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, group: str, attr: str,
    out: str = "n_distinct",
) -> DataFrame:
    """Distinct ``attr`` values per ``group`` after a left join of facts to a
    dimension. A missing dimension row (or a null attribute) counts as one
    value, unlike ``countDistinct`` which skips nulls.

    The distinct runs before the count, so each group's rows are reduced
    map-side before they are shuffled; a hot group costs one row per value.
    """
    joined = facts.select(group, fact_key).join(
        dim.select(F.col(dim_key).alias("_dk"), F.col(attr).alias("_attr")),
        F.col(fact_key) == F.col("_dk"),
        "left",
    )
    return (
        joined.select(group, "_attr")
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias(out))
    )


def _asof(both: DataFrame, by: list[str], left_cols: Sequence[str], right_cols: Sequence[str], prefix: str,
          n_ranges: int | None, segment_width: int | None, segment: Column | None = None) -> DataFrame:
    """As-of matching over one frame of left rows (``_side`` 1) and right rows
    (``_side`` 0) with time ``_t``, tiebreak ``_tb`` and structs ``_l``/``_r``."""
    order = [F.col("_t"), F.col("_side"), F.col("_tb")]
    if segment is None and segment_width:
        is_time = isinstance(both.schema["_t"].dataType, (TimestampType, TimestampNTZType))
        segment = bucket(F.unix_seconds("_t") if is_time else F.col("_t"), segment_width)
    seg, keys, materialise = _segmented(both, by, order, n_ranges, segment)
    local = Window.partitionBy(_SEG, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seg = seg.withColumn("_loc", F.last("_r", ignorenulls=True).over(local))
    if materialise:
        seg = cut_lineage(seg)
    # The last right row of each segment, carried to the key's later segments.
    summary = (
        seg.filter(F.col("_side") == 0)
        .groupBy(_SEG, *keys)
        .agg(F.max_by("_r", F.struct("_t", "_tb")).alias("_seglast"))
    )
    left_segments = seg.filter(F.col("_side") == 1).select(_SEG, *keys).distinct()
    carry = left_segments.unionByName(summary.select(_SEG, *keys)).distinct().join(summary, [_SEG, *keys], "left")
    earlier = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = carry.select(_SEG, *keys, F.last("_seglast", ignorenulls=True).over(earlier).alias("_carry"))
    joined = _join_summary(seg.filter(F.col("_side") == 1), carry, [_SEG, *keys])
    match = F.coalesce(F.col("_loc"), F.col("_carry"))
    return joined.select(
        *[F.col(f"_l.{c}").alias(c) for c in left_cols],
        *[match.getField(c).alias(f"{prefix}{c}") for c in right_cols],
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str | Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    right_order: str | None = None,
    prefix: str = "right_",
    n_ranges: int | None = None,
    segment_width: int | None = 3600,
) -> DataFrame:
    """For each left row, the latest right row with the same ``by`` keys whose
    time is at or before the left time (a right row at the same instant
    qualifies). Ties between right rows are broken by ``right_order``
    (largest wins). Every left row is kept; unmatched rows get nulls.

    Both sides are unioned and ordered by (time, right-before-left,
    tiebreak); the latest right row is carried forward as one struct, so its
    null fields are never filled from older rows. Evaluation is segmented
    (see ``tablekit.operators.windows``): by ``segment_width`` of the time
    (seconds for instants), or by sampled ranges when it is None, so a key
    holding a large share of rows is split across tasks; each segment's last
    right row reaches later segments through a small summary table.
    """
    by = [by] if isinstance(by, str) else list(by)
    right_struct = F.struct(*[F.col(c).alias(c) for c in right_cols])
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    r_type = right.select(right_struct.alias("s")).schema["s"].dataType
    l_type = left.select(left_struct.alias("s")).schema["s"].dataType
    tb_type = right.schema[right_order].dataType if right_order else "string"
    lhs = left.select(
        *[F.col(b) for b in by], F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast(tb_type).alias("_tb"), left_struct.alias("_l"), F.lit(None).cast(r_type).alias("_r"),
    )
    rhs = right.select(
        *[F.col(b) for b in by], F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
        (F.col(right_order) if right_order else F.lit(None).cast("string")).alias("_tb"),
        F.lit(None).cast(l_type).alias("_l"), right_struct.alias("_r"),
    )
    return _asof(lhs.unionByName(rhs), by, left.columns, right_cols, prefix, n_ranges, segment_width)


def asof_join_within(
    df: DataFrame,
    is_left: Column,
    by: str | Sequence[str],
    time: str,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    right_order: str | None = None,
    prefix: str = "right_",
    n_ranges: int | None = None,
    segment_width: int | None = 3600,
    segment: str | None = None,
) -> DataFrame:
    """The as-of join of one table's rows with its own rows: where
    ``is_left`` is true a row is a left row, where false a right row, where
    null neither. Reading one table once instead of twice. ``segment`` names a
    column of segment ids (see ``windows.sized_segments``)."""
    by = [by] if isinstance(by, str) else list(by)
    side = F.when(is_left, F.lit(1)).when(~is_left, F.lit(0))
    both = df.select(
        *[F.col(b) for b in by],
        F.col(time).alias("_t"),
        side.alias("_side"),
        F.when(side == 0, F.col(right_order) if right_order else F.lit(None).cast("string")).alias("_tb"),
        F.when(side == 1, F.struct(*[F.col(c) for c in left_cols])).alias("_l"),
        F.when(side == 0, F.struct(*[F.col(c).alias(c) for c in right_cols])).alias("_r"),
        *[F.col(s) for s in [segment] if s],
    ).filter(F.col("_side").isNotNull())
    return _asof(both, by, left_cols, right_cols, prefix, n_ranges, segment_width, F.col(segment) if segment else None)
