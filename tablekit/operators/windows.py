"""Window analytics: group statistics on every row, ranks, running totals,
frames, lag/lead, sessions, streaks, price changes, sorting and top-k.

Per-group windows use ``Window.partitionBy``; Spark shuffles once on the
group key and spills large partitions. Where one group can hold a large share
of all rows (a bot address, one hot page) or there is no group at all (a
global row number), the operators here use *segmented* evaluation instead:

1. cut each group into contiguous segments: for a time order, fixed buckets
   of time (a deterministic id computed from the row); otherwise ranges of
   ``(group, order)`` from a sampled range shuffle;
2. evaluate the window inside each ``(segment, group)`` only;
3. summarise every segment in one small row (count, first and last values)
   and combine the summaries of earlier segments with a window over that
   small table;
4. join the corrections back on ``(segment, group)``.

Group keys are replaced by non-null stand-ins, so steps 2 to 4 share one
hash partitioning: with time buckets the big side is shuffled exactly once
and only the small summary moves again (adaptive execution broadcasts it
when its measured size is small). Range segments are checkpointed once after
step 2, because their ids come from a sampled shuffle whose bounds are only
guaranteed to agree within one materialisation. No task holds more than one
segment of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import cut_lineage, shuffle_partitions

_SEG = "_seg"


def _cols(cols: str | Column | Sequence[str | Column] | None) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


# Stand-in for a null segment (rows whose time is null sort first).
_NULL_SEGMENT = -(2**63)


def bucket(c: Column, width: int) -> Column:
    """Whole ``width`` buckets of a timestamp (in seconds) or a number: a
    deterministic segment id that never decreases along the value."""
    return F.floor(c / width).cast("bigint")


def time_bucket(c: Column, width_seconds: int) -> Column:
    """Segment id of an instant: its ``width_seconds`` bucket since the epoch."""
    return bucket(F.unix_seconds(c), width_seconds)


def sized_segments(df: DataFrame, by: str | Sequence[str], seconds: Column, width: int = 3600, most_rows: int = 1_000_000,
                   out: str = "_segment") -> DataFrame:
    """Add segment ids whose size is measured: buckets of ``width`` seconds,
    and where one key has more than ``most_rows`` rows in a bucket, as many
    equal parts of it as bring each under that (down to single seconds).

    Ids never decrease along the time, so they fit every ``segment`` argument
    here. ``df`` is read twice. There are at most (rows / ``most_rows``) full
    buckets; adaptive execution broadcasts them if they are few."""
    by = _cols(by)
    keyed = df.select("*", F.struct(*[_proxy(F.col(b)) for b in by], bucket(seconds, width)).alias("_full"), seconds.alias("_s"))
    full = keyed.groupBy("_full").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most_rows)
    part = F.greatest(F.floor(F.lit(width) * most_rows / F.col("_n")), F.lit(1))
    start = bucket(F.col("_s"), width) * width
    within = F.coalesce(F.floor((F.col("_s") - start) / part) * part, F.lit(0))
    return keyed.join(full.withColumnRenamed("_full", "_f"), F.col("_full") == F.col("_f"), "left").select(*df.columns, (start + within).cast("bigint").alias(out))


def _proxy(c: Column) -> Column:
    """A non-null stand-in for a key value (null has its own stand-in), so
    joins on segments use plain equality and keep the existing partitioning."""
    return F.when(c.isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("\u0001"), c.cast("string")))


def _segmented(df: DataFrame, group: list[str], order: list, n_ranges: int | None,
               segment: Column | None) -> tuple[DataFrame, list[str], bool]:
    """Add ``_seg`` and key stand-ins ``_pk<i>``; return the frame, the key
    columns to partition on, and whether the frame must be materialised
    before it is read twice (range segments come from a sampled shuffle;
    deterministic segments are recomputed identically)."""
    keys = [f"_pk{i}" for i in range(len(group))]
    with_keys = df.select("*", *[_proxy(F.col(g)).alias(k) for g, k in zip(group, keys)])
    if segment is not None:
        seg = with_keys.withColumn(_SEG, F.coalesce(segment, F.lit(_NULL_SEGMENT)))
        return seg, keys, False
    n = n_ranges or shuffle_partitions(df.sparkSession)
    ranged = with_keys.repartitionByRange(n, *group, *order).withColumn(_SEG, F.spark_partition_id().cast("bigint"))
    return ranged, keys, True


def _join_summary(big: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = summary.select(*[F.col(k).alias(f"_jk{i}") for i, k in enumerate(keys)],
                             *[c for c in summary.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k) == F.col(f"_jk{i}")
        cond = c if cond is None else cond & c
    return big.join(renamed, cond, "inner").drop(*[f"_jk{i}" for i in range(len(keys))])


# ---------------------------------------------------------------------------
# Positions and global row numbers
# ---------------------------------------------------------------------------


def ordered_positions(
    df: DataFrame,
    group: str | Sequence[str] | None,
    order: str | Column | Sequence[str | Column],
    pos_col: str = "position",
    size_col: str = "group_size",
    n_ranges: int | None = None,
    segment: Column | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order``,
    and the group's size. Skew-safe (see module notes); an empty ``group``
    numbers the whole table. ``order`` should be a total order.

    ``segment`` is a deterministic segment id that never decreases along
    ``order`` (for a time order, :func:`time_bucket` of the time); without it
    rows are cut into ``n_ranges`` sampled ranges.
    """
    group = [g for g in _cols(group)]
    order = _cols(order)
    seg, keys, materialise = _segmented(df, group, order, n_ranges, segment)
    local = Window.partitionBy(_SEG, *keys)
    numbered = seg.withColumn("_lpos", F.row_number().over(local.orderBy(*order)))
    if materialise:
        numbered = cut_lineage(numbered)
    summary = numbered.groupBy(_SEG, *keys).agg(F.max("_lpos").alias("_cnt"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    summary = summary.select(
        _SEG,
        *keys,
        F.coalesce(
            F.sum("_cnt").over(by_group.orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
        F.sum("_cnt").over(by_group).alias("_size"),
    )
    joined = _join_summary(numbered, summary, [_SEG, *keys])
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_lpos")).cast("bigint").alias(pos_col),
        F.col("_size").cast("bigint").alias(size_col),
    )


def global_row_number(
    df: DataFrame, order: str | Column | Sequence[str | Column], out: str = "row_number",
    n_ranges: int | None = None,
) -> DataFrame:
    """Row numbers from 1 over the whole table in ``order`` without moving all
    rows into one task (range segments plus prefix counts)."""
    return ordered_positions(df, None, order, pos_col=out, size_col="_n", n_ranges=n_ranges).drop("_n")


def later_in_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: str | Column | Sequence[str | Column],
    out: str = "later_count",
    n_ranges: int | None = None,
    segment: Column | None = None,
) -> DataFrame:
    """How many rows of the same group come strictly later in ``order``.

    With ``order`` a total order this is ``group size - position``; it is the
    window aggregate "count of later equal values" computed skew-safely.
    """
    pos = ordered_positions(df, group, order, "_pos", "_size", n_ranges, segment)
    return pos.withColumn(out, (F.col("_size") - F.col("_pos")).cast("bigint")).drop("_pos", "_size")


# ---------------------------------------------------------------------------
# Sessions
# ---------------------------------------------------------------------------


def sessionize(
    df: DataFrame,
    by: str | Sequence[str],
    ts: str,
    tiebreak: str | Sequence[str] | None = None,
    gap_seconds: int = 1800,
    out: str = "session_id",
    n_ranges: int | None = None,
    segment_seconds: int | None = 3600,
    segment: Column | None = None,
) -> DataFrame:
    """Number the sessions of each key: a row starts a new session when the
    gap from the previous row of the same key is strictly more than
    ``gap_seconds``; times are cut to whole seconds; ids start at 1 per key.

    Adds ``out`` and ``<ts>_s`` (the time cut to seconds, as a timestamp).
    Skew-safe: a key's rows are cut into segments of ``segment_seconds`` of
    time (or by ``segment``, see :func:`sized_segments`, or, with
    ``segment_seconds=None``, into sampled ranges), sessions
    are numbered inside each segment, and the counter is carried between a
    key's segments through a one-row-per-segment summary.
    """
    by = _cols(by)
    base = df.withColumn("_t", F.unix_seconds(F.col(ts)))
    order = [F.col("_t"), *[F.col(c) for c in _cols(tiebreak)]]
    if segment is None and segment_seconds:
        segment = bucket(F.col("_t"), segment_seconds)
    seg, keys, materialise = _segmented(base, by, order, n_ranges, segment)
    local = Window.partitionBy(_SEG, *keys).orderBy(*order)
    prev = F.lag("_t").over(local)
    flagged = seg.withColumn(
        "_start", F.when(prev.isNull() | ((F.col("_t") - prev) > gap_seconds), 1).otherwise(0)
    ).withColumn("_lcum", F.sum("_start").over(local.rowsBetween(Window.unboundedPreceding, 0)))
    if materialise:
        flagged = cut_lineage(flagged)
    summary = flagged.groupBy(_SEG, *keys).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.sum("_start").alias("_lstarts")
    )
    by_key = Window.partitionBy(*keys).orderBy(_SEG)
    prev_last = F.lag("_last").over(by_key)
    summary = summary.withColumn(
        "_fix", F.when(prev_last.isNull() | ((F.col("_first") - prev_last) > gap_seconds), 0).otherwise(-1)
    )
    summary = summary.withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_lstarts") + F.col("_fix")).over(
                by_key.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(_SEG, *keys, "_fix", "_before")
    joined = _join_summary(flagged, summary, [_SEG, *keys])
    return joined.select(
        *df.columns,
        F.timestamp_seconds(F.col("_t")).alias(f"{ts}_s"),
        (F.col("_before") + F.col("_lcum") + F.col("_fix")).cast("bigint").alias(out),
    )


def session_summary(
    df: DataFrame,
    by: str | Sequence[str],
    ts: str,
    tiebreak: str | Sequence[str] | None = None,
    gap_seconds: int = 1800,
    count_col: str = "n_events",
    segment_seconds: int | None = 3600,
    segment: str | None = None,
) -> DataFrame:
    """One row per (key, session): start, end (whole seconds) and row count."""
    by = _cols(by)
    s = sessionize(df.select(*by, ts, *_cols(tiebreak), *_cols(segment)), by, ts, tiebreak, gap_seconds,
                   segment_seconds=segment_seconds, segment=F.col(segment) if segment else None)
    return s.groupBy(*by, "session_id").agg(
        F.min(f"{ts}_s").alias("session_start"),
        F.max(f"{ts}_s").alias("session_end"),
        F.count(F.lit(1)).alias(count_col),
    )


# ---------------------------------------------------------------------------
# Group statistics, ranks and frames
# ---------------------------------------------------------------------------


def window_group_stat(df: DataFrame, by, col: str, fn: str = "avg", out: str | None = None) -> DataFrame:
    """Put a group statistic (``avg``, ``max``, ``min``, ``sum``, ``count``) on every row
    with a window over the group (the whole group is held by one task)."""
    agg = getattr(F, fn)
    return df.withColumn(out or f"{fn}_{col}", agg(col).over(Window.partitionBy(*_cols(by))))


def group_stats_on_rows(df: DataFrame, by, stats: dict[str, Column]) -> DataFrame:
    """Put group statistics on every row through a grouped aggregate joined
    back (null group keys match each other). Unlike a window, each group is
    reduced map-side first, so a very large group never sits in one task;
    adaptive execution broadcasts the per-group table when it is small."""
    by = _cols(by)
    keys = [f"_g{i}" for i in range(len(by))]
    per_group = df.groupBy(*[F.col(b).alias(k) for b, k in zip(by, keys)]).agg(
        *[c.alias(n) for n, c in stats.items()]
    )
    cond = None
    for b, k in zip(by, keys):
        c = F.col(b).eqNullSafe(F.col(k))
        cond = c if cond is None else cond & c
    return df.join(per_group, cond, "left").drop(*keys)


def rows_at_group_max(df: DataFrame, by, col: str) -> DataFrame:
    """Rows whose ``col`` equals the group maximum; ties all kept."""
    w = Window.partitionBy(*_cols(by))
    return df.withColumn("_gmax", F.max(col).over(w)).filter(F.col(col) == F.col("_gmax")).drop("_gmax")


def top_k_per_group(df: DataFrame, by, order, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows with ``rank() <= k`` per group, so ties may return more than ``k``.

    Spark plans this as a per-group limit ahead of the shuffle
    (``WindowGroupLimit``), so only candidate rows are exchanged.
    """
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)


def percent_rank(df: DataFrame, col: str, by=None, out: str = "pct_rank") -> DataFrame:
    """``(rank - 1) / (n - 1)`` by ``col`` ascending within ``by``; 0 for one row."""
    w = Window.partitionBy(*_cols(by)).orderBy(F.col(col).asc())
    return df.withColumn(out, F.percent_rank().over(w))


def percentile_by_rank(df: DataFrame, col: str, by=None, p: float = 0.5, out: str = "value") -> DataFrame:
    """Smallest ``col`` whose percent rank is at least ``p``, per group.

    This is a rank rule, not the statistical median; groups where nothing
    qualifies give no row. Nulls in ``col`` are ignored.
    """
    by = _cols(by)
    ranked = percent_rank(df.filter(F.col(col).isNotNull()), col, by, "_pr")
    return ranked.filter(F.col("_pr") >= p).groupBy(*by).agg(F.min(col).alias(out))


def running_sum(df: DataFrame, col: str, order, by=None, out: str = "running_sum") -> DataFrame:
    """Cumulative sum in ``order``; tied rows share a total.

    Rows that tie are summed first, so the window sees one row per group and
    order value however many rows a group has; the totals are joined back."""
    by, order = _cols(by), _cols(order)
    numbered = df.select("*", F.struct(*[F.col(b) for b in by], F.lit(0).alias("_all")).alias("_by"), F.struct(*[F.col(o) if isinstance(o, str) else o for o in order]).alias("_at"))
    ties = numbered.groupBy(F.col("_by").alias("_b"), F.col("_at").alias("_a")).agg(F.sum(col).alias("_s"))
    total = F.sum("_s").over(Window.partitionBy("_b").orderBy("_a").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = ties.select("_b", "_a", total.alias(out))
    return numbered.join(totals, (F.col("_by") == F.col("_b")) & (F.col("_at") == F.col("_a")), "left").select(*df.columns, out)


def running_values(df: DataFrame, group: str | Sequence[str], order: str, segment: Column,
                   values: dict[str, tuple[str, str]]) -> DataFrame:
    """Add running sums, minima or maxima of each group, up to and with each row.

    ``values`` names them: ``{"so_far": ("sum", "amount")}``. A name that ends
    in ``_ahead`` runs from each row to the group's last instead. ``segment``
    never decreases along ``order`` and cuts a group into parts of bounded
    size (see module notes), so no task sorts a whole hot group. Null values
    count for nothing; ``order`` should be a total order. ``df`` is read twice."""
    seg, keys, _ = _segmented(df, _cols(group), [order], None, segment)
    combine = {"min": F.least, "max": F.greatest, "sum": lambda a, b: F.coalesce(a + b, a, b)}

    def over(by: list[str], at: str, out: str, before: int):
        way = F.col(at).desc_nulls_last() if out.endswith("_ahead") else F.col(at).asc_nulls_first()
        return Window.partitionBy(*by).orderBy(way).rowsBetween(Window.unboundedPreceding, before)

    local = seg.select("*", *[getattr(F, fn)(c).over(over([_SEG, *keys], order, out, 0)).alias(out) for out, (fn, c) in values.items()])
    parts = seg.groupBy(_SEG, *keys).agg(*[getattr(F, fn)(c).alias(f"_part_{out}") for out, (fn, c) in values.items()])
    parts = parts.select(_SEG, *keys, *[getattr(F, fn)(f"_part_{out}").over(over(keys, _SEG, out, -1)).alias(f"_rest_{out}") for out, (fn, _) in values.items()])
    joined = _join_summary(local, parts, [_SEG, *keys])
    return joined.select(*df.columns, *[combine[fn](F.col(out), F.col(f"_rest_{out}")).alias(out) for out, (fn, _) in values.items()])


def running_count(df: DataFrame, col: str, by=None, below: str = "n_at_or_below",
                  above: str = "n_at_or_above") -> DataFrame:
    """Rows of the group with value at or below, and at or above, this row's value."""
    w = Window.partitionBy(*_cols(by)).orderBy(F.col(col).asc())
    return df.withColumn(
        below, F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn(
        above, F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    )


def frame_values(df: DataFrame, by, order, col: str) -> DataFrame:
    """First value so far, running minimum, and last value from here to the end."""
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    to_date = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        df.withColumn(f"first_{col}", F.first(col).over(to_date))
        .withColumn(f"min_{col}_to_date", F.min(col).over(to_date))
        .withColumn(f"last_{col}_ahead", F.last(col).over(ahead))
    )


def lag_lead(df: DataFrame, by, order, col: str, n: int = 1) -> DataFrame:
    """Previous and next value of ``col`` (``prev_<col>``, ``next_<col>``)."""
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    return df.withColumn(f"prev_{col}", F.lag(col, n).over(w)).withColumn(
        f"next_{col}", F.lead(col, n).over(w)
    )


def streaks(df: DataFrame, by, order, flag: Column, order_out: str) -> DataFrame:
    """Longest run of consecutive rows where ``flag`` holds, per key.

    Runs are labelled with the difference of two row numbers (all rows, and
    flagged rows only); the earliest run wins a tie. Returns one row per key
    with at least one flagged row: ``streak_len``, ``streak_start``,
    ``streak_end`` (values of ``order_out`` at the run's ends).
    """
    by = _cols(by)
    order = _cols(order)
    w = Window.partitionBy(*by).orderBy(*order)
    marked = df.withColumn("_flag", F.coalesce(flag, F.lit(False))).withColumn("_rn", F.row_number().over(w))
    up = marked.filter("_flag")
    wf = Window.partitionBy(*by).orderBy(*order)
    up = up.withColumn("_run", F.col("_rn") - F.row_number().over(wf))
    runs = up.groupBy(*by, "_run").agg(
        F.count(F.lit(1)).alias("streak_len"),
        F.min("_rn").alias("_first_rn"),
        F.min_by(order_out, "_rn").alias("streak_start"),
        F.max_by(order_out, "_rn").alias("streak_end"),
    )
    best = Window.partitionBy(*by).orderBy(F.col("streak_len").desc(), F.col("_first_rn").asc())
    return (
        runs.withColumn("_pick", F.row_number().over(best))
        .filter(F.col("_pick") == 1)
        .select(*by, "streak_len", "streak_start", "streak_end")
    )


# ---------------------------------------------------------------------------
# Sorting and limits
# ---------------------------------------------------------------------------


def sort_multi(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort by several keys in mixed directions: ``[("a", "asc"), ("b", "desc")]``."""
    cols = [F.col(k).asc_nulls_first() if d == "asc" else F.col(k).desc_nulls_last() for k, d in keys]
    return df.orderBy(*cols)


def limit_rows(df: DataFrame, order, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` (a top-k: each task keeps only its best ``n``)."""
    return df.orderBy(*_cols(order)).limit(n)
