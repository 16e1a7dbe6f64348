"""Changes between two ordered versions of files, as the shortest patch.

Two versions are compared by their longest common subsequence of lines. Long
files are first cut into pieces that are compared apart. A cut may only be made
where it costs nothing: at a line that occurs once in each version, in the same
order as the other such lines, and with at least as many lines like it as other
common lines in every stretch around it. Any pairing that avoids such a line
can be rerouted through it without losing a pair, so the patch stays shortest.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.udfs import cogrouped_map
from tablekit.operators.windows import bucket, running_values
from tablekit.session import cut_lineage


def common_lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``, all lengths at once as the bits of one number."""
    places: dict[int, int] = {}
    for k, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << k
    every = (1 << len(b)) - 1
    same = every
    for x in a:
        met = same & places.get(x, 0)
        same = (same + met | same - met) & every
    bits = np.unpackbits(np.frombuffer(same.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.r_[0, np.cumsum(1 - bits.astype(np.int64))]


def longest_pairing(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence of ``a`` and ``b``, in memory that grows with their length only."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    found = [(k, k) for k in range(start)]
    left, right = a[start : len(a) - end], b[start : len(b) - end]
    if len(left) == 1 and left[0] in right:
        found.append((start, start + right.index(left[0])))
    elif len(left) > 1 and right:
        half = len(left) // 2
        cut = int(np.argmax(common_lengths(left[:half], right) + common_lengths(left[half:][::-1], right[::-1])[::-1]))
        found += [(start + i, start + j) for i, j in longest_pairing(left[:half], right[:cut])]
        found += [(start + half + i, start + cut + j) for i, j in longest_pairing(left[half:], right[cut:])]
    return found + [(len(a) - k, len(b) - k) for k in range(end, 0, -1)]


def _piece_changes(before: pd.DataFrame, after: pd.DataFrame) -> pd.DataFrame:
    before, after = before.sort_values("at"), after.sort_values("at")
    codes = pd.factorize(pd.concat([before["line"], after["line"]]))[0]
    old, new = codes[: len(before)], codes[len(before) :]
    some, others = np.flatnonzero(np.isin(old, new)), np.flatnonzero(np.isin(new, old))
    pairs = np.array(longest_pairing(old[some].tolist(), new[others].tolist()), np.int64).reshape(-1, 2)
    removed, added = np.delete(np.arange(len(old)), some[pairs[:, 0]]), np.delete(np.arange(len(new)), others[pairs[:, 1]])
    return pd.concat([before.iloc[removed].assign(change="remove"), after.iloc[added].assign(change="add")])[["file", "change", "at", "line"]]


def _free_cuts(lines: DataFrame, piece_lines: int) -> DataFrame:
    """Places ``(file, before, after)`` where both versions may be cut, at most one for every ``piece_lines``."""
    side = lambda s, value: F.when(F.col("side") == s, value)
    texts = lines.groupBy("file", "line").agg(F.count(side(0, F.lit(1))).alias("n0"), F.count(side(1, F.lit(1))).alias("n1"), F.max(side(1, F.col("at"))).alias("place"))
    once = F.when((F.col("n0") == 1) & (F.col("n1") == 1), F.col("place"))
    common = cut_lineage(lines.where("side = 0").join(texts.where("n0 > 0 AND n1 > 0"), ["file", "line"]).select("file", "at", once.alias("twin")))
    part = bucket(F.col("at"), piece_lines)
    ordered = running_values(common, "file", "at", part, {"high": ("max", "twin"), "low_ahead": ("min", "twin")})
    is_anchor = F.coalesce((F.col("twin") == F.col("high")) & (F.col("twin") == F.col("low_ahead")), F.lit(False))
    weighed = cut_lineage(ordered.select("file", "at", "twin", F.when(is_anchor, -1).otherwise(1).alias("weight")))
    level = cut_lineage(running_values(weighed, "file", "at", part, {"level": ("sum", "weight")}))
    ends = running_values(level, "file", "at", part, {"least": ("min", "level"), "most_ahead": ("max", "level")})
    # Other common lines less anchors, at most, in a stretch that ends just before the line or starts just after it.
    lowest = F.least("least", F.lit(0))
    behind = F.when(F.col("level") == lowest, 0).otherwise(F.col("level") + 1 - lowest)
    ahead = F.col("most_ahead") - F.col("level")
    free = ends.where((F.col("weight") == -1) & (behind + ahead <= 1))
    return free.groupBy("file", part.alias("part")).agg(F.min("at").alias("before"), F.min("twin").alias("after")).drop("part")


def line_changes(before: DataFrame, after: DataFrame, piece_lines: int = 5000) -> DataFrame:
    """The shortest patch ``(file, change, at, line)`` from one version of each file to the other.

    Both tables have the columns ``file``, ``at`` (a whole number that orders
    the lines of a file, without repeats) and ``line``. ``remove`` rows are
    lines of ``before``, ``add`` rows lines of ``after``. Lines are equal if
    every character is; null is a line of its own. A file in one table only is
    removed or added whole.
    """
    version = lambda df, side: df.select("file", F.col("at").cast("long").alias("at"), "line", F.lit(side).alias("side"))
    lines = cut_lineage(version(before, 0).unionByName(version(after, 1)))
    cuts = cut_lineage(_free_cuts(lines, piece_lines))
    starts = cuts.select("file", F.inline(F.array(F.struct(F.lit(0).alias("side"), F.col("before").alias("at")), F.struct(F.lit(1).alias("side"), F.col("after").alias("at")))))
    marked = cut_lineage(lines.join(starts.withColumn("start", F.lit(1)), ["file", "side", "at"], "left"))
    pieces = running_values(marked, ["file", "side"], "at", bucket(F.col("at"), piece_lines), {"piece": ("sum", "start")}).fillna(0, ["piece"])
    pieces = cut_lineage(pieces.select("file", "piece", "at", "line", "side"))
    return cogrouped_map(pieces.where("side = 0"), pieces.where("side = 1"), ["file", "piece"], _piece_changes, "file string, change string, at long, line string")
