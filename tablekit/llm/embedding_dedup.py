"""Near-duplicate embeddings of equal label by cosine similarity.

Vectors are turned to the axes of their principal components, so the leading
coordinates hold most of each product. Tiles of vectors are compared by these
first; what the rest could add is bounded by the norms of the remaining
coordinates, and a pair is dropped as soon as its cosine cannot reach the
threshold. Near vectors also have near first coordinates, so only tiles of the
same or the next cell of that coordinate meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.tables import stored

TILE = 1024
STEP = 16
PAIRS_AT_ONCE = 100_000
#: Rounding in the turned coordinates never drops a pair; the final test uses the vectors as given.
SLACK = 1e-9


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Columns: the axes of the vectors' second moments, largest first. ``vectors`` has arrays ``v`` of one size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = unit(np.stack(batch.column("v").to_numpy(zero_copy_only=False)).astype(np.float64))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "x"])

    found = vectors.select("v").mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toArrow().sort_by("cell")
    return np.linalg.eigh(found["x"].to_numpy().reshape(size, size))[1][:, ::-1].copy()


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of the pairs of rows of ``a`` and ``b`` with a cosine of ``least`` or more."""
    ua, ub = unit(a), unit(b)
    ra, rb = ua @ axes, ub @ axes
    rest_a, rest_b = (np.sqrt(np.maximum(0, np.cumsum(r[:, ::-1] ** 2, axis=1)[:, ::-1])) for r in (ra, rb))
    bound = lambda i, j, at: rest_a[i, at] * rest_b[j, at] if at < ra.shape[1] else 0.0
    first = ra[:, :STEP] @ rb[:, :STEP].T
    reach = first + (np.outer(rest_a[:, STEP], rest_b[:, STEP]) if ra.shape[1] > STEP else 0)
    left, right = np.nonzero(reach >= least - SLACK)
    for start in range(0, len(left), PAIRS_AT_ONCE):
        i, j = left[start : start + PAIRS_AT_ONCE], right[start : start + PAIRS_AT_ONCE]
        done = first[i, j]
        for at in range(STEP, ra.shape[1], STEP):
            done = done + np.einsum("ij,ij->i", ra[i, at : at + STEP], rb[j, at : at + STEP])
            alive = done + bound(i, j, at + STEP) >= least - SLACK
            i, j, done = i[alive], j[alive], done[alive]
        cosine = np.einsum("ij,ij->i", a[i], b[j]) / np.sqrt(np.einsum("ij,ij->i", a[i], a[i]) * np.einsum("ij,ij->i", b[j], b[j]))
        yield i[cosine >= least], j[cosine >= least]


def _joined(links: Iterator[tuple[np.ndarray, np.ndarray]], size: int) -> list[tuple[int, int]]:
    """At most ``size - 1`` of the links, which connect what all of them connect."""
    group, kept = np.arange(size), []
    for i, j in links:
        while len(i := i[apart := group[i] != group[j]]):
            j = j[apart]
            a, b = int(i[0]), int(j[0])
            kept.append((a, b))
            group[group == group[a]] = group[b]
    return kept


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row ``(id_col, n_links, component, kept)`` per row of ``vectors``.

    Vectors of equal, non-null label and equal length are linked at a cosine
    of ``least`` or more. ``n_links`` counts the other rows linked directly,
    ``component`` is the smallest id reachable, and ``kept`` marks the rows
    whose id that is. A vector that is null, all zero or holds a null or
    non-finite number links with nothing. Equal vectors are compared once.
    """
    rows = vectors.select(vectors[id_col].alias("id"), vectors[label_col].alias("label"), vectors[vector_col].cast("array<double>").alias("v"))
    sound = F.col("label").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.select("id", F.when(sound, F.col("label")).alias("label"), F.when(sound, F.transform("v", lambda x: x + F.lit(0.0))).alias("v"))
    distinct = stored(rows.where("v is not null").groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    axes = {r.n: principal_axes(distinct.where(F.size("v") == r.n), r.n) for r in distinct.select(F.size("v").alias("n")).distinct().collect()}
    width = float(np.sqrt(2 - 2 * least)) + SLACK

    @F.pandas_udf("long")
    def cell(v: pd.Series) -> pd.Series:
        return pd.Series([int(np.floor(x @ axes[len(x)][:, 0] / np.linalg.norm(x) / width)) for x in v], dtype="int64")

    placed = distinct.select("label", F.size("v").alias("n"), cell("v").alias("cell"), "node", "copies", "v")
    key = ["label", "n", "cell"]
    tiles = stored(placed, "placed-vectors")
    sizes = tiles.groupBy(*key).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    around = sizes
    for name, step in (("after", -1), ("before", 1)):
        around = around.join(sizes.select("label", "n", (F.col("cell") + step).alias("cell"), F.col("tiles").alias(name)), key, "left")
    mine = tiles.join(around.fillna(0, ["after", "before"]), key).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    up_to = lambda n, f: F.transform(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")), f)
    pair = lambda c, a, d, b, side: F.struct(c.alias("cell"), a.cast("int").alias("a"), F.lit(d).alias("next"), b.cast("int").alias("b"), F.lit(side).alias("side"))
    here, tile = F.col("cell"), F.col("tile")
    meets = F.concat(
        up_to(F.col("tiles"), lambda k: pair(here, F.least(k, tile), 0, F.greatest(k, tile), 0)),
        up_to(F.col("after"), lambda k: pair(here, tile, 1, k, 0)),
        up_to(F.col("before"), lambda k: pair(here - 1, k, 1, tile, 1)),
    )
    met = mine.select("label", "n", "node", "copies", "v", "tile", F.explode(meets).alias("m")).select("label", "n", "m.*", "node", "copies", "v", "tile")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        top = group.iloc[0]
        alone = top["next"] == 0 and top["a"] == top["b"]
        first = (group["side"] == 0) if top["next"] else (group["tile"] == top["a"])
        a, b = group[first], group if alone else group[~first]
        if not len(a) or not len(b):
            return pd.DataFrame({"node": [], "links": [], "other": []})
        links = np.zeros(len(a)), np.zeros(len(b))
        ca, cb = a["copies"].to_numpy(), b["copies"].to_numpy()

        def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for i, j in near_pairs(np.stack(a["v"]), np.stack(b["v"]), axes[int(top["n"])], least):
                if alone:
                    i, j = i[i < j], j[i < j]
                links[0][:] += np.bincount(i, cb[j], len(a))
                links[1][:] += np.bincount(j, ca[i], len(b))
                yield i, j if alone else j + len(a)

        nodes = np.r_[a["node"], [] if alone else b["node"]].astype(np.int64)
        chosen = np.array(_joined(counted(), len(nodes)), np.int64).reshape(-1, 2)
        total = links[0] + links[1] if alone else np.concatenate(links)
        some = np.flatnonzero(total)
        return pd.DataFrame({
            "node": np.r_[nodes[some], nodes[chosen[:, 0]]],
            "links": np.r_[total[some], np.zeros(len(chosen))].astype(np.int64),
            "other": np.r_[nodes[some], nodes[chosen[:, 1]]],
        })

    found = stored(met.groupBy("label", "n", "cell", "a", "next", "b").applyInPandas(compare, "node long, links long, other long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    reach = connected_components(found.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = distinct.select("label", "v", "node", "first", "copies").join(counts, "node", "left").join(reach, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    least_id = named.groupBy("component").agg(F.min("first").alias("least"))
    classes = named.join(least_id, "component").select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "least")
    found = rows.join(classes, ["label", "v"], "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("least", "id").alias("component"))
    return found.select(F.col("id").alias(id_col), "n_links", "component", F.col("id").eqNullSafe(F.col("component")).alias("kept"))
