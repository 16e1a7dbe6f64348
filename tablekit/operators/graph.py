"""Graphs as edge tables ``(src, dst)``: parsing adjacency lists, degrees
and breadth-first search.

Breadth-first search expands a frontier one hop per round: the frontier is
joined with the out-edges, vertices already visited are removed with an anti
join, and the new frontier is checkpointed. A frontier whose row count is
within ``BROADCAST_MAX_ROWS`` is broadcast to the edge scan, a larger one is
shuffle-joined (adaptive execution splits hub vertices with very many
out-edges). The number of Spark jobs grows with the search depth, never with
the graph size, and no round collects vertices to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import cut_lineage

BROADCAST_MAX_ROWS = 2_000_000
# Passes along the edges in each round of the influence scores.
PASSES = 5


def adjacency_to_edges(df: DataFrame, col: str) -> DataFrame:
    """Lines ``id n1 n2 ...`` (runs of whitespace, leading and trailing
    ignored) to directed edges ``id -> n``; one row per listing, lines with
    only a source give none, non-numeric ids are dropped."""
    parts = F.split(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""), r"\s+")
    rows = df.select(F.get(parts, 0).try_cast("bigint").alias("src"),
                     F.explode(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))).alias("_d"))
    return rows.select("src", F.col("_d").try_cast("bigint").alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def vertex_degree(edges: DataFrame, out: str = "degree") -> DataFrame:
    """Listed neighbours per source vertex, repeats included."""
    return edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias(out))


def most_connected(degrees: DataFrame, out: str = "degree") -> DataFrame:
    """The vertices with the largest degree (ties all kept)."""
    top = degrees.agg(F.max(out).alias("_top"))
    return degrees.join(top, degrees[out] == top["_top"]).drop("_top")


def _join_frontier(edges: DataFrame, frontier: DataFrame, size: int) -> DataFrame:
    f = F.broadcast(frontier) if size <= BROADCAST_MAX_ROWS else frontier
    return edges.join(f, edges["src"] == f["_v"]).select(F.col("dst").alias("vertex"))


def bfs_distances(edges: DataFrame, source: int, max_depth: int = 10, target: int | None = None) -> DataFrame:
    """Fewest hops from ``source`` to every vertex reachable within
    ``max_depth`` edges (the source at 0); unreached vertices are absent.
    With ``target`` the search stops after the round that reaches it."""
    spark = edges.sparkSession
    e = cut_lineage(edges.select("src", "dst").distinct())
    visited = spark.createDataFrame([(source, 0)], "vertex bigint, distance int")
    frontier = spark.createDataFrame([(source,)], "_v bigint")
    size = 1
    for depth in range(1, max_depth + 1):
        nxt = _join_frontier(e, frontier, size).distinct()
        nxt = nxt.join(visited.select(F.col("vertex").alias("_seen")), F.col("vertex") == F.col("_seen"), "left_anti")
        nxt = cut_lineage(nxt.select("vertex", F.lit(depth).alias("distance")))
        size = nxt.count()
        if size == 0:
            break
        visited = cut_lineage(visited.unionByName(nxt))
        if target is not None and nxt.filter(F.col("vertex") == target).limit(1).count():
            break
        frontier = nxt.select(F.col("vertex").alias("_v"))
    return visited


def degrees_of_separation(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """One row: ``hops``, the fewest edges from source to target (null when
    not reached within ``max_depth``), and ``n_hits``, the distinct vertices
    at depth ``hops - 1`` with an edge to the target (0 when unreached)."""
    spark = edges.sparkSession
    dist = bfs_distances(edges, source, max_depth, target=target)
    hops = dist.filter(F.col("vertex") == target).select(F.col("distance").alias("hops"))
    into = edges.filter(F.col("dst") == target).select(F.col("src").alias("vertex")).distinct()
    near = into.join(dist, "vertex").select("distance")
    hits = near.join(hops, near["distance"] == hops["hops"] - 1).agg(F.count(F.lit(1)).alias("n_hits"))
    base = spark.createDataFrame([(source, target)], "source bigint, target bigint")
    return base.crossJoin(hops.agg(F.max("hops").alias("hops"))).crossJoin(hits).select(
        "source", "target", F.col("hops").cast("int"),
        F.when(F.col("hops").isNull(), F.lit(0)).otherwise(F.col("n_hits")).cast("bigint").alias("n_hits"),
    )


def weighted_links(edges: DataFrame, damping: float) -> DataFrame:
    """Each edge once as ``(src, dst, part)``: the part of its score that a vertex passes on along it."""
    known = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL").distinct()
    parts = known.groupBy("src").agg((F.lit(damping) / F.count("*")).alias("part"))
    return cut_lineage(known.join(parts.hint("merge"), "src"))


def pass_on(links: DataFrame, scores: DataFrame) -> DataFrame:
    """What each vertex gets when all pass on their ``scores`` (vertex, x) along the links.

    Both are shuffled: a broadcast would take all scores through the driver
    in every pass."""
    met = links.join(scores.hint("merge"), links["src"] == scores["vertex"])
    return met.groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("part") * F.col("x")).alias("x"))


def pagerank(edges: DataFrame, vertices: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, most_rounds: int = 100) -> DataFrame:
    """Influence scores ``(vertex, score)`` that add up to 1.

    ``edges`` (src, dst) count once each, ``vertices`` (vertex) lists every
    vertex. A vertex passes ``damping`` of its score on in equal parts along
    its edges; one that no edge leaves shares it with all vertices. No score is
    off by more than ``tolerance`` of its value.

    Up to a common factor the scores solve ``score = 1 + passed on score``.
    Each round passes the remaining error on a few times and adds the mix of
    the results that leaves the smallest error, which takes far fewer passes
    than plain repetition. Only sums over all vertices reach the driver.
    """
    vertices = cut_lineage(vertices.select("vertex").where("vertex IS NOT NULL").distinct())
    links = weighted_links(edges, damping)
    passes = [f"x{k}" for k in range(PASSES + 1)]
    state = vertices.select("vertex", F.lit(0.0).alias("score"), F.lit(1.0).alias("x0"))
    for _ in range(most_rounds):
        found, last = state, state.select("vertex", F.col("x0").alias("x"))
        for name in passes[1:]:
            last = pass_on(links, last)
            found = found.unionByName(last.withColumnRenamed("x", name), allowMissingColumns=True)
        state = cut_lineage(found.groupBy("vertex").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ["score", *passes]]))
        products = state.agg(*[F.sum(F.col(a) * F.col(b)) for a in passes for b in passes]).first()
        gram = np.array([p or 0.0 for p in products]).reshape(len(passes), -1)
        gone = np.eye(len(passes))[:, :-1] - np.eye(len(passes), k=-1)[:, :-1]  # what adding each pass takes off the error
        mix = np.linalg.lstsq(gone.T @ gram @ gone, gone.T @ gram[:, 0], rcond=None)[0]
        combine = lambda weights: sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights, passes)), F.lit(0.0))
        state = state.select("vertex", (F.col("score") + combine(mix)).alias("score"), combine(np.eye(len(passes))[0] - gone @ mix).alias("x0"))
        reached = state.agg(F.max(F.abs("x0")).alias("error"), F.sum("score").alias("whole")).first()
        # Before scaling, an error of e in the equations shifts no score by more than the share e.
        if (reached.error or 0.0) < tolerance / 2:
            return state.select("vertex", (F.col("score") / F.lit(reached.whole)).alias("score"))
    raise RuntimeError(f"no scores within {tolerance} after {most_rounds} rounds")


def adjacency_vertices(df: DataFrame, col: str) -> DataFrame:
    """Every numeric id on the lines of an adjacency list, once, those without neighbours included."""
    ids = F.split(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""), r"\s+")
    return df.select(F.explode(F.transform(ids, lambda i: i.try_cast("bigint"))).alias("vertex")).where("vertex IS NOT NULL").distinct()
