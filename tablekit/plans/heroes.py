"""Jobs over a comic-hero co-appearance graph (``hero_files``: file, line).

``graph`` lines list a hero id and the ids it appears with; ``names`` lines
are ``id "NAME"``. Heroes 1 to 40 are hubs, so joins against their edges
lean on adaptive skew handling and size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.graph import (
    adjacency_to_edges,
    adjacency_vertices,
    bfs_distances,
    degrees_of_separation,
    most_connected,
    pagerank,
    vertex_degree,
)
from tablekit.operators.nested import parse_id_names
from tablekit.sources.tables import load_table

# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# ---------------------------------------------------------------------------

HERO_EDGES_SQL = r"""
SELECT TRY_CAST(p[1] AS BIGINT) AS src, TRY_CAST(unnest(p[2:]) AS BIGINT) AS dst FROM (
  SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p
  FROM hero_files WHERE file = 'graph'
)
"""

HERO_ADJACENCY_EDGES_SQL = f"SELECT src, dst FROM ({HERO_EDGES_SQL}) WHERE src IS NOT NULL AND dst IS NOT NULL"

HERO_NAMES_PARSE_SQL = """
SELECT TRY_CAST(trim(p[1]) AS BIGINT) AS hero_id, p[2] AS name FROM (
  SELECT string_split(line, '"') AS p FROM hero_files WHERE file = 'names'
) WHERE len(p) >= 2 AND TRY_CAST(trim(p[1]) AS BIGINT) IS NOT NULL
"""

HERO_BFS_DISTANCES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({HERO_ADJACENCY_EDGES_SQL})),
r(v, d) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION
  SELECT e.dst, r.d + 1 FROM r JOIN e ON e.src = r.v WHERE r.d < 10
)
SELECT v AS vertex, CAST(min(d) AS INTEGER) AS distance FROM r GROUP BY v
"""

HERO_DEGREES_OF_SEPARATION_SQL = f"""
WITH d AS ({HERO_BFS_DISTANCES_SQL}),
e AS (SELECT DISTINCT src, dst FROM ({HERO_ADJACENCY_EDGES_SQL})),
h AS (SELECT max(distance) AS hops FROM d WHERE vertex = 2)
SELECT CAST(1 AS BIGINT) AS source, CAST(2 AS BIGINT) AS target, CAST(h.hops AS INTEGER) AS hops,
       CAST(CASE WHEN h.hops IS NULL THEN 0 ELSE
         (SELECT count(DISTINCT e.src) FROM e JOIN d ON d.vertex = e.src WHERE e.dst = 2 AND d.distance = h.hops - 1)
       END AS BIGINT) AS n_hits
FROM h
"""

MOST_CONNECTED_HERO_SQL = f"""
WITH deg AS (SELECT src AS hero_id, count(*) AS degree FROM ({HERO_ADJACENCY_EDGES_SQL}) GROUP BY src),
top AS (SELECT * FROM deg WHERE degree = (SELECT max(degree) FROM deg)),
n AS (SELECT hero_id, min(name) AS name FROM ({HERO_NAMES_PARSE_SQL}) GROUP BY hero_id)
SELECT top.hero_id, CAST(top.degree AS BIGINT) AS degree, n.name FROM top LEFT JOIN n ON n.hero_id = top.hero_id
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def hero_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "hero_files")


def hero_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency_to_edges(hero_files(spark, data_dir).filter(F.col("file") == "graph"), "line")


def hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_id_names(hero_files(spark, data_dir).filter(F.col("file") == "names"), "line", "hero_id", "name")


def hero_adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges, one row per listing."""
    return hero_edges(spark, data_dir)


def hero_names_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hero ids and names from ``id "name"`` lines."""
    return hero_names(spark, data_dir)


def hero_bfs_distances(spark: SparkSession, data_dir: str, source: int = 1, max_depth: int = 10) -> DataFrame:
    """Fewest hops from hero ``source`` to every hero within ``max_depth``."""
    return bfs_distances(hero_edges(spark, data_dir), source, max_depth)


def hero_degrees_of_separation(spark: SparkSession, data_dir: str, source: int = 1, target: int = 2,
                               max_depth: int = 10) -> DataFrame:
    """Hops from one hero to another and the edges reaching the target at that depth."""
    return degrees_of_separation(hero_edges(spark, data_dir), source, target, max_depth)


def most_connected_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hero(es) with the most listed co-appearances, with the name (the
    smallest when a hero is named twice; null when unnamed)."""
    top = most_connected(vertex_degree(hero_edges(spark, data_dir)))
    names = hero_names(spark, data_dir).groupBy("hero_id").agg(F.min("name").alias("name"))
    return top.join(names, top["vertex"] == names["hero_id"], "left").select(
        F.col("vertex").alias("hero_id"), "degree", "name"
    )


def hero_influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every hero: a hero counts for more when influential heroes list it."""
    lines = hero_files(spark, data_dir).filter(F.col("file") == "graph")
    return pagerank(adjacency_to_edges(lines, "line"), adjacency_vertices(lines, "line"))
