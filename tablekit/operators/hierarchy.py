"""Trees stored as node rows with a nullable parent id.

Traversals run level by level from the roots: each level is one join of the
current frontier with the child edges, and the frontier is checkpointed so
the plan never grows with the depth and a lost executor recomputes at most
one level. The number of Spark jobs equals the tree depth, not the node
count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import cut_lineage


def resolve_parents(nodes: DataFrame, id: str, parent: str, root_values: Sequence = (0,)) -> DataFrame:
    """``(id, parent)`` where parent is null for a root: a parent that is
    null, listed in ``root_values`` or names no node ends the chain.
    Keeps ``is_true_root``: the node's own parent is one of ``root_values``.
    """
    ids = nodes.select(F.col(id).alias("_pid")).distinct()
    cand = nodes.select(
        F.col(id).alias("id"),
        F.when(~F.col(parent).isin(list(root_values)), F.col(parent)).alias("_p"),
        F.coalesce(F.col(parent).isin(list(root_values)), F.lit(False)).alias("is_true_root"),
    )
    joined = cand.join(ids, cand["_p"] == ids["_pid"], "left")
    return joined.select("id", F.col("_pid").alias("parent"), "is_true_root")


def ancestor_paths(nodes: DataFrame, id: str, parent: str, root_values: Sequence = (0,)) -> DataFrame:
    """Root-first array of each node's ancestors (without itself), its depth,
    and ``root`` (the topmost ancestor, the node itself for a root).

    Roots are nodes whose parent is null, in ``root_values`` or unknown. Trees
    may be of any depth; a node on or below a cycle has no root and raises an
    error.
    """
    edges = cut_lineage(resolve_parents(nodes, id, parent, root_values))
    level = edges.filter(F.col("parent").isNull()).select(
        "id", F.array().cast("array<bigint>").alias("ancestors"), F.col("id").alias("root")
    )
    level = cut_lineage(level)
    levels = [level]
    children = edges.filter(F.col("parent").isNotNull()).select(
        F.col("id").alias("_cid"), F.col("parent").alias("_cp")
    )
    while True:
        nxt = children.join(level, children["_cp"] == level["id"]).select(
            F.col("_cid").alias("id"),
            F.concat(F.col("ancestors"), F.array(F.col("id").cast("bigint"))).alias("ancestors"),
            "root",
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    lost = children.join(out, children["_cid"] == out["id"], "left_anti").select("_cid").head()
    if lost:
        raise ValueError(f"node {lost[0]} is on or below a cycle")
    return out.select(
        F.col("id").alias(id), "ancestors", F.size("ancestors").alias("depth"), "root"
    )


def leaf_nodes(nodes: DataFrame, id: str, parent: str) -> DataFrame:
    """Nodes that are nobody's parent (an anti join; null parents ignored)."""
    parents = nodes.select(F.col(parent).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    return nodes.join(parents, nodes[id] == parents["_p"], "left_anti")


def children_of_reachable(nodes: DataFrame, id: str, parent: str, root_values: Sequence = (0,)) -> DataFrame:
    """``(parent, child)`` pairs for every node reachable from a true root
    (a node whose parent is one of ``root_values``)."""
    paths = ancestor_paths(nodes, id, parent, root_values)
    edges = resolve_parents(nodes, id, parent, root_values)
    true_roots = edges.filter("is_true_root").select(F.col("id").alias("_r"))
    reach = paths.join(true_roots, paths["root"] == true_roots["_r"], "left_semi").select(
        F.col(id).alias("_n")
    )
    return (
        edges.filter(F.col("parent").isNotNull())
        .join(reach, F.col("id") == F.col("_n"), "left_semi")
        .select(F.col("parent").alias("parent"), F.col("id").alias("child"))
    )


def tree_to_json(nodes: DataFrame, id: str, parent: str, fields: Sequence[str],
                 root_values: Sequence = (0,), children_key: str = "children") -> DataFrame:
    """One nested JSON document per root: ``{<fields>..., "children": [...]}``
    with children sorted by id, built from the deepest level up. Each
    level is one ``groupBy`` of child documents by parent; a whole tree ends
    up in one row, so a single tree must fit in a row.
    """
    paths = ancestor_paths(nodes, id, parent, root_values)
    edges = resolve_parents(nodes, id, parent, root_values)
    info = (
        nodes.select(id, *[f for f in fields if f != id])
        .join(paths.select(id, "depth"), id)
        .join(edges.select(F.col("id").alias(id), F.col("parent").alias("_parent")), id)
    )
    info = cut_lineage(info)
    max_depth = info.agg(F.max("depth")).first()[0]
    if max_depth is None:
        return nodes.sparkSession.createDataFrame([], f"root_{id} bigint, doc string")
    below = None
    for d in range(max_depth, -1, -1):
        lv = info.filter(F.col("depth") == d).withColumn("_h", F.to_json(F.struct(*[F.col(f) for f in fields])))
        if below is None:
            lv = lv.withColumn("_kids", F.lit(""))
        else:
            child_doc = F.struct(F.col(id).alias("k"), F.col("doc").alias("d"))
            grouped = below.groupBy(F.col("_parent").alias("_gp")).agg(
                F.array_join(F.transform(F.sort_array(F.collect_list(child_doc)), lambda c: c["d"]), ",").alias("_kids")
            )
            lv = lv.join(grouped, lv[id] == grouped["_gp"], "left")
        doc = F.concat(
            F.expr("substring(_h, 1, length(_h) - 1)"),
            F.lit(f',"{children_key}":['),
            F.coalesce(F.col("_kids"), F.lit("")),
            F.lit("]}"),
        )
        below = cut_lineage(lv.select(id, "_parent", doc.alias("doc")))
    return below.select(F.col(id).alias(f"root_{id}"), "doc")


def organisation_totals(nodes: DataFrame, id: str, parent: str, value: str, root_values: Sequence = (0,)) -> DataFrame:
    """``(id, n_direct, n_below, below)`` for every node with others below it:
    how many lead to it at once and in any number of steps, and their sum of ``value``.

    Each node climbs to its parents one step a round, until there is none or
    it would meet itself or a node it has passed, so circles end too. A round
    moves one row per node, however wide the tree is.
    """
    edges = cut_lineage(resolve_parents(nodes, id, parent, root_values).select("id", "parent"))
    ups = edges.where("parent IS NOT NULL AND parent <> id").select(F.col("id").alias("_at"), "parent")
    values = nodes.select(F.col(id).alias("id"), F.col(value).alias("value"))
    climbed = cut_lineage(values.select("id", "value", F.col("id").alias("at"), F.array().cast("array<bigint>").alias("passed")))
    found = None
    while True:
        step = climbed.join(ups, climbed["at"] == ups["_at"]).where("parent <> id AND NOT array_contains(passed, parent)")
        climbed = cut_lineage(step.select("id", "value", F.col("parent").alias("at"), F.concat("passed", F.array("parent")).alias("passed")))
        if climbed.isEmpty():
            break
        above = climbed.groupBy("at").agg(F.count_if(F.size("passed") == 1).alias("n_direct"), F.count("*").alias("n_below"), F.sum("value").alias("below"))
        found = above if found is None else found.unionByName(above)
    if found is None:
        found = climbed.select("at", F.lit(0).alias("n_direct"), F.lit(0).alias("n_below"), F.col("value").alias("below"))
    return found.groupBy(F.col("at").alias(id)).agg(F.sum("n_direct").alias("n_direct"), F.sum("n_below").alias("n_below"), F.coalesce(F.sum("below"), F.lit(0)).alias("below"))
