"""Influence scores against plain repetition of the defining equation."""

import numpy as np
import pytest

from tablekit.operators.graph import pagerank, pass_on, weighted_links
from tablekit.plans import heroes


def plain_scores(edges: set, vertices: list) -> np.ndarray:
    place = {v: k for k, v in enumerate(vertices)}
    src, dst = (np.array([place[e[side]] for e in edges], int) for side in (0, 1))
    n, out = len(vertices), np.bincount([place[a] for a, _ in edges], minlength=len(vertices))
    score = np.full(n, 1 / n)
    for _ in range(400):
        score = 0.15 / n + 0.85 * (np.bincount(dst, (score / np.maximum(out, 1))[src], n) + score[out == 0].sum() / n)
    return score


@pytest.mark.parametrize("edges, alone", [
    ([(k, k + 1) for k in range(60)], [100]),  # a chain, passed on slowly
    ([(k, (k + 1) % 50) for k in range(50)] + [(0, 25), (7, 7)], []),  # a ring with a self-loop
    ([(0, k) for k in range(1, 40)] + [(k, 0) for k in range(1, 20)] * 3 + [(None, 1), (1, None)], [77]),  # a hub, repeats, nulls
    ([], [1, 2, 3]),
])
def test_scores(spark, edges, alone):
    table = spark.createDataFrame(edges, "src long, dst long")
    vertices = sorted({v for e in edges for v in e if v is not None} | set(alone))
    found = {r.vertex: r.score for r in pagerank(table, spark.createDataFrame([(v,) for v in vertices + vertices[:3]], "vertex long")).collect()}
    expected = plain_scores({e for e in edges if None not in e}, vertices)
    assert sorted(found) == vertices
    assert np.abs(np.array([found[v] for v in vertices]) / expected - 1).max() < 1e-3


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_hero_scores(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    lines = [r.line.split() for r in heroes.hero_files(spark, data_dir).where("file = 'graph'").collect()]
    edges = {(int(p[0]), int(q)) for p in lines for q in p[1:] if p[0].isdigit() and q.isdigit()}
    vertices = sorted({int(i) for p in lines for i in p if i.isdigit()})
    found = {r.vertex: r.score for r in heroes.hero_influence_scores(spark, data_dir).collect()}
    assert sorted(found) == vertices
    assert np.abs(np.array([found[v] for v in vertices]) / plain_scores(edges, vertices) - 1).max() < 1e-3


def test_no_vertices(spark):
    assert pagerank(spark.createDataFrame([], "src long, dst long"), spark.createDataFrame([], "vertex long")).count() == 0


def test_passes_do_not_send_scores_through_the_driver(spark):
    """Scores are joined without a broadcast, however few they are."""
    links = weighted_links(spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 3)], "src long, dst long"), 0.5)
    twice = pass_on(links, pass_on(links, spark.createDataFrame([(1, 8.0), (2, 4.0)], "vertex long, x double")))
    assert [tuple(r) for r in twice.collect()] == [(3, 1.0)]
    assert "Broadcast" not in twice._jdf.queryExecution().executedPlan().toString()
