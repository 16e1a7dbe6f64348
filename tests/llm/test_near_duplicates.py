"""Fingerprint groups, embedding groups and benchmark hits against plain comparison of all rows."""

import random
import re

import numpy as np
import xxhash

from tablekit.llm.decontamination import find_contamination, without_contaminated
from tablekit.llm.embedding_dedup import near_duplicate_vectors
from tablekit.llm.simhash import keep_one_of_each, near_duplicates, near_links


def smallest_reachable(linked: np.ndarray, ids: list) -> list:
    """For each row the smallest id reachable over a matrix of links."""
    group = list(ids)
    while True:
        after = [min([group[k], *(group[j] for j in np.flatnonzero(linked[k]))]) for k in range(len(ids))]
        if after == group:
            return group
        group = after


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + size]), 42) for k in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_links_at_every_distance(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for bits in (1, 2, 3, 4, 5):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    prints = np.array(sorted(prints), np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    rows = near_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")).collect()
    place = {int(p): k for k, p in enumerate(prints.view(np.int64))}
    found = np.zeros_like(linked)
    for r in rows:
        found[place[r.a], place[r.b]] = found[place[r.b], place[r.a]] = True
    assert not (found & ~linked).any()
    assert smallest_reachable(found, range(len(prints))) == smallest_reachable(linked, range(len(prints)))


def test_document_groups(spark):
    rng = random.Random(7)
    base = [" ".join(rng.choice(["a", "B", "cé", "d\t"]) + str(rng.randrange(99)) for _ in range(200)) for _ in range(8)]
    texts = [t.replace(rng.choice(t.split()), "new", 1) for t in base for _ in range(5)] + base + [None, "", " \n", "one", "one two", base[0]]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [rows[k].fingerprint % (1 << 64) for k in range(len(texts))] == prints.tolist()
    groups = smallest_reachable(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, range(len(texts)))
    assert [rows[k].component for k in range(len(texts))] == groups
    kept = keep_one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups)) and kept.columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0
    assert keep_one_of_each(spark.createDataFrame([(None, "x"), (None, "x"), (None, "y z")], "doc_id long, text string")).count() == 2


def test_embeddings(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 40))
    vectors = [c + rng.normal(scale=s, size=40) for c in centres for s in (0, 0, 0.05, 0.1, 0.15, 0.2, 0.3)]
    labels = [int(k % 3) if k % 17 else None for k in range(len(vectors))]
    odd = [None, [0.0] * 40, [float("nan")] * 40, [float("inf")] * 40, [1.0, None], [1.0, 2.0], [2.0, 4.0], []]
    rows = [(k, v.tolist(), n) for k, (v, n) in enumerate(zip(vectors, labels))] + [(1000 + k, v, 1) for k, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (units @ units.T >= 0.98) & same & ~np.eye(len(units), dtype=bool)
    assert linked.sum() > 20
    assert [found[k].n_links for k in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [found[k].component for k in range(len(vectors))] == smallest_reachable(linked, range(len(vectors)))
    assert [(found[1000 + k].n_links, found[1000 + k].kept) for k in range(len(odd))] == [(0, True)] * 5 + [(1, True), (1, False), (0, True)]


def test_benchmark_hits(spark):
    items = [(1, "One two, three four five six seven eight nine ten eleven!"), (2, "short ITEM"), (3, None), (4, "..."), (5, "one two three four five six seven eight nine ten")]
    texts = ["x one two three four five six seven eight nine ten eleven y", "one two three four five six seven eight nine TEN", "a short-item b short item", "one two three four", None, "", "short", "ten eleven " * 4000]
    expected = [(13, 11, ["1", "5"]), (10, 10, ["1", "5"]), (6, 4, ["2"]), (4, 0, []), (0, 0, []), (0, 0, []), (1, 0, []), (8000, 0, [])]
    docs = spark.createDataFrame([(k, t, "z") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in find_contamination(docs, benchmark).collect()}
    assert [(rows[k].n_words, rows[k].n_hit, rows[k]["items"]) for k in range(len(texts))] == expected
    assert sorted(r.doc_id for r in without_contaminated(docs, benchmark).collect()) == [3, 4, 5, 6, 7]
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert find_contamination(docs.union(docs), benchmark).count() == 2 * len(texts)
