"""Patches between two versions of files against a plain longest common subsequence."""

import random

import pytest

from tablekit.operators import line_changes as lc


def plain_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(row[j], last[j + 1])
    return row[-1]


def patched(before, changes):
    """``before`` ({at: line}) after a patch: kept lines in order, with the added ones between them at their places."""
    removed = {c.at for c in changes if c.change == "remove"}
    added = {c.at: c.line for c in changes if c.change == "add"}
    kept = iter([line for at, line in sorted(before.items()) if at not in removed])
    return kept, added


def check_patch(before, after, changes):
    assert all(before[c.at] == c.line if c.change == "remove" else after[c.at] == c.line for c in changes)
    kept, added = patched(before, changes)
    assert [added[at] if at in added else next(kept) for at in sorted(after)] == [line for _, line in sorted(after.items())]
    assert not list(kept)


def test_pairing_is_longest():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(rng.choice([2, 5, 30])) for _ in range(rng.randrange(25))] for _ in range(2))
        pairs = lc.longest_pairing(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == plain_length(a, b)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("piece_lines", [3, 20, 5000])
def test_patch_is_shortest_however_files_are_cut(spark, piece_lines):
    rng = random.Random(piece_lines)
    files = {"empty": ([], []), "gone": (["a", "b"], []), "new": ([], ["a", None]), "same": (["a", "", "b"] * 30, ["a", "", "b"] * 30)}
    for k in range(12):
        before = [rng.choice(["", "", "x", "y"]) if rng.random() < 0.3 else f"line {k} {n}" for n in range(150)]
        after = [line for line in before if rng.random() > 0.1]
        for _ in range(rng.randrange(12)):
            after.insert(rng.randrange(len(after)), rng.choice(["", "x", "added", *before]))
        if k % 3 == 0:  # a block that moved
            after = after[40:60] + after[:40] + after[60:]
        files[f"file {k}"] = (before, after)
    tables = [spark.createDataFrame([(name, 3 * at, line) for name, versions in files.items() for at, line in enumerate(versions[side])], "file string, at int, line string") for side in (0, 1)]
    found = lc.line_changes(*tables, piece_lines=piece_lines).collect()
    for name, (before, after) in files.items():
        changes = [c for c in found if c.file == name]
        assert len(changes) == len(before) + len(after) - 2 * plain_length(before, after), name
        check_patch({3 * at: line for at, line in enumerate(before)}, {3 * at: line for at, line in enumerate(after)}, changes)


def test_long_files_are_cut(spark):
    lines = [(f"f{k}", at, "" if at % 10 == 0 else f"{k} {at}") for k in range(2) for at in range(1000)]
    both = spark.createDataFrame([(*row, side) for row in lines for side in (0, 1)], "file string, at long, line string, side int")
    assert lc._free_cuts(both, 50).count() == 40
