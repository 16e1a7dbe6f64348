"""Divergences of sources against a plain count over all documents and pairs."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tablekit.llm import source_divergence

DOCS = "doc_id long, text string, lang string, source string, value int, block int"


def plain_divergences(rows: list[tuple], least_docs: int, most_terms: int) -> list[tuple]:
    used, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    found = []
    for (lang, source), counts in used.items():
        terms = [t for t, n in holders[lang].items() if n >= least_docs]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in terms) + len(terms)) for t in terms}
        others = {s: c for (other, s), c in used.items() if other == lang}
        p, q = shares(counts), shares(sum(others.values(), Counter()))
        pairs = [(s, sum((p[t] - r[t]) ** 2 // r[t] for t in terms)) for s, c in others.items() if s != source for r in [shares(c)]]
        above = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in terms if counts[t] and p[t] > q[t]]
        for part, values in (("pair", pairs), ("term", above)):
            ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            found += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked) if part == "pair" or k < most_terms]
    return sorted(found)


@pytest.mark.parametrize("sources, terms", [(32, 8192), (3, 5)])
def test_every_pair_and_term(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(source_divergence, "SOURCES_IN_BLOCK", sources)
    monkeypatch.setattr(source_divergence, "TERMS_IN_BLOCK", terms)
    monkeypatch.setattr(source_divergence, "TERMS_AT_ONCE", 20)
    rng = random.Random(6)
    words = [w + x for w in ("the", "É", "Word", "zz", "語", "\U0001F600", "￰") for x in ("", "a", "B", "ü")]
    rows = [(k, " ".join(rng.choices(words[: rng.randrange(1, len(words))], k=30)), rng.choice(["en", "de"]), f"s{rng.randrange(8)}", 1, 1) for k in range(90)]
    rows += rows[:7]
    rows += [(200, None, None, None, 0, 0), (201, "", "en", None, 0, 0), (202, "1 2 3", "fr", "x", 0, 0), (203, "only once", "fr", "y", 0, 0), (None, "The the-THE " * 50_000, "en", "long", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = source_divergence.source_divergences(docs, most_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_divergences(rows, 3, 4)


def test_no_documents(spark):
    assert source_divergence.source_divergences(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_of_large_counts_are_exact():
    for count, total in ((1, 3), (10**15 // 7, 10**15), (10**14 + 1, 10**14 + 3), (5, 5)):
        assert source_divergence.share(count, total) == 1 + 10**9 * count // total
