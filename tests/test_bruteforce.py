"""Jobs without a SQL statement, checked against plain-Python versions of
the same rules computed over the same rows."""

from __future__ import annotations

import ast
import collections
import json
import re

import duckdb
import numpy as np
import pytest

from tablekit.plans import films, models, payments, rsvp, staff
from tests.conftest import data_root

SCALES = ["sf0.001", "odd"]


def table(data_dir: str, name: str, cols: str = "*"):
    return duckdb.connect().execute(f"SELECT {cols} FROM '{data_dir}/{name}.parquet'").fetchall()


def bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def literal_list(text):
    try:
        v = ast.literal_eval(text) if text is not None else None
    except (ValueError, SyntaxError):
        return None
    return v if isinstance(v, list) else None


@pytest.mark.parametrize("scale", SCALES)
def test_film_jobs_match_python_literal_parsing(spark, scale):
    d = f"{data_root()}/{scale}"
    rows = table(d, "film_credits", '"cast", crew, id')
    exp_cast, exp_fail, exp_crew, by_person = [], [], [], collections.defaultdict(set)
    for cast, crew, fid in rows:
        c = literal_list(cast)
        if c is None:
            exp_fail.append((fid, cast))
        elif fid is not None:
            for m in c:
                cid = m.get("cast_id")
                exp_cast.append((fid, m.get("order"), None if cid is None else str(cid), m.get("id"), m.get("name"),
                                 m.get("character")))
                by_person[m.get("id")].add(fid)
        w = literal_list(crew)
        if w is not None and fid is not None:
            exp_crew.extend((fid, m.get("department"), m.get("job"), m.get("id"), m.get("name")) for m in w)
    assert bag(films.film_cast_explode(spark, d).collect()) == bag(exp_cast)
    assert bag(films.film_credits_parse_failures(spark, d).collect()) == bag(exp_fail)
    assert bag(films.film_crew_explode(spark, d).collect()) == bag(exp_crew)
    perf = {r["person_id"]: (list(r["films"]), r["n_films"]) for r in films.film_performer_credits(spark, d).collect()}
    assert perf == {p: (sorted(f), len(f)) for p, f in by_person.items()}


def split_outside_quotes(line: str) -> list[str]:
    pieces, cur, quotes_after = [], [], [line[i + 1:].count('"') for i in range(len(line))]
    for i, ch in enumerate(line):
        if ch == "," and quotes_after[i] % 2 == 0:
            pieces.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    pieces.append("".join(cur))
    return pieces


def csv_fields(line: str) -> list[str]:
    import csv

    return next(csv.reader([line]))


def title(s: str) -> str:
    return " ".join(w[:1].upper() + w[1:] for w in s.lower().split(" "))


def money(text: str) -> str:
    from decimal import ROUND_HALF_UP, Decimal

    return f"{Decimal(text.strip()).quantize(Decimal('0.01'), rounding=ROUND_HALF_UP):,.2f}"


@pytest.mark.parametrize("scale", SCALES)
def test_payment_split_and_stream_clean_match_python(spark, scale):
    d = f"{data_root()}/{scale}"
    lines = table(d, "payment_files", "file_name, line_no, line")
    got = {(r[0], r[1]): (list(r[2]), r[3]) for r in payments.payment_split_outside_quotes(spark, d).collect()}
    assert got == {(f, n): (split_outside_quotes(line), len(split_outside_quotes(line))) for f, n, line in lines}
    exp = []
    for f, n, line in lines:
        if line == "":
            continue
        ok = len(split_outside_quotes(line)) == 3
        if ok:
            s, r, a = csv_fields(line)
            try:
                float(a)
            except ValueError:
                ok = False
        exp.append((f, n, title(s.strip()), title(r.strip()), money(a), None) if ok else (f, n, None, None, None, line))
    clean = payments.payment_stream_clean(spark, d).drop("processed_at").collect()
    assert bag(clean) == bag(exp)


def org_docs(emps):
    ids = {e[0] for e in emps}
    parent = {e[0]: (e[2] if e[2] not in (None, 0) and e[2] in ids else None) for e in emps}
    kids = collections.defaultdict(list)
    for e in emps:
        if parent[e[0]] is not None:
            kids[parent[e[0]]].append(e)

    def doc(e):
        return {"empno": e[0], "ename": e[1], "children": [doc(k) for k in sorted(kids[e[0]])]}

    return {e[0]: doc(e) for e in emps if parent[e[0]] is None}


@pytest.mark.parametrize("scale", SCALES)
def test_org_json_matches_python_tree(spark, scale):
    d = f"{data_root()}/{scale}"
    exp = org_docs(table(d, "employees", "empno, ename, mgr"))
    got = {r[0]: json.loads(r[1]) for r in staff.employee_org_json(spark, d).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_rsvp_flatten_to_text_matches_python(spark, scale):
    d = f"{data_root()}/{scale}"
    got = {(r["kafka_partition"], r["kafka_offset"]): r.asDict() for r in rsvp.rsvp_flatten_to_text(spark, d).collect()}
    for part, off, value in table(d, "rsvp_stream", "kafka_partition, kafka_offset, value"):
        try:
            m = json.loads(value) if value is not None else None
        except json.JSONDecodeError:
            m = None
        if not isinstance(m, dict):
            assert (part, off) not in got
            continue
        row = got[(part, off)]
        topics = (m.get("group") or {}).get("group_topics") or []
        names = [t.get("topic_name") for t in topics if isinstance(t, dict)]
        assert row["group_group_topics_topic_name"] == " | ".join(str(n) for n in names if n is not None)
        member = m.get("member") or {}
        assert row["member_member_name"] == ("" if member.get("member_name") is None else member["member_name"])
        assert row["response"] == ("" if m.get("response") is None else m["response"])


@pytest.mark.parametrize("scale", SCALES)
def test_score_partitions_matches_numpy_nearest_centroid(spark, scale):
    d = f"{data_root()}/{scale}"
    rows = [r for r in table(d, "embeddings", "vec_id, embedding, label") if r[1] is not None]
    by_label = collections.defaultdict(list)
    for _, e, lab in rows:
        if lab is not None:
            by_label[lab].append(np.array(e, dtype="float64"))
    labels = sorted(by_label)
    centers = np.stack([np.mean(by_label[k], axis=0) for k in labels])
    exp = {}
    for vid, e, _ in rows:
        dist = ((centers - np.array(e, dtype="float64")) ** 2).sum(axis=1)
        exp[vid] = labels[int(dist.argmin())]
    got = {r["vec_id"]: r["prediction"] for r in models.score_partitions(spark, d).collect()}
    assert got == exp
    # The model must beat guessing: with k labels chance is 1/k.
    accuracy = np.mean([exp[v] == lab for v, _, lab in rows if lab is not None])
    assert accuracy > 2 / len(labels)


def test_rating_udf_surface_counts_every_row(spark):
    d = f"{data_root()}/sf0.001"
    out = {(r["table"], r["function"], r["value"]): r["n"] for r in models.rating_udf_surface(spark, d).collect()}
    ratings = [r[0] for r in table(d, "movie_ratings", "rating")]
    exp = collections.Counter(models.rating_feeling(r) for r in ratings)
    assert {k[2]: v for k, v in out.items() if k[1] == "rating_feeling"} == dict(exp)
    stars = collections.Counter(str(int(np.floor(r + 0.5))) for r in ratings)
    assert {k[2]: v for k, v in out.items() if k[1] == "whole_stars"} == dict(stars)
    ages = collections.Counter(models.age_band(a) for (a,) in table(d, "survey_answers", "Age"))
    assert {k[2]: v for k, v in out.items() if k[1] == "age_band"} == dict(ages)
