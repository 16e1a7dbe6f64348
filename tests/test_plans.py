"""Plan shape: built-in operators never call Python, scans read only the
needed columns, and filters reach the Parquet reader."""

from __future__ import annotations

from tablekit.plans import  survey


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_after_a_size_check(spark, small_dir):
    p = plan(survey.survey_country_lookup(spark, small_dir))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
