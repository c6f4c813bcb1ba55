"""Every job with reference SQL equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_frames_match, duck_connection
from evpanel import reference_sql
from evpanel.plans import queries, runs

JOBS = {n: getattr(m, n) for m in (queries, runs) for n in reference_sql.available() if hasattr(m, n)}
CHECKED = sorted(JOBS)

# The odd table set has nulls, repeated rows and repeated keys; these jobs
# cover every landed table and rule that the odd rows exercise.
ODD_CHECKED = [
    "candle_bars", "trade_records", "market_listing", "daily_side_volume", "daily_panel",
    "market_panel", "pooled_features", "ticker_features", "series_report", "ticker_report",
    "score_request_features", "momentum_fold_metrics", "holdout_split", "evaluation_slice", "run_readiness",
    "trade_landing_quality",
]


def test_every_reference_statement_has_a_job():
    helpers = {"candle_rows", "bar_features", "complete_features", "run_panel"}
    missing = [n for n in reference_sql.available() if n not in helpers and n not in JOBS]
    assert not missing


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, sf001, name):
    expected = duck_connection(sf001).execute(reference_sql.compose(name)).fetchdf()
    got = JOBS[name](spark, sf001).toPandas()
    assert_frames_match(got, expected)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    expected = duck_connection(odd).execute(reference_sql.compose(name)).fetchdf()
    got = JOBS[name](spark, odd).toPandas()
    assert_frames_match(got, expected)
