"""Plan checks: the feature pipeline stays JVM-side, scans are pruned and
filtered at the source, and the panel is shuffled for windows only once."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from evpanel.operators import features as feat
from evpanel.plans import queries as jobs
from evpanel.plans import tables
from evpanel.session import scratch_path
from evpanel.sinks.tables import write_table
from evpanel.sources import landed


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_features_have_no_python_udf(spark, sf0001):
    plan = _plan(tables.pooled(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_feature_windows_share_one_exchange(spark, sf0001):
    panel = write_table(tables.panel(spark, sf0001), scratch_path(spark, "plan-panel"))
    plan = _plan(feat.bar_features(panel))
    assert plan.count("Exchange (") == 1 and plan.count("Window (") >= 3


def test_trade_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.daily_side_volume(spark, sf0001))
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "trade_id" in line]
    assert scan and "page_id" not in scan[0]


def test_ticker_request_filters_before_the_shuffle(spark, sf0001):
    pages = landed.read_landed(spark, sf0001, "candle_pages")
    tree = landed.market_candles(pages, "OLMEX-26JUN30-T5000.0")._jdf.queryExecution().executedPlan().toString()
    below = tree[tree.rindex("Exchange hashpartitioning") :]
    assert "Filter" in below and "OLMEX-26JUN30-T5000.0" in below


def _tree(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_filter_stands_below_the_trade_aggregate(spark, sf0001):
    tree = _tree(tables.trades(spark, sf0001).where("series = 'OLMEX'"))
    below = tree[tree.rindex("Aggregate(") :]
    assert "Filter" in below and "OLMEX" in below


def test_side_volume_aggregates_by_hash(spark, sf0001):
    tree = _tree(tables.side_volume(spark, sf0001))
    assert "HashAggregate" in tree and "SortAggregate" not in tree
