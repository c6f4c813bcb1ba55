"""Responses kept as text, and scoring with the user's own model."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_frames_match
from evpanel.models.own import MedianReturn, score
from evpanel.plans import landing, modeling, tables
from evpanel.plans import queries as jobs
from evpanel.sources import landed, responses

NOON = dt.datetime(2025, 1, 2, 12)


def body_rows(spark, bodies):
    rows = [(n, NOON + dt.timedelta(hours=n), body) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, fetched_at timestamp, body string")


def test_texts_of_landed_pages_give_the_same_bars_and_trades(spark, odd, scratch):
    pages, log = landed.read_landed(spark, odd, "candle_pages"), landed.read_landed(spark, odd, "trade_log")
    candles = pages.select("page_id", "fetched_at", F.to_json(F.struct("markets")).alias("body"))
    trade = F.struct(*[f.name for f in responses.TRADE_FIELDS])
    trades = log.groupBy("page_id", "fetched_at").agg(F.to_json(F.struct(F.collect_list(trade).alias("trades"))).alias("body"))
    parsed = responses.parse_responses(candles, "candles", f"{scratch}/candles")
    assert_frames_match(landed.candle_bars(responses.candle_pages(parsed)).toPandas(), landed.candle_bars(pages).toPandas())
    parsed = responses.parse_responses(trades, "trades", f"{scratch}/trades")
    assert_frames_match(landed.trade_records(responses.trade_log(parsed)).toPandas(), landed.trade_records(log).toPandas())


def made_up_candle(volume, mean):
    price = {"mean_dollars": mean, "open_dollars": mean}
    return {"markets": [{"candlesticks": [{"volume": volume, "price": price, "end_period_ts": 1735776000}], "market_ticker": "AAA-1"}]}


def test_broken_responses_are_set_aside(spark, scratch):
    """Bodies are made up for the test; some are broken on purpose."""
    whole = json.dumps(made_up_candle("5.00", "0.4000"), indent=2)
    refetch = json.dumps(made_up_candle("9.00", "0.9000"))
    broken = [refetch[:-1], refetch + "}", refetch + refetch, refetch + "," + refetch, refetch[1:], "", None, "null", "[]", "{}", '{"markets": 5}', refetch.replace('"', "'")]
    trades = [json.dumps({"trades": [{"trade_id": "x", "ticker": "AAA-1", "created_time": "2025-01-02T03:00:00Z", "taker_side": "no", "count_fp": "2.00", "no_price_dollars": "0.5"}], "cursor": ""}), '{"trades": []}', '{"trades": [']
    panel = landing.panel_of_responses(body_rows(spark, [whole, *broken]), body_rows(spark, trades), scratch)
    row = panel.collect()
    assert len(row) == 1 and (row[0].volume, row[0].price, row[0].vol_no, row[0].close) == (5.0, 40.0, 1.0, 0.0)
    rejected = {(r.feed, r.page_id): r.body for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert rejected == {**{("candles", n): b or "" for n, b in enumerate(broken, start=1)}, ("trades", 2): trades[2]}


def test_fetched_pages_become_a_panel(spark, scratch):
    rows = [("candles", "AAA-1", 0, json.dumps(made_up_candle("5", "0.25")), NOON), ("markets", "AAA", 0, "{}", NOON), ("trades", "AAA-1", 0, '{"trades": []}', NOON)]
    pages = spark.createDataFrame(rows, "endpoint string, request string, page int, body string, fetched_at timestamp")
    assert [(r.ticker, r.price, r.vol_total) for r in landing.panel_of_fetch(pages, scratch).collect()] == [("AAA-1", 25.0, 0.0)]


def last_return():
    class LastReturn:
        def predict(self, features):
            assert list(features.columns[:2]) == ["RET_1", "VOL_YES_1"] and features.shape[1] == 50
            return features[["RET_1"]].to_numpy()

    return LastReturn()


def test_own_model_that_repeats_the_last_return(spark, sf0001):
    found = modeling.own_model_allocation(spark, sf0001, last_return()).toPandas()
    assert_frames_match(found, jobs.momentum_allocation(spark, sf0001).toPandas())


def test_own_model_calls(spark, sf0001):
    rows = tables.pooled(spark, sf0001, 0)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    outputs = []
    try:
        for records in ("7", before):
            spark.conf.set(size, records)
            outputs.append(score(rows, MedianReturn()).toPandas().sort_values(["ticker", "bar_end"])["y_hat"].to_numpy())
    finally:
        spark.conf.set(size, before)
    plain = rows.toPandas().sort_values(["ticker", "bar_end"])[[f"RET_{k}" for k in range(1, 11)]].to_numpy()
    assert np.array_equal(*outputs) and np.allclose(outputs[0], np.sort(plain, axis=1)[:, 4:6].mean(axis=1))

    def answering(values):
        class Fixed:
            def predict(self, features):
                return values(len(features))

        return Fixed()

    for wrong in (lambda n: [0.0] * (n + 1), lambda n: [0.0] * (n - 1), lambda n: 0.0):
        with pytest.raises(Exception, match="rows"):
            score(rows, answering(wrong)).collect()
    assert score(rows.limit(3), answering(lambda n: [float("nan")] * n)).where("y_hat IS NULL").count() == 3
