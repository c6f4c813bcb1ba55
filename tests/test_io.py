"""Sinks and sources: CSV round trip, overwrite on re-run, JSON reports, paged fetch."""

from __future__ import annotations

import io
import json
import os
import urllib.error

import pytest

from compare import assert_frames_match
from evpanel.plans import queries as jobs
from evpanel.sinks import files
from evpanel.sources import fetch


def test_prediction_csv_round_trip_and_overwrite(spark, sf001, scratch):
    preds = jobs.momentum_backtest(spark, sf001).cache()
    files.write_predictions_csv(preds, scratch)
    path = files.write_predictions_csv(preds, scratch)
    totals_path = files.write_ticker_totals_csv(jobs.ticker_pnl(spark, sf001), scratch)
    back = files.read_predictions_csv(spark, path).toPandas()
    assert_frames_match(back, preds.toPandas(), rtol=0, atol=0)
    series = {d.split("=", 1)[1] for d in os.listdir(path) if d.startswith("series=")}
    assert series == {r["series"] for r in preds.select("series").distinct().collect()}
    header = open(next(
        os.path.join(root, f) for root, _, fs in os.walk(totals_path) for f in fs if f.endswith(".csv")
    )).readline().strip()
    assert header == "ticker,total_pnl,n_days"


def test_report_json_documents(spark, sf001, scratch):
    report = jobs.series_report(spark, sf001)
    path = files.write_report_json(files.report_documents(report), scratch)
    docs = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
    assert len(docs) == report.count()
    assert {"series", "total_pnl", "sharpe_ratio", "max_drawdown"} <= set(docs[0])


def made_up_exchange():
    """Stands in for the exchange; listings, trades and candles are made up for the test.

    Defined in a function so that Spark sends the class itself to its workers.
    """

    class Exchange:
        listed = {"AAA": ["AAA-1", "AAA-2", None], "BBB": ["BBB-1"], "CCC": []}

        def get(self, endpoint, params):
            if endpoint == "candles":
                return {"markets": [{"market_ticker": t, "candlesticks": []} for t in params["market_tickers"].split(",")]}
            if endpoint == "markets":
                items, size = [{"ticker": t} for t in self.listed[params["series_ticker"]]], 2
            else:
                times = range(0, 100 * 86_400, 43_200) if params["ticker"] == "AAA-1" else [5]
                items = [{"trade_id": f"{params['ticker']}/{t}"} for t in times if params["min_ts"] <= t <= params["max_ts"]]
                size = 25
            at = int(params["cursor"] or 0)
            more = at + size < len(items)
            return {endpoint: items[at : at + size], "cursor": str(at + size) if more else ""}

    return Exchange()


def test_fetch_follows_cursors_and_covers_every_slice(spark, scratch):
    series = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("AAA",), (None,)], "series string")
    pages = fetch.land_pages(series, made_up_exchange(), f"{scratch}/pages", 0, 100 * 86_400, tasks=3).toPandas()
    listing = pages[pages["endpoint"] == "markets"]
    assert sorted(zip(listing["request"], listing["page"], listing["n_items"])) == [
        ("AAA", 0, 2), ("AAA", 1, 1), ("BBB", 0, 1), ("CCC", 0, 0)
    ]
    candles = pages.loc[pages["endpoint"] == "candles", "request"]
    assert sorted(t for request in candles for t in request.split(",")) == ["AAA-1", "AAA-2", "BBB-1"]
    trades = pages[pages["endpoint"] == "trades"]
    found = {t["trade_id"] for body in trades["body"] for t in json.loads(body)["trades"]}
    assert found == {f"AAA-1/{t}" for t in range(0, 100 * 86_400, 43_200)} | {"AAA-2/5", "BBB-1/5"}
    assert trades["page"].max() == 2  # 61 trades in a slice of 30 days, 25 a page


def test_http_transport_waits_when_rate_limited(monkeypatch):
    answers = [urllib.error.HTTPError("", 429, "slow down", {}, None), io.BytesIO(b'{"markets": []}')]
    asked = []

    def urlopen(url, timeout):
        asked.append(url)
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(fetch.urllib.request, "urlopen", urlopen)
    transport = fetch.HttpTransport("https://exchange.example/", max_retries=1, wait_seconds=0, pause_seconds=0)
    assert transport.get("markets", {"series_ticker": "AAA", "cursor": ""}) == {"markets": []}
    assert asked == ["https://exchange.example/markets?series_ticker=AAA"] * 2
    answers += [urllib.error.HTTPError("", 429, "slow down", {}, None) for _ in range(2)]
    with pytest.raises(RuntimeError, match="rate limited 2 times"):
        transport.get("markets", {})


def test_candle_batch_size():
    assert fetch.candle_batch_size(365) == 27
    assert fetch.candle_batch_size(40) == 250
    assert fetch.candle_batch_size(0) == 10_000
    assert fetch.candle_batch_size(20_000) == 1
