"""Paged fetch from the exchange API, with the requests made by Spark tasks.

``fetch_pages`` takes a table of keys (series for the market listing, tickers
for candles and trades) and returns one raw page row per response, ready to be
landed. ``land_pages`` fetches all three endpoints for a table of series; each
is written before the next one reads its keys from it.

A transport is any object with ``get(endpoint, params)`` that can be sent to
the tasks. ``HttpTransport`` calls the API with bounded retries on HTTP 429 and
fails the task past them; Spark then retries the task.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = (
    "endpoint string, request string, page int, cursor string, next_cursor string, n_items int, body string, "
    "fetched_at timestamp"
)
MARKET_PAGE_SIZE = 200
TRADE_PAGE_SIZE = 1000
CANDLE_BAR_LIMIT = 10_000
DAY = 86_400


def candle_batch_size(window_days: int) -> int:
    """Tickers per candle request: the endpoint returns at most 10,000 bars."""
    return max(1, int(CANDLE_BAR_LIMIT / max(int(window_days), 1)))


class Transport(Protocol):
    def get(self, endpoint: str, params: dict) -> dict: ...


class HttpTransport:
    """GET requests against the exchange API with bounded retries on HTTP 429."""

    PATHS = {"markets": "/markets", "candles": "/markets/candlesticks", "trades": "/markets/trades"}

    def __init__(self, base_url: str, max_retries: int = 5, wait_seconds: float = 2.0, pause_seconds: float = 0.06):
        self.base_url = base_url.rstrip("/")
        self.max_retries = max_retries
        self.wait_seconds = wait_seconds
        self.pause_seconds = pause_seconds

    def get(self, endpoint: str, params: dict) -> dict:
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v not in (None, "")})
        url = f"{self.base_url}{self.PATHS[endpoint]}?{query}"
        for _ in range(self.max_retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=60) as resp:
                    body = json.loads(resp.read().decode("utf-8"))
                time.sleep(self.pause_seconds)
                return body
            except urllib.error.HTTPError as err:
                if err.code != 429:
                    raise
                time.sleep(self.wait_seconds)
        raise RuntimeError(f"rate limited {self.max_retries + 1} times on {url}")


def _requests(keys: DataFrame, endpoint: str, start_ts: int, end_ts: int, slice_days: int, tasks: int) -> DataFrame:
    """Rows of (request, start_ts, end_ts), spread over ``tasks`` partitions."""
    keys = keys.toDF("key").filter("key IS NOT NULL").distinct()
    start, end = F.lit(start_ts).cast("long"), F.lit(end_ts).cast("long")
    if endpoint == "candles":
        # Rows of one task are batched there; a batch is one request.
        return keys.repartition(tasks, "key").select(F.col("key").alias("request"), start.alias("start_ts"), end.alias("end_ts"))
    if endpoint == "trades":
        step = slice_days * DAY
        first = F.explode(F.sequence(start, end, F.lit(step).cast("long")))
        keys = keys.select("key", first.alias("start_ts")).withColumn("end_ts", F.least(F.col("start_ts") + step, end))
    else:
        keys = keys.select("key", start.alias("start_ts"), end.alias("end_ts"))
    return keys.repartition(tasks, "key", "start_ts").withColumnRenamed("key", "request")


def fetch_pages(
    keys: DataFrame,
    endpoint: str,
    transport: Transport,
    start_ts: int,
    end_ts: int,
    slice_days: int = 30,
    tasks: int = 16,
) -> DataFrame:
    """Every response page for a one-column table of keys.

    ``endpoint`` is ``markets``, ``candles`` or ``trades``. Cursors are followed
    until one, or its page, is empty. A ticker's trades are requested in slices
    of ``slice_days``, so that a busy one is spread over tasks; slices share
    their border second, and copies of a trade merge when trades are read.
    ``tasks`` bounds the requests made at the same time. Each action on the
    result makes the requests again: write it first.
    """
    window = (end_ts - start_ts) // DAY

    def page_row(request: str, page: int, cursor: str, body: dict, items: str) -> tuple:
        found = body.get(items) or []
        now = dt.datetime.now(dt.UTC)
        return (endpoint, request, page, cursor or None, body.get("cursor") or None, len(found), json.dumps(body), now)

    def follow(request: str, params: dict) -> Iterator[tuple]:
        cursor, page = "", 0
        while True:
            row = page_row(request, page, cursor, transport.get(endpoint, params | {"cursor": cursor}), endpoint)
            yield row
            cursor, page = row[4], page + 1
            if not cursor or not row[5]:
                return

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in PAGE_SCHEMA.split(", ")]
        for batch in batches:
            if endpoint == "candles":
                size = candle_batch_size(window)
                for i in range(0, len(batch), size):
                    tickers = ",".join(batch["request"][i : i + size])
                    params = {"market_tickers": tickers, "start_ts": start_ts, "end_ts": end_ts, "period_interval": 1440}
                    yield pd.DataFrame([page_row(tickers, 0, "", transport.get(endpoint, params), "markets")], columns=columns)
                continue
            for request, start, end in batch.itertuples(index=False):
                if endpoint == "markets":
                    params = {"series_ticker": request, "limit": MARKET_PAGE_SIZE}
                else:
                    params = {"ticker": request, "min_ts": start, "max_ts": end, "limit": TRADE_PAGE_SIZE}
                for row in follow(request, params):
                    yield pd.DataFrame([row], columns=columns)

    return _requests(keys, endpoint, start_ts, end_ts, slice_days, tasks).mapInPandas(fetch, PAGE_SCHEMA)


def land_pages(series: DataFrame, transport: Transport, folder: str, start_ts: int, end_ts: int, **options) -> DataFrame:
    """Fetch listing, candle and trade pages of a one-column table of series.

    Pages are written below ``folder``, which must not hold a fetch yet, one
    Parquet table per endpoint. Tickers are read from the written listing, so no
    response is fetched twice. Returns all pages.
    """
    spark = series.sparkSession
    keys, stored = series, []
    for endpoint in ("markets", "candles", "trades"):
        path = f"{folder}/{endpoint}"
        fetch_pages(keys, endpoint, transport, start_ts, end_ts, **options).write.parquet(path)
        stored.append(spark.read.schema(PAGE_SCHEMA).parquet(path))
        if endpoint == "markets":
            markets = F.from_json("body", "markets array<struct<ticker: string>>")["markets"]
            keys = stored[0].select(F.explode(markets).alias("market")).select("market.ticker")
    return stored[0].union(stored[1]).union(stored[2])
