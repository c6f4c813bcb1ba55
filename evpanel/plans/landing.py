"""From responses as they were fetched to the daily panel."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpanel.operators import panel as pan
from evpanel.session import scratch_path
from evpanel.sinks.tables import write_table
from evpanel.sources import landed, responses


def panel_of_responses(candles: DataFrame, trades: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The daily panel of all candle and trade responses (page_id, fetched_at, body).

    Below ``out_dir`` it writes the accepted candles and trades, one table each,
    and ``rejected``: feed, page_id and text of every response that isn't complete
    JSON or lacks its list. Where a refetched candle is rejected, the earlier one
    stays in force.
    """
    out = out_dir or scratch_path(candles.sparkSession, "responses")
    parsed = {
        "candles": responses.parse_responses(candles, "candles", os.path.join(out, "candles")),
        "trades": responses.parse_responses(trades, "trades", os.path.join(out, "trades")),
    }
    bad = [responses.rejected_responses(rows).select(F.lit(feed).alias("feed"), "*") for feed, rows in parsed.items()]
    write_table(bad[0].unionByName(bad[1]), os.path.join(out, "rejected"))
    bars = landed.candle_bars(responses.candle_pages(parsed["candles"]))
    volume = pan.daily_side_volume(landed.trade_amounts(responses.trade_log(parsed["trades"])))
    return pan.daily_panel(bars, volume)


def panel_of_fetch(pages: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The daily panel of pages as ``sources.fetch.land_pages`` returns them."""
    candles, trades = (responses.fetched_responses(pages, endpoint) for endpoint in ("candles", "trades"))
    return panel_of_responses(candles, trades, out_dir)
