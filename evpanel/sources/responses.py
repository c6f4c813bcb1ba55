"""Responses of the exchange kept as JSON text, turned into landed rows.

A response is a row with page_id, fetched_at and body. Its text must be one
complete JSON object that holds the list asked for; otherwise the whole response
is set aside with its text, and the job goes on without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evpanel.schemas import CANDLE_PAGES, TRADE_LOG
from evpanel.sinks.tables import write_table

TRADE_FIELDS = [field for field in TRADE_LOG if field.name not in ("page_id", "fetched_at")]

#: The list that each kind of response holds.
LISTS = {
    "candles": T.StructField("markets", CANDLE_PAGES["markets"].dataType),
    "trades": T.StructField("trades", T.ArrayType(T.StructType(TRADE_FIELDS))),
}
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(responses: DataFrame, kind: str, path: str) -> DataFrame:
    """Parse all responses once and store their items at ``path``.

    Returns page_id, fetched_at, item and rejected_body. Only rows of rejected
    responses have a rejected_body; a response with an empty list has one row
    with neither. White space and the order of fields don't matter, and fields
    that the schema doesn't name are left out.
    """
    field = LISTS[kind]
    # As the only element of a list, a text that breaks off or goes on after its end can't be read.
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(T.StructType([field])), STRICT)
    parsed = responses.select("page_id", "fetched_at", "body", alone.alias("found"))
    found = F.when(F.size("found") == 1, F.col("found")[0][field.name])
    items = parsed.select("page_id", "fetched_at", "body", found.alias("items"))
    rejected = F.when(F.col("items").isNull(), F.coalesce("body", F.lit(""))).alias("rejected_body")
    return write_table(items.select("page_id", "fetched_at", rejected, F.explode_outer("items").alias("item")), path)


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """page_id and text of the responses that were set aside."""
    return parsed.where("rejected_body IS NOT NULL").select("page_id", F.col("rejected_body").alias("body"))


def candle_pages(parsed: DataFrame) -> DataFrame:
    """Accepted candle responses in the form of landed candle pages, one market a row."""
    return parsed.where("item IS NOT NULL").select("page_id", "fetched_at", F.array("item").alias("markets"))


def trade_log(parsed: DataFrame) -> DataFrame:
    """Accepted trade responses in the form of the landed trade log."""
    return parsed.where("item IS NOT NULL").select("item.*", "page_id", "fetched_at")


def fetched_responses(pages: DataFrame, endpoint: str) -> DataFrame:
    """Responses of one endpoint among fetched pages, named by their contents."""
    chosen = pages.where(F.col("endpoint") == endpoint)
    return chosen.select(F.xxhash64("request", "page", "fetched_at", "body").alias("page_id"), "fetched_at", "body")
