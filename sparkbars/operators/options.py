"""Option chains from quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE = ("bid_px_00", "ask_px_00", "bid_sz_00", "ask_sz_00")


def day_chain(quotes: DataFrame, contracts: DataFrame, closes: DataFrame) -> DataFrame:
    """The latest quote of each contract and UTC day, beside what its underlying closed at.

    Equal times are decided by the receive time and then by the highest prices and sizes, so the order of quotes doesn't matter. Quotes of
    unknown contracts are left out, crossed ones stay. ``closes`` has ``underlying``, ``date`` and ``underlying_close``.
    """
    order = F.struct("ts_event", "ts_recv", *QUOTE)
    last = quotes.groupBy("instrument_id", F.to_date("ts_event").alias("date")).agg(F.max(order).alias("q"))
    named = last.join(contracts.select("instrument_id", "raw_symbol", "underlying", "instrument_class", "strike_price", "expiration"), "instrument_id")
    bid, ask, close = F.col("q.bid_px_00"), F.col("q.ask_px_00"), F.col("underlying_close")
    return named.join(closes, ["underlying", "date"], "left").select(
        "date",
        "instrument_id",
        "raw_symbol",
        "underlying",
        "instrument_class",
        "strike_price",
        F.date_diff(F.to_date("expiration"), "date").alias("days_to_expiry"),
        bid.alias("bid"),
        ask.alias("ask"),
        ((bid + ask) / 2).alias("mid"),
        (ask - bid).alias("spread"),
        "underlying_close",
        F.when(close > 0, F.col("strike_price") / close - 1).alias("moneyness"),
    )
