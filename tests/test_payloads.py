"""Landed payloads with errors in them: nothing aborts, no row is invented and none is lost. All payloads are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sparkbars.sources import payloads


@pytest.fixture
def landing(spark):
    def make(*rows):
        data = [(k, source, "X", dt.datetime(2024, 1, 1), "text", body if isinstance(body, str) else json.dumps(body)) for k, (source, body) in enumerate(rows)]
        return spark.createDataFrame(data, "landing_id long, source string, symbol string, landed_at timestamp, content_type string, payload string")

    return make


def test_record_bars_skip_errors_and_bad_dates(landing):
    good = {"date": "2024-01-02T00:00:00Z", "open": 1, "high": 2, "low": 1, "close": 2, "volume": 5}
    got = payloads.record_bars(landing(("record_iso", [good, {**good, "date": "soon"}]), ("record_iso", {"detail": "limit"}), ("record_iso", "{"))).collect()
    assert [(r.landing_id, r.close) for r in got] == [(0, 2.0)]


def test_short_kline_line_keeps_its_row(landing):
    got = payloads.kline_bars(landing(("kline_csv", "1704067200000,1,2,0.5,1.5,9,0,3,4,0,0,0\n1704067260000,1"))).orderBy("timestamp").collect()
    assert [(r.open, r.close) for r in got] == [(1.0, 1.5), (1.0, None)]


def test_outcomes_without_tokens_or_prices_stay(landing):
    docs = [{"id": "m", "slug": "s", "question": "q", "outcomes": ["Yes", "No"]}]
    got = payloads.market_outcomes(landing(("market_docs", docs))).collect()
    assert sorted((r.outcome, r.token_id, r.price) for r in got) == [("No", None, None), ("Yes", None, None)]


def test_error_object_is_no_coin(landing):
    got = payloads.price_snapshots(landing(("price_map", {"bitcoin": {"usd": 5.0}}), ("price_map", {"status": {"error_code": 429}}))).collect()
    assert [(r.coin_id, r.currency, r.price) for r in got] == [("bitcoin", "usd", 5.0)]


def test_a_coin_may_be_called_status(landing):
    got = payloads.price_snapshots(landing(("price_map", {"status": {"usd": 0.02, "eur": None}}), ("price_map", {"error": "limit"}))).collect()
    assert sorted((r.coin_id, r.currency, r.price) for r in got) == [("status", "eur", None), ("status", "usd", 0.02)]


def test_factor_text_accepts_a_trailing_comma(landing):
    got = payloads.factor_text(landing(("factor_text", "Title\n,Mkt\n202401,1.5,\n202402,-99.99\n\n"))).where("factor IS NOT NULL").orderBy("timestamp").collect()
    assert [(r.factor, r.value) for r in got] == [("Mkt", 0.015), ("Mkt", None)]


def test_positional_arrays_of_three_dialects(landing):
    long = [1704067200000, "1", "3", "0.5", "2", "7"]
    got = payloads.array_bars(landing(("array_top", [long, long[:5]]), ("array_data", {"data": [long]}), ("array_short", [long[:5]]), ("array_data", {"code": "1"}))).collect()
    assert sorted((r.landing_id, r.timestamp, r.open, r.high, r.low, r.close, r.volume) for r in got) == [
        (k, dt.datetime(2024, 1, 1), 1.0, 3.0, 0.5, 2.0, v) for k, v in [(0, 7.0), (1, 7.0), (2, 0.0)]
    ]


def test_parallel_arrays_end_with_the_shortest(landing):
    day = {"s": "ok", "t": [1704067200, 1704153600], "o": [1, 2], "h": [1, 2], "l": [1, 2], "c": [1, 2], "v": [5]}
    got = payloads.columnar_bars(landing(("columnar", day), ("columnar", {**day, "s": "no_data"}))).collect()
    assert [(r.landing_id, r.close, r.volume) for r in got] == [(0, 1.0, 5.0)]


def test_tickers_are_unstacked(landing):
    body = [{"Date": "2024-01-02", "Open|A": 1, "Close|A": 2, "Volume|B": 3, "Close|B": 4, "High|C": 1}]
    got = payloads.multi_ticker_bars(landing(("multi_ticker", body))).collect()
    assert sorted((r.symbol, r.open, r.close, r.volume) for r in got) == [("A", 1.0, 2.0, None), ("B", None, 4.0, 3.0)]


def test_metrics_are_found_by_header(landing):
    body = "symbol,create_time,sum_open_interest\nABC,2024-01-02 00:05:00,12.5\nABC,never,1"
    got = payloads.derivative_metrics(landing(("metrics_csv", body))).orderBy("_pos").collect()
    assert [(r.symbol, r.timestamp, r[3]) for r in got] == [("ABC", dt.datetime(2024, 1, 2, 0, 5), 12.5), ("ABC", None, 1.0)]


def test_funding_rates_and_event_prices(landing):
    rates = payloads.funding_rates(landing(("funding_json", {"data": [{"fundingTime": "1704067200000", "fundingRate": "0.01"}]}))).collect()
    assert [(r.timestamp, r.funding_rate, r.realized_rate) for r in rates] == [(dt.datetime(2024, 1, 1), 0.01, None)]
    candle = {"end_period_ts": 1704067200, "yes_bid": {"open": 30, "close_dollars": "0.4"}, "yes_ask": {"open": 90, "high": 55}}
    [row] = payloads.event_candles(landing(("event_candles", {"candlesticks": [candle]}))).collect()
    assert (row.open, row.high, row.low, row.close, row.volume) == (0.3, 0.55, None, 0.4, 0.0)


def test_record_dialects_in_one_pass(landing):
    """Every dialect gives its bars; of repeated times one keeps the last record and one the first."""
    t, day = 1704067200, dt.datetime(2024, 1, 1)
    seconds = [{"time": t, "open": 1, "high": 1, "low": 1, "close": c, "volumefrom": 1} for c in (1, 2)]
    mid = [{"time": "2024-01-01T00:00:00Z", "volume": 1, "mid": {"o": "1", "h": "1", "l": "1", "c": c}} for c in ("1", "2")]
    ms = [{"t": t * 1000, "o": 1, "h": 1, "l": 1, "c": 3, "v": 1}] * 2
    values = [{"datetime": "2024-01-01 00:00:00", "open": "1", "high": "1", "low": "1", "close": "4", "volume": "1"}]
    adjusted = [{"date": "2024-01-01", "open": 1, "high": 1, "low": 1, "close": 5, "adjusted_close": 2.5, "volume": 1}]
    got = payloads.record_bars(
        landing(("record_seconds", {"Data": {"Data": seconds}}), ("record_mid", {"candles": mid}), ("record_ms", {"results": ms}), ("record_values", {"values": values}), ("record_adjusted", adjusted))
    ).collect()
    assert {r.timestamp for r in got} == {day}
    assert sorted((r.landing_id, r.close, r.adj_close) for r in got) == [(0, 2.0, None), (1, 1.0, None), (2, 3.0, None), (2, 3.0, None), (3, 4.0, None), (4, 5.0, 2.5)]
