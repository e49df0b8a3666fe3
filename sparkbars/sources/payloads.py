"""Parsers of landed vendor payloads ``(landing_id, source, symbol, landed_at, payload)`` into tables.

Every parser is a projection with ``from_json`` / ``parse_json`` (explicit
schemas, never inferred) and generators (``inline``, ``posexplode``), so it
runs inside the scan's tasks with no shuffle apart from the landing_id
de-duplication. Empty, error or foreign-shaped payloads parse to null and
yield no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAR_COLUMNS = ["landing_id", "source", "symbol", "timestamp", "open", "high", "low", "close", "volume"]
RECORD_EXTRA = ["adj_open", "adj_high", "adj_low", "adj_close", "dividend", "split_factor"]
ARRAY_DIALECTS = ("array_top", "array_data", "array_short")
RECORD_DIALECTS = ("record_iso", "record_adjusted", "record_values", "record_ms", "record_seconds", "record_mid")


def landed(payloads: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Payloads of the given dialects, each landing counted once."""
    return payloads.where(F.col("source").isin(list(sources))).dropDuplicates(["landing_id"])


def _num(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def _select_bars(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(*BAR_COLUMNS, *extra, "_pos")


def array_bars(payloads: DataFrame) -> DataFrame:
    """Positional arrays ``[open_ms, open, high, low, close, volume, ...]`` (five fields: no volume)."""
    p = landed(payloads, ARRAY_DIALECTS)
    arrays = (
        F.when(F.col("source") == "array_data", F.from_json("payload", "struct<data: array<array<string>>>")["data"])
        .otherwise(F.from_json("payload", "array<array<string>>"))
    )
    df = p.select("landing_id", "source", "symbol", F.posexplode(arrays).alias("_pos", "_a"))
    a = F.col("_a")
    short = F.col("source") == "array_short"
    df = df.where(F.size(a) >= F.when(short, 5).otherwise(6))
    return _select_bars(
        df.select(
            "landing_id", "source", "symbol", "_pos",
            F.timestamp_millis(_num(a[0]).cast("bigint")).alias("timestamp"),
            _num(a[1]).alias("open"), _num(a[2]).alias("high"), _num(a[3]).alias("low"), _num(a[4]).alias("close"),
            F.when(short, F.lit(0.0)).otherwise(_num(a[5])).alias("volume"),
        )
    )


_ISO = "array<struct<date: string, open: double, high: double, low: double, close: double, volume: double, " \
       "adjOpen: double, adjHigh: double, adjLow: double, adjClose: double, divCash: double, splitFactor: double>>"
_ADJ = "array<struct<date: string, open: double, high: double, low: double, close: double, adjusted_close: double, volume: double>>"
_VALUES = "struct<values: array<struct<datetime: string, open: string, high: string, low: string, close: string, volume: string>>>"
_MS = "struct<results: array<struct<t: bigint, o: double, h: double, l: double, c: double, v: double>>>"
_SECONDS = "struct<Data: struct<Data: array<struct<time: bigint, open: double, high: double, low: double, close: double, volumefrom: double>>>>"
_MID = "struct<candles: array<struct<time: string, volume: double, mid: struct<o: string, h: string, l: string, c: string>>>>"


def _bar(time: Column, prices: Sequence[Column], volume: Column, **extra: Column) -> Column:
    """One parsed record; every dialect gives the same fields."""
    named = zip(("timestamp", "open", "high", "low", "close", "volume"), (time, *prices, volume))
    none = F.lit(None).cast("double")
    return F.struct(*[c.alias(n) for n, c in named], *[extra.get(n, none).alias(n) for n in RECORD_EXTRA])


def _iso_bar(r: Column) -> Column:
    extra = {"adj_open": r["adjOpen"], "adj_high": r["adjHigh"], "adj_low": r["adjLow"], "adj_close": r["adjClose"]}
    prices = [r[c] for c in ("open", "high", "low", "close")]
    return _bar(F.try_to_timestamp(r["date"]), prices, r["volume"], **extra, dividend=r["divCash"], split_factor=r["splitFactor"])


def _adjusted_bar(r: Column) -> Column:
    return _bar(F.try_to_timestamp(r["date"]), [r[c] for c in ("open", "high", "low", "close")], r["volume"], adj_close=r["adjusted_close"])


def _values_bar(r: Column) -> Column:
    time = F.try_to_timestamp(r["datetime"], F.lit("yyyy-MM-dd HH:mm:ss"))
    return _bar(time, [_num(r[c]) for c in ("open", "high", "low", "close")], _num(r["volume"]))


def _ms_bar(r: Column) -> Column:
    return _bar(F.timestamp_millis(r["t"]), [r[c] for c in "ohlc"], r["v"])


def _seconds_bar(r: Column) -> Column:
    return _bar(F.timestamp_seconds(r["time"]), [r[c] for c in ("open", "high", "low", "close")], r["volumefrom"])


def _mid_bar(r: Column) -> Column:
    return _bar(F.try_to_timestamp(r["time"]), [F.coalesce(_num(r["mid"][c]), F.lit(0.0)) for c in "ohlc"], r["volume"])


# Of each record dialect: the payload's schema, the way to its records, and how a record becomes a bar.
RECORD_PARSERS = {
    "record_iso": (_ISO, [], _iso_bar),
    "record_adjusted": (_ADJ, [], _adjusted_bar),
    "record_values": (_VALUES, ["values"], _values_bar),
    "record_ms": (_MS, ["results"], _ms_bar),
    "record_seconds": (_SECONDS, ["Data", "Data"], _seconds_bar),
    "record_mid": (_MID, ["candles"], _mid_bar),
}


def record_bars(payloads: DataFrame) -> DataFrame:
    """One JSON object per bar in six dialects; missing columns are null.

    The source of a payload picks its parser, so all dialects are read in one pass. ``record_seconds`` keeps the last record of a
    repeated time, ``record_mid`` the first.
    """
    records = None
    for source, (schema, path, bar) in RECORD_PARSERS.items():
        found = F.from_json("payload", schema)
        for key in path:
            found = found[key]
        parsed, own = F.transform(found, bar), F.col("source") == source
        records = F.when(own, parsed) if records is None else records.when(own, parsed)
    key = ["landing_id", "source", "symbol"]
    rows = landed(payloads, RECORD_DIALECTS).select(*key, F.posexplode(records).alias("_pos", "r")).where("r.timestamp IS NOT NULL")
    rows = rows.select(*key, "_pos", "r.*")
    wanted = F.when(F.col("source") == "record_seconds", -F.col("_pos")).otherwise(F.col("_pos"))
    again = F.row_number().over(Window.partitionBy("landing_id", "timestamp").orderBy(wanted))
    once = F.col("source").isin("record_seconds", "record_mid")
    return _select_bars(rows.withColumn("_again", again).where((F.col("_again") == 1) | ~once), RECORD_EXTRA)


def columnar_bars(payloads: DataFrame) -> DataFrame:
    """Parallel arrays t (epoch seconds), o, h, l, c, v with status ``ok``; rows run to the shortest array."""
    p = landed(payloads, ["columnar"])
    schema = "struct<s: string, t: array<bigint>, o: array<double>, h: array<double>, l: array<double>, c: array<double>, v: array<double>>"
    df = p.select("landing_id", "source", "symbol", F.from_json("payload", schema).alias("j")).where(F.col("j.s") == "ok")
    names = ["t", "o", "h", "l", "c", "v"]
    n = F.least(*[F.size(F.col(f"j.{k}")) for k in names])
    zipped = F.arrays_zip(*[F.slice(F.col(f"j.{k}"), 1, n).alias(k) for k in names])
    df = df.where(n > 0).select("landing_id", "source", "symbol", F.posexplode(zipped).alias("_pos", "z"))
    z = F.col("z")
    return _select_bars(
        df.select(
            "landing_id", "source", "symbol", "_pos", F.timestamp_seconds(z["t"]).alias("timestamp"),
            z["o"].alias("open"), z["h"].alias("high"), z["l"].alias("low"), z["c"].alias("close"), z["v"].alias("volume"),
        )
    )


MULTI_FIELDS = ["Open", "High", "Low", "Close", "Volume"]


def multi_ticker_bars(payloads: DataFrame) -> DataFrame:
    """Records keyed ``Field|Ticker`` unstacked to one bar per record and ticker, within each row."""
    p = landed(payloads, ["multi_ticker"])
    df = p.select("landing_id", "symbol", F.posexplode(F.from_json("payload", "array<map<string, string>>")).alias("_pos", "m"))
    tickers = F.array_distinct(
        F.transform(F.filter(F.map_keys("m"), lambda k: k.contains("|")), lambda k: F.substring_index(k, "|", -1))
    )
    df = df.select("landing_id", "_pos", "m", F.explode(tickers).alias("ticker"))

    def field(name):
        return _num(F.element_at(F.col("m"), F.concat(F.lit(name + "|"), F.col("ticker"))))

    df = df.select(
        "landing_id", F.col("ticker").alias("symbol"), F.date_trunc("day", F.try_to_timestamp(F.element_at("m", F.lit("Date")))).alias("timestamp"),
        *[field(f).alias(f.lower()) for f in MULTI_FIELDS],
    )
    return df.where(F.col("open").isNotNull() | F.col("close").isNotNull())


def _lines(p: DataFrame) -> DataFrame:
    return p.select("landing_id", "source", "symbol", "landed_at", F.posexplode(F.split("payload", "\r?\n")).alias("_pos", "line"))


def kline_bars(payloads: DataFrame) -> DataFrame:
    """Twelve-column kline CSV (header optional) and premium-index CSV rows."""
    p = landed(payloads, ["kline_csv", "premium_csv"])
    df = _lines(p).where(F.trim("line") != "")
    df = df.withColumn("f", F.split("line", ","))
    first = Window.partitionBy("landing_id")
    df = df.withColumn("_first", F.min("_pos").over(first))
    header = (F.col("_pos") == F.col("_first")) & F.trim(F.col("f")[0]).try_cast("bigint").isNull()
    df = df.where(~header)
    f = F.col("f")
    kline = F.col("source") == "kline_csv"

    def k(i):
        return F.when(kline, _num(F.get(f, F.lit(i))))

    def pi(i):
        return F.when(~kline, _num(F.get(f, F.lit(i))))

    return df.select(
        "landing_id", "source", "symbol", F.timestamp_millis(_num(F.get(f, F.lit(0))).cast("bigint")).alias("timestamp"),
        k(1).alias("open"), k(2).alias("high"), k(3).alias("low"), k(4).alias("close"), k(5).alias("volume"),
        k(7).alias("quote_volume"), F.when(kline, _num(F.get(f, F.lit(8))).cast("bigint")).alias("trade_count"),
        pi(1).alias("premium_index_open"), pi(2).alias("premium_index_high"), pi(3).alias("premium_index_low"),
        pi(4).alias("premium_index_close"), "_pos",
    )


METRIC_RENAMES = [
    ("sum_open_interest", "open_interest"),
    ("sum_open_interest_value", "open_interest_value"),
    ("count_toptrader_long_short_ratio", "toptrader_long_short_ratio"),
    ("sum_toptrader_long_short_ratio", "toptrader_long_short_ratio_sum"),
    ("count_long_short_ratio", "account_long_short_ratio"),
    ("sum_taker_long_short_vol_ratio", "taker_volume_ratio"),
]


def derivative_metrics(payloads: DataFrame) -> DataFrame:
    """Metrics CSV (header line always present), columns found by header name."""
    p = landed(payloads, ["metrics_csv"])
    df = _lines(p).where(F.trim("line") != "").withColumn("f", F.split("line", ","))
    first = Window.partitionBy("landing_id").orderBy("_pos")
    df = df.withColumn("_hdr", F.first("f").over(first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    df = df.withColumn("_rk", F.row_number().over(first)).where(F.col("_rk") > 1)

    def col(name):
        idx = F.array_position(F.transform("_hdr", lambda h: F.trim(h)), F.lit(name))
        return F.when(idx > 0, F.get("f", idx.cast("int") - 1))

    return df.select(
        "landing_id",
        F.try_to_timestamp(F.trim(col("create_time")), F.lit("yyyy-MM-dd HH:mm:ss")).alias("timestamp"),
        F.trim(col("symbol")).alias("symbol"),
        *[_num(col(src)).alias(dst) for src, dst in METRIC_RENAMES], "_pos",
    )


def funding_rates(payloads: DataFrame) -> DataFrame:
    p = landed(payloads, ["funding_json"])
    schema = "struct<data: array<struct<fundingTime: string, fundingRate: string, realizedRate: string>>>"
    df = p.select("landing_id", "symbol", F.posexplode(F.from_json("payload", schema)["data"]).alias("_pos", "r"))
    r = F.col("r")
    return df.select(
        "landing_id", F.timestamp_millis(_num(r["fundingTime"]).cast("bigint")).alias("timestamp"), "symbol",
        _num(r["fundingRate"]).alias("funding_rate"), _num(r["realizedRate"]).alias("realized_rate"), "_pos",
    )


def _price_field(c: Column, src: str, f: str) -> Column:
    return F.coalesce(
        F.try_variant_get(c, f"$.{src}.{f}_dollars", "double"),
        F.try_variant_get(c, f"$.{src}.{f}", "double") / 100.0,
    )


def event_candles(payloads: DataFrame) -> DataFrame:
    """Event-contract candles: each price from trades, else bid, else ask; cents become dollars."""
    p = landed(payloads, ["event_candles"])
    df = p.select(
        "landing_id", "symbol",
        F.explode(F.try_variant_get(F.try_parse_json("payload"), "$.candlesticks", "array<variant>")).alias("c"),
    )
    c = F.col("c")
    scalar = F.try_variant_get(c, "$.price", "double")

    def price(f):
        return F.coalesce(scalar, _price_field(c, "price", f), _price_field(c, "yes_bid", f), _price_field(c, "yes_ask", f))

    return df.select(
        "landing_id", "symbol", F.timestamp_seconds(F.try_variant_get(c, "$.end_period_ts", "bigint")).alias("timestamp"),
        price("open").alias("open"), price("high").alias("high"), price("low").alias("low"), price("close").alias("close"),
        F.coalesce(
            F.try_variant_get(c, "$.volume", "double"), F.try_variant_get(c, "$.volume_fp", "double"), F.lit(0.0)
        ).alias("volume"),
    )


def _string_or_array(doc: Column, key: str) -> Column:
    """An array field that may also arrive as JSON text inside a string."""
    direct = F.try_variant_get(doc, f"$.{key}", "array<string>")
    nested = F.try_variant_get(F.try_parse_json(F.try_variant_get(doc, f"$.{key}", "string")), "$", "array<string>")
    return F.coalesce(direct, nested)


def market_outcomes(payloads: DataFrame, query: str | None = None) -> DataFrame:
    """Prediction-market documents to one row per outcome with token id and price."""
    p = landed(payloads, ["market_docs"])
    df = p.select("landing_id", F.explode(F.try_variant_get(F.try_parse_json("payload"), "$", "array<variant>")).alias("d"))
    d = F.col("d")
    df = df.select(
        "landing_id", "d",
        F.try_variant_get(d, "$.id", "string").alias("market_id"),
        F.try_variant_get(d, "$.slug", "string").alias("slug"),
        F.try_variant_get(d, "$.question", "string").alias("question"),
    )
    if query:
        q = F.lower(F.lit(query))
        df = df.where(F.coalesce(F.lower("question").contains(q), F.lit(False)) | F.coalesce(F.lower("slug").contains(q), F.lit(False)))
    outcomes = _string_or_array(d, "outcomes")
    none = F.array().cast("array<string>")
    zipped = F.arrays_zip(
        outcomes.alias("outcome"),
        F.coalesce(_string_or_array(d, "clobTokenIds"), none).alias("token_id"),
        F.coalesce(_string_or_array(d, "outcomePrices"), none).alias("price"),
    )
    tokens = F.try_variant_get(d, "$.tokens", "array<struct<outcome: string, token_id: string, price: double>>")
    from_tokens = F.transform(
        tokens, lambda t: F.struct(t["outcome"].alias("outcome"), t["token_id"].alias("token_id"), t["price"].cast("string").alias("price"))
    )
    rows = F.when(outcomes.isNotNull(), zipped).otherwise(from_tokens)
    df = df.select("landing_id", "market_id", "slug", "question", F.explode(rows).alias("o"))
    return df.select(
        "landing_id", "market_id", "slug", "question", F.col("o.outcome").alias("outcome"),
        F.col("o.token_id").alias("token_id"), _num(F.col("o.price")).alias("price"),
    )


def price_snapshots(payloads: DataFrame) -> DataFrame:
    """``{coin: {currency: price}}`` snapshots flattened to one row per coin and currency.

    Services answer errors in the same shape; an object that holds an ``error_code`` is no coin.
    """
    p = landed(payloads, ["price_map"])
    coins = F.explode(F.from_json("payload", "map<string, map<string, string>>")).alias("coin_id", "m")
    df = p.select("landing_id", F.col("landed_at").alias("as_of"), coins).where("NOT map_contains_key(m, 'error_code')")
    return df.select("landing_id", "as_of", "coin_id", F.explode("m").alias("currency", "price")).withColumn(
        "price", F.col("price").try_cast("double")
    )


DATE6, DATE8 = "^[0-9]{6}$", "^[0-9]{8}$"


def factor_text(payloads: DataFrame) -> DataFrame:
    """Percent factor files: data between the first header line and the first non-date line, as fractions."""
    p = landed(payloads, ["factor_text"])
    df = _lines(p).withColumn("f", F.split("line", ","))
    first_field = F.trim(F.col("f")[0])
    is_date = first_field.rlike(DATE6) | first_field.rlike(DATE8)
    per = Window.partitionBy("landing_id")
    df = df.withColumn("_h", F.min(F.when(F.col("line").startswith(","), F.col("_pos"))).over(per))
    df = df.withColumn("_hdr", F.first(F.when(F.col("_pos") == F.col("_h"), F.col("f")), ignorenulls=True).over(per))
    df = df.withColumn("_end", F.min(F.when((F.col("_pos") > F.col("_h")) & ~is_date, F.col("_pos"))).over(per))
    data = df.where((F.col("_pos") > F.col("_h")) & (F.col("_end").isNull() | (F.col("_pos") < F.col("_end"))) & is_date)
    data = data.withColumn("_d", F.trim(F.col("f")[0]))
    monthly = F.length("_d") == 6
    ts = F.when(monthly, F.try_to_timestamp(F.concat("_d", F.lit("01")), F.lit("yyyyMMdd"))).otherwise(F.try_to_timestamp("_d", F.lit("yyyyMMdd")))
    data = data.select(
        "landing_id", F.col("symbol").alias("dataset"), F.when(monthly, "monthly").otherwise("daily").alias("frequency"),
        ts.alias("timestamp"), F.posexplode(F.slice("f", 2, F.size("f"))).alias("_i", "_v"), "_hdr",
    )
    value = _num(F.col("_v"))
    return data.select(
        "landing_id", "dataset", "frequency", "timestamp",
        F.trim(F.get("_hdr", F.col("_i") + 1)).alias("factor"),
        F.when(value < -90, F.lit(None)).otherwise(value / 100.0).alias("value"),
    )


def factor_table(payloads: DataFrame, region: str | None = None) -> DataFrame:
    """Factor CSV tables with messy headers and mixed date formats, numeric columns only, month-start dates."""
    p = landed(payloads, ["factor_table"])
    df = _lines(p).where(F.trim("line") != "").withColumn("f", F.split("line", ","))
    per = Window.partitionBy("landing_id")
    df = df.withColumn("_h", F.min("_pos").over(per))
    df = df.withColumn("_hdr", F.first(F.when(F.col("_pos") == F.col("_h"), F.col("f")), ignorenulls=True).over(per))
    rows = df.where(F.col("_pos") > F.col("_h"))
    d = F.trim(F.col("f")[0])
    date = F.coalesce(
        F.try_to_timestamp(d, F.lit("MM/dd/yyyy")), F.try_to_timestamp(d, F.lit("yyyy-MM-dd")), F.try_to_timestamp(d, F.lit("yyyyMMdd"))
    )
    rows = rows.withColumn("_ts", date)
    cells = rows.select(
        "landing_id", F.col("symbol").alias("dataset"), F.date_trunc("month", "_ts").alias("timestamp"),
        F.posexplode(F.slice("f", 2, F.size("f"))).alias("_i", "_v"), "_hdr",
    ).select(
        "landing_id", "dataset", "timestamp", F.trim(F.get("_hdr", F.col("_i") + 1)).alias("region"),
        F.trim("_v").alias("_v"),
    )
    non_empty = F.col("_v") != ""
    numeric = Window.partitionBy("landing_id", "region")
    cells = cells.withColumn(
        "_ok", F.bool_and(~non_empty | _num(F.col("_v")).isNotNull()).over(numeric)
    ).withColumn("_any", F.bool_or(non_empty).over(numeric))
    out = cells.where(F.col("_ok") & F.col("_any") & F.col("region").isNotNull() & F.col("timestamp").isNotNull())
    if region is not None:
        out = out.where(F.col("region") == region)
    return out.select("landing_id", "dataset", "timestamp", "region", F.when(non_empty, _num(F.col("_v"))).alias("value"))
