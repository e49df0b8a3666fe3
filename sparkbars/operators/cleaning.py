"""Schema conformance, schema checks, OHLC enforcement, de-duplication and aligned unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sparkbars.functions.columns import latest_per_key

CORE_COLUMNS = ["timestamp", "symbol", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
# Plural spellings of asset classes mapped to the singular form.
ASSET_CLASS_SINGULAR = {
    "equities": "equity",
    "indices": "index",
    "indexes": "index",
    "cryptos": "crypto",
    "options": "option",
    "commodities": "commodity",
    "futures": "future",
}


def normalise_asset_class(col):
    a = F.lower(F.trim(col))
    expr = a
    for plural, single in ASSET_CLASS_SINGULAR.items():
        expr = F.when(a == plural, F.lit(single)).otherwise(expr)
    return expr


def conform(df: DataFrame) -> DataFrame:
    """Cast to the canonical bar schema: core columns first, doubles, defaults for action columns.

    ``dividend`` becomes ``dividends`` (null as 0) and ``split_ratio`` becomes
    ``splits`` (null as 1), placed together where the first action column stood.
    Missing core columns are added as nulls. Rows pass one for one.
    """
    cols = df.columns
    out = []
    for c in CORE_COLUMNS:
        if c == "timestamp":
            out.append((F.col(c).cast("timestamp") if c in cols else F.lit(None).cast("timestamp")).alias(c))
        elif c == "symbol":
            out.append((F.col(c).cast("string") if c in cols else F.lit(None).cast("string")).alias(c))
        else:
            out.append((F.col(c).cast("double") if c in cols else F.lit(None).cast("double")).alias(c))
    actions_done = False
    for c in cols:
        if c in CORE_COLUMNS:
            continue
        if c in ("dividend", "split_ratio", "dividends", "splits"):
            if not actions_done:
                div = next((x for x in ("dividends", "dividend") if x in cols), None)
                spl = next((x for x in ("splits", "split_ratio") if x in cols), None)
                out.append(F.coalesce(F.col(div).cast("double"), F.lit(0.0)).alias("dividends") if div else F.lit(0.0).alias("dividends"))
                out.append(F.coalesce(F.col(spl).cast("double"), F.lit(1.0)).alias("splits") if spl else F.lit(1.0).alias("splits"))
                actions_done = True
            continue
        if c == "asset_class":
            out.append(normalise_asset_class(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


NUMERIC = (DoubleType, FloatType, IntegerType, LongType, ShortType, ByteType, DecimalType)
TIMES = (TimestampType, TimestampNTZType)

# Required columns and their kinds for each kind of table.
DECLARED = {
    "price_bars": [("timestamp", "time"), ("open", "num"), ("high", "num"), ("low", "num"), ("close", "num"), ("volume", "num")],
    "contract_bars": [
        ("ts_event", "time"), ("symbol", "str"), ("open", "num"), ("high", "num"), ("low", "num"),
        ("close", "num"), ("volume", "num"),
    ],
    "instrument_defs": [("raw_symbol", "str"), ("instrument_class", "str"), ("strike_price", "num"), ("expiration", "time")],
    "option_quotes": [("ts_event", "time"), ("bid_px_00", "num"), ("ask_px_00", "num"), ("bid_sz_00", "num"), ("ask_sz_00", "num")],
    "ticks": [("ts_event", "time"), ("symbol", "str"), ("price", "num"), ("size", "num")],
}


def _conforms(dtype, kind: str) -> bool:
    if kind == "num":
        return isinstance(dtype, NUMERIC)
    if kind == "time":
        return isinstance(dtype, TIMES)
    return isinstance(dtype, StringType)


def check_schema(spark: SparkSession, tables: Mapping[str, DataFrame], declared=DECLARED) -> DataFrame:
    """One row per (table, required column): found type, problem (missing/type/null) and table verdict."""
    rows = []
    for name, df in tables.items():
        fields = {f.name: f.dataType for f in df.schema.fields}
        entries = []
        for col, kind in declared[name]:
            dt = fields.get(col)
            problem = "missing" if dt is None else (None if _conforms(dt, kind) else "type")
            entries.append((name, col, None if dt is None else dt.simpleString(), problem))
        ok = all(e[3] is None for e in entries)
        rows += [(*e, ok) for e in entries]
    schema = StructType(
        [
            StructField("table", StringType()),
            StructField("column", StringType()),
            StructField("found_type", StringType()),
            StructField("problem", StringType()),
            StructField("ok", BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def ohlc_bad(null_guard: bool = False, negative_guard: bool = False):
    h, lo, o, c = F.col("high"), F.col("low"), F.col("open"), F.col("close")

    def f(x):
        return F.coalesce(x, F.lit(False))

    bad = f(h < lo) | f(h < o) | f(h < c) | f(lo > o) | f(lo > c)
    if null_guard:
        bad = bad | o.isNull() | h.isNull() | lo.isNull() | c.isNull()
    if negative_guard:
        bad = bad | f(o < 0) | f(h < 0) | f(lo < 0) | f(c < 0) | f(F.col("volume") < 0)
    return bad


def price_fault() -> Column:
    """Why a bar's prices can't be used, null for a sound bar."""
    prices = ("open", "high", "low", "close")
    return (
        F.when(F.greatest(*[F.col(p).isNull() for p in prices]), "missing price")
        .when(F.least(*prices) <= 0, "price not above zero")
        .when(ohlc_bad(), "open, high, low and close disagree")
    )


def enforce_ohlc(df: DataFrame, mode: str = "drop", *, null_guard: bool = False, negative_guard: bool = False) -> DataFrame:
    """drop: good rows only; warn: all rows plus ``is_bad``; strict: fail on any bad row."""
    bad = ohlc_bad(null_guard, negative_guard)
    if mode == "drop":
        return df.where(~bad)
    if mode == "warn":
        return df.withColumn("is_bad", bad)
    if mode == "strict":
        return df.where(F.when(bad, F.raise_error(F.lit("bar with inconsistent OHLC"))).otherwise(F.lit(True)))
    raise ValueError(f"unknown mode {mode!r}")


def deduplicate(df: DataFrame, keys: Sequence[str], order: str = "seq", keep: str = "last") -> DataFrame:
    """One row per key: the last (largest ``order``) or first landed."""
    if keep not in ("last", "first"):
        raise ValueError(keep)
    return latest_per_key(df, keys, [order], last=keep == "last")


def union_aligned(
    left: DataFrame,
    right: DataFrame,
    left_fill: Mapping[str, object] | None = None,
    right_fill: Mapping[str, object] | None = None,
    side_col: str | None = "side",
) -> DataFrame:
    """Union by name, left columns first; an absent column takes that side's default (else null)."""
    left_fill, right_fill = dict(left_fill or {}), dict(right_fill or {})
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    order = list(left.columns) + [c for c in right.columns if c not in ltypes]

    def fill(df, own, other, defaults, label):
        cols = []
        for c in order:
            if c in own:
                cols.append(F.col(c).cast(ltypes.get(c, rtypes.get(c))).alias(c))
            else:
                cols.append(F.lit(defaults.get(c)).cast(other[c]).alias(c))
        if side_col:
            cols.append(F.lit(label).alias(side_col))
        return df.select(*cols)

    return fill(left, ltypes, rtypes, left_fill, "left").unionByName(fill(right, rtypes, ltypes, right_fill, "right"))
