"""Futures: contract panel, front-month selection, contract chains, roll rules and back-adjustment.

All products run in one plan: rankings are windows over (product, date) and
series logic is a window over product ordered by date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.functions.columns import latest_per_key
from sparkbars.operators.instruments import MONTH_CODES, parse_contract_symbols
from sparkbars.operators.joins import asof_join

ROLL_COLUMNS = ["product", "roll_date", "from_symbol", "to_symbol"]
SPREAD_PATTERN = "[-:]"


def exchange_records(contract_bars: DataFrame) -> DataFrame:
    """Exchange bar records with UTC timestamps, volume as double, calendar spreads removed."""
    return contract_bars.where(~F.col("symbol").rlike(SPREAD_PATTERN)).select(
        F.col("ts_event").alias("timestamp"), "rtype", "publisher_id", "instrument_id", "symbol",
        "open", "high", "low", "close", F.col("volume").cast("double").alias("volume"),
    )


def latest_definitions(defs: DataFrame) -> DataFrame:
    """Newest snapshot per instrument_id."""
    return latest_per_key(defs, ["instrument_id"], ["snapshot_date"])


def daily_open_interest(stats: DataFrame) -> DataFrame:
    """Last open-interest statistic (stat_type 9) per symbol and UTC day."""
    oi = stats.where((F.col("stat_type") == 9) & F.col("quantity").isNotNull())
    order = F.struct("ts_event", "ts_recv", "quantity")
    return oi.groupBy("symbol", F.to_date("ts_event").alias("date")).agg(F.max_by("quantity", order).alias("open_interest"))


def settlement_prices(stats: DataFrame) -> DataFrame:
    """Latest settlement price (stat_type 3) per symbol and UTC day."""
    st = stats.where(F.col("stat_type") == 3)
    order = F.struct("ts_event", "ts_recv", "price")
    return st.groupBy("symbol", F.to_date("ts_event").alias("date")).agg(F.max_by("price", order).alias("settle"))


def contract_panel(contract_bars: DataFrame, defs: DataFrame, stats: DataFrame) -> DataFrame:
    """Daily contract bars with product, expiration (UTC date) and open interest."""
    recs = exchange_records(contract_bars).withColumn("date", F.to_date("timestamp")).dropDuplicates(["symbol", "date"])
    parsed = parse_contract_symbols(recs.select("symbol").distinct()).where("parsed").select("symbol", "product")
    expir = latest_per_key(
        latest_definitions(defs).select("raw_symbol", "expiration", "snapshot_date", "instrument_id"),
        ["raw_symbol"], ["snapshot_date", "instrument_id"],
    ).select(F.col("raw_symbol").alias("symbol"), F.to_date("expiration").alias("expiration"))
    oi = daily_open_interest(stats)
    df = recs.join(parsed, "symbol").join(expir, "symbol", "left").join(oi, ["symbol", "date"], "left")
    return df.select(
        "product", "date", "symbol", "open", "high", "low", "close", "volume",
        F.col("open_interest").cast("double").alias("open_interest"), "expiration",
    )


def front_month(panel: DataFrame) -> DataFrame:
    """The contract with most volume per (product, date); ties: earliest expiration, then symbol."""
    w = Window.partitionBy("product", "date").orderBy(
        F.col("volume").desc_nulls_last(), F.col("expiration").asc_nulls_last(), F.col("symbol").asc()
    )
    return panel.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


def contract_chain(defs: DataFrame) -> DataFrame:
    """Futures definitions (latest snapshot) with a parseable symbol: product, symbol, expiration date."""
    futs = latest_definitions(defs).where(F.col("instrument_class") == "F")
    parsed = parse_contract_symbols(futs.select(F.col("raw_symbol").alias("symbol")).distinct()).where("parsed")
    chain = futs.select(F.col("raw_symbol").alias("symbol"), F.to_date("expiration").alias("expiration")).dropDuplicates(["symbol"])
    return chain.join(parsed.select("symbol", "product"), "symbol")


def front_back(dates: DataFrame, chain: DataFrame) -> DataFrame:
    """For each (product, date) the two nearest chain contracts expiring strictly after the date."""
    w = Window.partitionBy("product").orderBy("expiration", "symbol")
    chain = chain.withColumn("back_symbol", F.lead("symbol").over(w)).withColumn(
        "back_expiration", F.lead("expiration").over(w)
    )
    out = asof_join(
        dates, chain, ["product"], "date", "expiration",
        ["symbol", "expiration", "back_symbol", "back_expiration"],
        direction="forward", allow_equal=False, right_order=["symbol"],
    )
    return out.where(F.col("_match").isNotNull()).select(
        "product", "date",
        F.col("_match.symbol").alias("front_symbol"), F.col("_match.expiration").alias("front_expiration"),
        F.col("_match.back_symbol").alias("back_symbol"), F.col("_match.back_expiration").alias("back_expiration"),
    )


def liquidity_shares(panel: DataFrame) -> DataFrame:
    """Add each contract's share of its product's volume and open interest on the date; null where the sum is 0."""
    day = Window.partitionBy("product", "date")
    return panel.withColumns(
        {f"{c}_share": F.try_divide(F.col(c), F.sum(c).over(day)) for c in ("volume", "open_interest")}
    )


def roll_yield(pairs: DataFrame, settles: DataFrame) -> DataFrame:
    """Annualised carry from the front to the second contract of ``front_back``, positive when the front one is dearer.

    ``settles`` has settle per symbol and date. The yield is null without two settlements above 0 or two different expiries.
    """
    for side in ("front", "back"):
        named = settles.select(F.col("symbol").alias(f"{side}_symbol"), "date", F.col("settle").alias(f"{side}_settle"))
        pairs = pairs.join(named, [f"{side}_symbol", "date"], "left")
    days = F.datediff("back_expiration", "front_expiration").cast("bigint")
    priced = (F.col("front_settle") > 0) & (F.col("back_settle") > 0)
    carry = F.when(priced, F.try_divide((F.col("front_settle") / F.col("back_settle") - 1) * 365, days))
    return pairs.select(
        "product", "date", "front_symbol", "back_symbol", "front_settle", "back_settle", days.alias("days"), carry.alias("roll_yield")
    )


def _top_two(panel: DataFrame, value: str) -> DataFrame:
    """Per (product, date) with two or more rows: the largest value f and the second b."""
    w = Window.partitionBy("product", "date").orderBy(F.col(value).desc(), F.col("symbol").asc())
    ranked = panel.withColumn("_rk", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("product", "date")))
    return ranked.where((F.col("_rk") <= 2) & (F.col("_n") >= 2)).groupBy("product", "date").agg(
        F.max(F.when(F.col("_rk") == 1, F.col(value))).alias("f"),
        F.max(F.when(F.col("_rk") == 2, F.col(value))).alias("b"),
        F.max(F.when(F.col("_rk") == 1, F.col("symbol"))).alias("top_symbol"),
    )


def _space_rolls(candidates: DataFrame, min_days: int) -> DataFrame:
    """Keep the first candidate and each later one at least ``min_days`` after the last kept one.

    Spacing is sequential, so each product folds over its (small) sorted array of
    candidate dates.
    """
    per = candidates.groupBy("product").agg(F.sort_array(F.collect_list("date")).alias("_dates"))
    init = F.struct(F.lit(None).cast("date").alias("last"), F.array().cast("array<date>").alias("kept"))

    def step(acc, d):
        keep = acc["last"].isNull() | (F.datediff(d, acc["last"]) >= min_days)
        return F.when(keep, F.struct(d.alias("last"), F.array_append(acc["kept"], d).alias("kept"))).otherwise(acc)

    kept = per.select("product", F.explode(F.aggregate("_dates", init, step)["kept"]).alias("date"))
    return candidates.join(kept, ["product", "date"], "left_semi")


def roll_volume_crossover(panel: DataFrame, front: DataFrame, min_days_between: int = 20) -> DataFrame:
    """Rolls where the front volume crosses the previous second volume, spaced by ``min_days_between``."""
    top = _top_two(panel, "volume")
    w = Window.partitionBy("product").orderBy("date")
    top = top.withColumns({"fp": F.lag("f").over(w), "bp": F.lag("b").over(w), "prev_date": F.lag("date").over(w)})
    df_ = F.abs(F.col("f") - F.col("fp"))
    cand = top.where(
        F.col("fp").isNotNull()
        & (F.col("fp") > 0)
        & (df_ > 0)
        & (F.abs(F.col("f") - F.col("bp")) / df_ < 0.8)
        & (df_ / F.col("fp") > 0.1)
    )
    kept = _space_rolls(cand, min_days_between)
    fm = front.select("product", "date", "symbol")
    out = kept.join(fm.withColumnRenamed("date", "prev_date").withColumnRenamed("symbol", "from_symbol"), ["product", "prev_date"], "left")
    out = out.join(fm.withColumnRenamed("symbol", "to_symbol"), ["product", "date"], "left")
    return out.select("product", F.col("date").alias("roll_date"), "from_symbol", "to_symbol")


def roll_oi_crossover(panel: DataFrame) -> DataFrame:
    """Rolls where the largest open interest crosses the previous second largest."""
    top = _top_two(panel.where(F.col("open_interest").isNotNull()), "open_interest")
    w = Window.partitionBy("product").orderBy("date")
    top = top.withColumns({"fp": F.lag("f").over(w), "bp": F.lag("b").over(w), "from_symbol": F.lag("top_symbol").over(w)})
    rolls = top.where(F.col("fp").isNotNull() & (F.abs(F.col("f") - F.col("bp")) < F.abs(F.col("f") - F.col("fp"))))
    return rolls.select("product", F.col("date").alias("roll_date"), "from_symbol", F.col("top_symbol").alias("to_symbol"))


EPOCH_MONDAY = "1970-01-05"


def minus_weekdays(d: Column, n: Column) -> Column:
    """``d`` moved back ``n`` weekdays (Saturday and Sunday skipped)."""
    days = F.datediff(d, F.lit(EPOCH_MONDAY).cast("date"))
    week, wd = F.floor(days / 7), days - F.floor(days / 7) * 7
    index = week * 5 + F.least(wd, F.lit(5))
    target = index - n
    tw = F.floor(target / 5)
    return F.date_add(F.lit(EPOCH_MONDAY).cast("date"), (tw * 7 + (target - tw * 5)).cast("int"))


def roll_before_expiry(panel: DataFrame, days_before: Column | int = 5, use_business_days: bool = True,
                       offsets: DataFrame | None = None) -> DataFrame:
    """Roll N weekdays (or days) before each expiration, snapped back to a trading date of the product.

    ``offsets`` may give a per-product ``days_before`` column instead of a constant.
    """
    contracts = panel.where(F.col("expiration").isNotNull()).select("product", "symbol", "expiration").distinct()
    w = Window.partitionBy("product").orderBy("expiration", "symbol")
    contracts = contracts.withColumn("to_symbol", F.lead("symbol").over(w))
    if offsets is not None:
        contracts = contracts.join(offsets, "product", "left")
        n = F.col("days_before")
    else:
        n = F.lit(days_before) if isinstance(days_before, int) else days_before
    target = minus_weekdays(F.col("expiration"), n) if use_business_days else F.date_sub(F.col("expiration"), n.cast("int"))
    contracts = contracts.withColumn("target", target)
    dates = panel.select("product", "date").distinct()
    last = dates.groupBy("product").agg(F.max("date").alias("_last"))
    snapped = asof_join(contracts, dates, ["product"], "target", "date", ["date"])
    snapped = snapped.join(last, "product").where(
        F.col("_match").isNotNull() & (F.col("target") <= F.col("_last"))
    ).withColumn("roll_date", F.col("_match.date"))
    pick = Window.partitionBy("product", "roll_date").orderBy("expiration", "symbol")
    one = snapped.withColumn("_rk", F.row_number().over(pick)).where(F.col("_rk") == 1)
    return one.select("product", "roll_date", F.col("symbol").alias("from_symbol"), "to_symbol")


def _rolls_from_picks(picks: DataFrame) -> DataFrame:
    w = Window.partitionBy("product").orderBy("date")
    df = picks.withColumn("from_symbol", F.lag("symbol").over(w))
    return df.where(F.col("from_symbol").isNotNull() & (F.col("from_symbol") != F.col("symbol"))).select(
        "product", F.col("date").alias("roll_date"), "from_symbol", F.col("symbol").alias("to_symbol")
    )


def _pick(rows: DataFrame, order: Sequence[Column], rank: int) -> DataFrame:
    w = Window.partitionBy("product", "date").orderBy(*order)
    return rows.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == rank + 1).select("product", "date", "symbol")


def roll_calendar(panel: DataFrame, rank: int = 0) -> DataFrame:
    """Roll when the rank-th nearest unexpired contract of the day changes."""
    rows = panel.where(F.col("expiration").isNotNull() & (F.col("expiration") > F.col("date")))
    return _rolls_from_picks(_pick(rows, [F.col("expiration").asc(), F.col("symbol").asc()], rank))


def roll_highest_volume(panel: DataFrame, rank: int = 0, min_volume: float = 0.0) -> DataFrame:
    """Roll when the contract ranked rank-th by same-day volume changes (may flip back)."""
    rows = panel.where(F.col("volume") >= min_volume)
    return _rolls_from_picks(_pick(rows, [F.col("volume").desc(), F.col("symbol").asc()], rank))


def roll_highest_oi(panel: DataFrame, rank: int = 0, min_oi: float = 0.0) -> DataFrame:
    """Roll when the contract ranked rank-th by open interest changes."""
    rows = panel.where(F.col("open_interest").isNotNull() & (F.col("open_interest") >= min_oi))
    return _rolls_from_picks(_pick(rows, [F.col("open_interest").desc(), F.col("symbol").asc()], rank))


def back_adjust(front: DataFrame, rolls: DataFrame, method: str = "additive") -> DataFrame:
    """Remove roll jumps from earlier prices: add each later gap (additive) or multiply by each later ratio.

    A roll counts only with a front row on the roll date and an earlier row;
    the ratio form also skips a previous close of 0 or null.
    """
    r = rolls.select("product", F.col("roll_date").alias("date"), F.lit(True).alias("_roll")).distinct()
    df = front.join(r, ["product", "date"], "left")
    w = Window.partitionBy("product").orderBy("date")
    after = Window.partitionBy("product").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.lag("close").over(w)
    is_roll = F.coalesce(F.col("_roll"), F.lit(False))
    prices = ["open", "high", "low", "close"]
    if method == "additive":
        df = df.withColumn("_gap", F.when(is_roll, F.col("close") - prev))
        df = df.withColumn("_shift", F.coalesce(F.sum("_gap").over(after), F.lit(0.0)))
        adj = {f"adjusted_{p}": F.col(p) + F.col("_shift") for p in prices}
    elif method == "ratio":
        df = df.withColumn("_ratio", F.when(is_roll & (prev != 0), F.col("close") / prev))
        df = df.withColumn("_scale", F.coalesce(F.product("_ratio").over(after), F.lit(1.0)))
        adj = {f"adjusted_{p}": F.col(p) * F.col("_scale") for p in prices}
    elif method == "none":
        adj = {f"adjusted_{p}": F.col(p) for p in prices}
    else:
        raise ValueError(method)
    return df.withColumns(adj).withColumn("is_roll_date", is_roll).drop("_roll", "_gap", "_shift", "_ratio", "_scale")


def definition_coverage(traded: DataFrame, defined: DataFrame) -> DataFrame:
    """Per product: traded and defined contracts, traded without definition, percent covered."""
    t = traded.select("product", "symbol", F.lit(True).alias("_t"))
    d = defined.select("product", "symbol", F.lit(True).alias("_d"))
    both = t.join(d, ["product", "symbol"], "full")
    agg = both.groupBy("product").agg(
        F.count_if(F.col("_t").isNotNull()).alias("traded_contracts"),
        F.count_if(F.col("_d").isNotNull()).alias("defined_contracts"),
        F.count_if(F.col("_t").isNotNull() & F.col("_d").isNull()).alias("missing"),
        F.count_if(F.col("_t").isNotNull() & F.col("_d").isNotNull()).alias("_covered"),
    )
    pct = F.when(F.col("traded_contracts") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * F.col("_covered") / F.col("traded_contracts"), 1)
    )
    return agg.select(
        "product", "traded_contracts", "defined_contracts", "missing", pct.alias("coverage_pct"),
        F.when(pct == 100.0, "complete").otherwise("incomplete").alias("status"),
    )


def contract_checklist(
    products: DataFrame, panel: DataFrame, defined: DataFrame, years: Sequence[int], months: Mapping[str, Sequence[int]], usual_months: Sequence[int]
) -> DataFrame:
    """Contracts that should exist or have bars, with the days of their bars and whether they are defined.

    Every one of ``products`` (product) should have a contract for each of its delivery ``months``, or else the usual ones, of each year.
    A contract is its product, month and year, so spellings of the year with one or two digits are the same. ``panel`` has ``symbol`` and ``date``
    and ``defined`` ``symbol``.
    """
    key = ["product", "month", "year"]
    own = F.lit(None).cast("array<int>")
    for product, listed in months.items():
        own = F.when(F.col("product") == product, F.array(*map(F.lit, listed)).cast("array<int>")).otherwise(own)
    expected = (
        products.select("product", F.explode(F.coalesce(own, F.array(*map(F.lit, usual_months)))).alias("month"))
        .select("product", "month", F.explode(F.array(*map(F.lit, years))).alias("year"))
        .distinct()
        .withColumn("expected", F.lit(True))
    )

    def contracts(rows: DataFrame) -> DataFrame:
        return parse_contract_symbols(rows.select("symbol").distinct()).where("parsed").drop("parsed")

    traded = panel.select("symbol", "date").join(contracts(panel), "symbol").groupBy(*key).agg(
        F.count_distinct("date").alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    known = contracts(defined).select(*key).distinct().withColumn("defined", F.lit(True))
    days, expects = F.coalesce("days", F.lit(0).cast("long")), F.coalesce("expected", F.lit(False))
    code = F.substring(F.lit(MONTH_CODES), F.col("month"), F.lit(1))
    return expected.join(traded, key, "full").join(known, key, "left").select(
        "product",
        F.concat("product", code, F.lpad((F.col("year") % 100).cast("string"), 2, "0")).alias("symbol"),
        "year",
        "month",
        expects.alias("expected"),
        days.alias("days"),
        "first_date",
        "last_date",
        F.coalesce("defined", F.lit(False)).alias("defined"),
        F.when(days == 0, "missing").when(~expects, "unexpected").otherwise("present").alias("status"),
    )
