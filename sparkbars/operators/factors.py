"""Daily factor signals, constrained long-short weights and a report on both.

A panel has one row per symbol and date. Signals are compared within the cross-section of one date,
which holds at most one row per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Signals by name, each an SQL expression over the panel in which larger values promise higher returns.
SIGNALS = {
    "trend": "try_divide(ret_20, vol_20)",
    "pullback": "-ret_1",
    "calm": "-vol_20",
    "tight_spread": "-spread_bps",
}
#: Largest absolute weight of one name.
POSITION_CAP = 0.25
REPORT_COLUMNS = ["report", "name", "metric", "value", "periods"]


def daily_features(days: DataFrame) -> DataFrame:
    """Add trailing returns, volatility and the next day's return to ``days`` (symbol, date, close, spread_bps)."""
    series = Window.partitionBy("symbol").orderBy("date")
    month = series.rowsBetween(-19, 0)
    return (
        days.withColumn("ret_1", F.try_divide("close", F.lag("close").over(series)) - 1)
        .withColumn("ret_20", F.try_divide("close", F.first("close").over(month)) - 1)
        .withColumn("vol_20", F.stddev_samp("ret_1").over(month))
        .withColumn("next_return", F.try_divide(F.lead("close").over(series), F.col("close")) - 1)
    )


def score_signals(panel: DataFrame, signals: dict[str, str] = SIGNALS) -> DataFrame:
    """Standardise each signal within its date and average them as ``score``.

    A signal that is missing, or equal for all names of the date, counts as average.
    """
    date = Window.partitionBy("date")
    df = panel.withColumns({name: F.expr(rule) for name, rule in signals.items()})
    scaled = {n: F.try_divide(F.col(n) - F.avg(n).over(date), F.stddev_pop(n).over(date)) for n in signals}
    df = df.withColumns({n: F.coalesce(c, F.lit(0.0)) for n, c in scaled.items()})
    return df.withColumn("score", sum((F.col(n) for n in signals), F.lit(0.0)) / len(signals))


def balanced_weights(scores: DataFrame, cap: float = POSITION_CAP) -> DataFrame:
    """Add ``weight``: in each sector the better half of the names long and the other half short, all of one size.

    So every sector nets to zero and a date's absolute weights sum to one. Equal scores are ordered by symbol; the middle
    name of an odd sector has no position, nor has the only name of a sector. With fewer than ``1 / cap``
    positions on a date each stays at the cap, and the rest of the capital is not invested.
    """
    sector = Window.partitionBy("date", "sector")
    size = F.count("*").over(sector)
    place = F.row_number().over(sector.orderBy(F.desc("score"), "symbol"))
    side = F.when(place <= F.floor(size / 2), 1).when(place > F.ceil(size / 2), -1).otherwise(0)
    df = scores.withColumn("side", side)
    positions = F.sum(F.abs("side")).over(Window.partitionBy("date"))
    return df.withColumn("weight", F.col("side") * F.least(F.lit(cap), F.coalesce(F.try_divide(F.lit(1.0), positions), F.lit(0.0))))


def _rows(df: DataFrame, report: str, name: str | Column, periods: str, metrics: list[str]) -> DataFrame:
    name = F.col(name) if isinstance(name, str) else name
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return df.select(F.lit(report).alias("report"), name.alias("name"), pairs.alias("m"), F.col(periods).alias("periods")).select(
        "report", "name", "m.*", "periods"
    )


def weight_changes(weighted: DataFrame) -> DataFrame:
    """Absolute change of each symbol's weight from the panel's previous date; an absent symbol weighs nothing."""
    dates = weighted.select("date").distinct()
    following = dates.select("date", F.lead("date").over(Window.orderBy("date")).alias("next"))
    held = weighted.select("symbol", "date", "weight", F.col("spread_bps").alias("now"), F.lit(None).cast("double").alias("before"))
    left = weighted.join(following.where("next IS NOT NULL"), "date").select(
        "symbol", F.col("next").alias("date"), -F.col("weight"), F.lit(None).cast("double"), "spread_bps"
    )
    return held.union(left).groupBy("symbol", "date").agg(
        F.abs(F.sum("weight")).alias("change"), F.coalesce(F.max("now"), F.max("before")).alias("spread_bps")
    )


def factor_report(weighted: DataFrame, signals: dict[str, str] = SIGNALS) -> DataFrame:
    """How the signals and the weighted portfolio did, one metric per row.

    A signal's daily return is the mean next-day return of the best fifth of names less that of the worst fifth. Its mean,
    deviation and compounded total are given, and the correlation of each pair. Next-day returns don't overlap, so they
    compound. Sectors have their mean next-day return. Turnover is the sum of absolute weight changes from the panel's previous
    date, where a symbol that is gone is sold, and its cost is the quoted spread on each change, the last one known for
    a symbol that is gone.
    """
    long = weighted.select("date", "next_return", F.explode(F.create_map(*[x for n in signals for x in (F.lit(n), F.col(n))])).alias("signal", "level"))
    held = long.where("next_return IS NOT NULL").withColumn(
        "fifth", F.percent_rank().over(Window.partitionBy("date", "signal").orderBy("level"))
    )
    best, worst = F.avg(F.when(F.col("fifth") >= 0.8, F.col("next_return"))), F.avg(F.when(F.col("fifth") <= 0.2, F.col("next_return")))
    daily = held.groupBy("date", "signal").agg((best - worst).alias("r")).where("r IS NOT NULL")
    totals = daily.groupBy("signal").agg(
        F.avg("r").alias("mean"), F.stddev_samp("r").alias("deviation"), (F.product(1 + F.col("r")) - 1).alias("compounded"), F.count("*").alias("n")
    )
    other = daily.select("date", F.col("signal").alias("with"), F.col("r").alias("s"))
    pairs = daily.join(other, "date").where("signal < with").groupBy("signal", "with")
    pairs = pairs.agg(F.corr("r", "s").alias("correlation"), F.count("*").alias("n"))
    by_sector = weighted.groupBy("date", "sector").agg(F.avg("next_return").alias("r")).groupBy("sector")
    by_sector = by_sector.agg(F.avg("r").alias("mean"), F.stddev_samp("r").alias("deviation"), F.count("r").alias("n"))
    traded = weight_changes(weighted).groupBy("date")
    traded = traded.agg(F.sum("change").alias("turnover"), F.sum(F.col("change") * F.col("spread_bps") / 1e4).alias("spread_cost"))
    traded = traded.agg(F.avg("turnover").alias("turnover"), F.avg("spread_cost").alias("spread_cost"), F.count("*").alias("n"))
    parts = [
        _rows(totals, "signal", "signal", "n", ["mean", "deviation", "compounded"]),
        _rows(pairs, "correlation", F.concat_ws("|", "signal", "with"), "n", ["correlation"]),
        _rows(by_sector, "sector", "sector", "n", ["mean", "deviation"]),
        _rows(traded, "trading", F.lit("portfolio"), "n", ["turnover", "spread_cost"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).select(*REPORT_COLUMNS)
