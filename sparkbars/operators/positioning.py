"""Commitments-of-traders reports: standard names, net positions and weekly features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Source trader-class prefixes and their standard names.
TRADER_CLASSES = [
    ("dealer", "dealer"),
    ("asset_mgr", "asset_mgr"),
    ("lev_money", "lev_money"),
    ("other_rept", "other_rept"),
    ("prod_merc", "commercial"),
    ("swap", "swap"),
    ("m_money", "managed_money"),
    ("nonrept", "nonrept"),
]
NO_SPREAD = {"prod_merc", "nonrept"}
FINANCIAL_NETS = ["dealer", "asset_mgr", "lev_money"]
DISAGGREGATED_NETS = ["commercial", "managed_money"]


def ingest_cot(reports: DataFrame, specs: DataFrame, substring_match: bool = False) -> DataFrame:
    """Reports matched to products by exact trimmed market name, renamed, with net positions."""
    r = reports.dropDuplicates(["cftc_contract_market_code", "report_date"]).withColumn(
        "_market", F.trim("market_and_exchange_names")
    )
    names = specs.select("product", F.col("cot_market_name").alias("_name"))
    if substring_match:
        r = r.join(names, F.col("_market").contains(F.col("_name")))
    else:
        r = r.join(names, F.col("_market") == F.col("_name"))
    cols = [
        "product",
        F.to_date("report_date").alias("report_date"),
        "report_layout",
        F.col("open_interest_all").alias("open_interest"),
        F.col("change_in_open_interest_all").alias("oi_change"),
    ]
    for src, dst in TRADER_CLASSES:
        legs = ["long", "short"] if src in NO_SPREAD else ["long", "short", "spread"]
        cols += [F.col(f"{src}_positions_{leg}_all").cast("bigint").alias(f"{dst}_{leg}") for leg in legs]
    df = r.select(*cols)
    fin = F.col("report_layout") == "financial"
    dis = F.col("report_layout") == "disaggregated"
    nets = {}
    for n in FINANCIAL_NETS:
        nets[f"{n}_net"] = F.when(fin, F.col(f"{n}_long") - F.col(f"{n}_short"))
    for n in DISAGGREGATED_NETS:
        nets[f"{n}_net"] = F.when(dis, F.col(f"{n}_long") - F.col(f"{n}_short"))
    nets["nonrept_net"] = F.col("nonrept_long") - F.col("nonrept_short")
    return df.withColumns(nets)


PCT_NETS = ["dealer", "asset_mgr", "lev_money", "commercial", "managed_money", "nonrept"]
ZSCORE_NETS = ["lev_money", "asset_mgr", "managed_money", "commercial"]
CHANGE_NETS = ["lev_money", "managed_money"]


def cot_features(cot: DataFrame, prefix: str = "cot_", weeks: int = 52, change_lag: int = 4) -> DataFrame:
    """Net positions as percent of open interest, rolling z-scores, 4-report changes, OI change."""
    w = Window.partitionBy("product").orderBy("report_date")
    frame = w.rowsBetween(-(weeks - 1), 0)
    oi = F.when(F.col("open_interest") != 0, F.col("open_interest"))
    out = {f"{prefix}open_interest": F.col("open_interest")}
    for n in PCT_NETS:
        out[f"{prefix}{n}_pct_oi"] = F.try_divide(F.lit(100.0) * F.col(f"{n}_net"), oi)
    full = F.count(F.lit(1)).over(frame) == weeks
    for n in ZSCORE_NETS:
        x = F.col(f"{n}_net")
        std = F.stddev_samp(x).over(frame)
        out[f"{prefix}{n}_zscore_52w"] = F.when(full, F.try_divide(x - F.avg(x).over(frame), F.when(std != 0, std)))
    for n in CHANGE_NETS:
        out[f"{prefix}{n}_chg_4w"] = F.col(f"{n}_net") - F.lag(f"{n}_net", change_lag).over(w)
    out[f"{prefix}oi_change_pct"] = F.try_divide(F.lit(100.0) * F.col("oi_change"), oi)
    return cot.select("product", "report_date", *[v.alias(k) for k, v in out.items()])


def positioning_extremes(cot: DataFrame, weeks: int = 156, tail: float = 0.1) -> DataFrame:
    """Reports whose net speculator position ranks in the top or bottom ``tail`` of the product's last ``weeks`` reports.

    Speculators are leveraged money in financial reports and managed money in disaggregated ones. Ties have their
    average rank. Products have no result before their ``weeks``-th report.
    """
    net = F.when(F.col("report_layout") == "financial", F.col("lev_money_net")).otherwise(F.col("managed_money_net"))
    df = cot.withColumn("net_position", net).where("net_position IS NOT NULL")
    frame = Window.partitionBy("product").orderBy("report_date").rowsBetween(1 - weeks, 0)
    df = df.withColumn("_last", F.collect_list("net_position").over(frame)).where(F.size("_last") == weeks)
    below = F.size(F.filter("_last", lambda x: x < F.col("net_position")))
    equal = F.size(F.filter("_last", lambda x: x == F.col("net_position")))
    df = df.withColumn("pct_rank", (below + (equal - 1) / 2) / F.lit(weeks - 1))
    extreme = F.when(F.col("pct_rank") >= 1 - tail, "top").when(F.col("pct_rank") <= tail, "bottom")
    return df.select("product", "report_date", "net_position", "pct_rank", extreme.alias("extreme")).where("extreme IS NOT NULL")
