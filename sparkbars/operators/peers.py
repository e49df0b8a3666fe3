"""Correlations between all series of a large universe as products of matrix blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Symbols per block; a task holds two blocks of daily values at a time.
BLOCK_SYMBOLS = 256


def _matrix(series: list[dict], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values less their mean, one row per series and 0 where there is none, and where there are values."""
    values, held = np.zeros((len(series), len(times))), np.zeros((len(series), len(times)))
    for row, one in enumerate(series):
        at, own = np.searchsorted(times, one["times"]), np.asarray(one["values"], dtype=float)
        if len(own):
            values[row, at], held[row, at] = own - own.mean(), 1.0
    return values, held


def _correlate(table: pa.Table, min_common: int) -> tuple[list[list[dict]], np.ndarray, np.ndarray]:
    """The series of a group's two blocks by name, their correlations and numbers of common times.

    A correlation is NaN with fewer than ``min_common`` times or without variation.
    """
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    sides = [sorted((r for r in table.to_pylist() if r["block"] == b), key=lambda r: r["symbol"]) for b in (low, high)]
    times = np.unique(np.concatenate([r["times"] for side in sides for r in side]))
    (x, in_x), (y, in_y) = (_matrix(side, times) for side in sides)
    n = in_x @ in_y.T
    x_sum, y_sum = x @ in_y.T, in_x @ y.T
    x_spread, y_spread = n * ((x * x) @ in_y.T), n * (in_x @ (y * y).T)
    x_var, y_var = x_spread - x_sum**2, y_spread - y_sum**2
    # what is left of a constant series is rounding
    usable = (n >= min_common) & (x_var > 1e-12 * x_spread) & (y_var > 1e-12 * y_spread)
    with np.errstate(divide="ignore", invalid="ignore"):
        return sides, np.where(usable, np.clip((n * (x @ y.T) - x_sum * y_sum) / np.sqrt(x_var * y_var), -1, 1), np.nan), n


def _best_peers(k: int, min_common: int):
    """Up to ``k`` best peers of each symbol among the two blocks of a group."""

    def compare(table: pa.Table) -> pa.Table:
        sides, r, n = _correlate(table, min_common)
        r = np.where(np.isnan(r), -np.inf, r)
        one_block = table.column("low")[0] == table.column("high")[0]
        if one_block:
            np.fill_diagonal(r, -np.inf)
        rows: list[tuple] = []
        for own, other, scores, common in ((sides[0], sides[1], r, n), *([] if one_block else [(sides[1], sides[0], r.T, n.T)])):
            # names are in order, so a stable sort leaves ties by name
            best = np.argsort(-np.round(scores, 9), axis=1, kind="stable")[:, :k]
            rows += [(own[i]["symbol"], other[j]["symbol"], float(scores[i, j]), int(common[i, j])) for i in range(len(own)) for j in best[i] if scores[i, j] > -np.inf]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.string(), pa.string(), pa.float64(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["symbol", "peer", "correlation", "n_common"])

    return compare


def _all_pairs(table: pa.Table) -> pa.Table:
    """Every pair of different symbols of the two blocks once, the smaller name first."""
    sides, r, n = _correlate(table, 2)
    names = [np.array([s["symbol"] for s in side], dtype=object) for side in sides]
    a, b = np.repeat(names[0], len(names[1])), np.tile(names[1], len(names[0]))
    keep = a < b if table.column("low")[0] == table.column("high")[0] else np.ones(len(a), dtype=bool)
    a, b = np.where(a < b, a, b)[keep], np.where(a < b, b, a)[keep]
    return pa.table(
        [pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(n.ravel()[keep].astype(np.int64)), pa.array(r.ravel()[keep], from_pandas=True)],
        names=["symbol_a", "symbol_b", "n_common", "correlation"],
    )


def _paired_blocks(series: DataFrame, n_symbols: int) -> DataFrame:
    """Deal series (symbol, times, values) to blocks and repeat each block for every other, as ``low`` and ``high``."""
    blocks = 1 + n_symbols // BLOCK_SYMBOLS
    paired = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    return paired.select("symbol", "block", "times", "values", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))


def _as_series(rows: DataFrame, value: str) -> DataFrame:
    """One row per symbol with its times and non-null values in order; both are empty if it has none."""
    cell = F.when(F.col(value).isNotNull() & ~F.isnan(value), F.struct(F.unix_micros("timestamp").alias("t"), F.col(value).alias("v")))
    cells = rows.groupBy("symbol").agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    return cells.select("symbol", F.col("cells.t").alias("times"), F.col("cells.v").alias("values"))


def correlations(values: DataFrame, value: str) -> DataFrame:
    """Pearson correlation of every pair of symbols over the times at which both have a ``value``.

    ``values`` has one row per ``symbol`` and ``timestamp``; a symbol may have nulls only. Returns one row per pair with
    ``symbol_a`` < ``symbol_b``, ``n_common`` and ``correlation``, which is null with fewer than two common times or without variation.
    """
    kind = "symbol_a string, symbol_b string, n_common long, correlation double"
    n_symbols = values.select("symbol").distinct().count()
    return _paired_blocks(_as_series(values, value), n_symbols).groupBy("low", "high").applyInArrow(_all_pairs, kind)


def return_peers(returns: DataFrame, k: int = 10, min_common: int = 60) -> DataFrame:
    """The ``k`` symbols whose returns correlate most with each symbol's own, over the times that both have.

    ``returns`` has one row per ``symbol`` and ``timestamp`` with ``r``. Symbols are dealt to blocks, and each pair of blocks is one group whose
    correlations are matrix products; only the best of each symbol leave it. Pairs with fewer than ``min_common`` times
    or without variation don't count; correlations equal to nine decimals rank by the peer's name.
    """
    series = _as_series(returns, "r").where(F.size("times") >= min_common)
    found = _paired_blocks(series, returns.select("symbol").distinct().count()).groupBy("low", "high").applyInArrow(_best_peers(k, min_common), "symbol string, peer string, correlation double, n_common long")
    order = Window.partitionBy("symbol").orderBy(F.desc(F.round("correlation", 9)), "peer")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("symbol", "rank", "peer", "correlation", "n_common")
