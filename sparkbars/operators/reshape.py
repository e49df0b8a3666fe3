"""Stacked <-> wide panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_wide(
    stacked: DataFrame, fields: Sequence[str], symbol: str = "symbol", time: str = "timestamp", symbols=None
) -> DataFrame:
    """One row per time with ``{field}_{symbol}`` columns.

    The pivot values are collected once (distinct symbols), as Spark needs them to
    fix the output schema; pass ``symbols`` to skip that lookup.
    """
    if symbols is None:
        symbols = sorted(r[0] for r in stacked.select(symbol).distinct().collect())
    aggs = [F.first(f, ignorenulls=False).alias(f) for f in fields]
    wide = stacked.groupBy(time).pivot(symbol, list(symbols)).agg(*aggs)
    renames = {}
    for s in symbols:
        for f in fields:
            spark_name = f"{s}_{f}" if len(fields) > 1 else str(s)
            renames[spark_name] = f"{f}_{s}"
    return wide.select(time, *[F.col(f"`{k}`").alias(v) for k, v in renames.items()])


def wide_columns(columns: Sequence[str], fields: Sequence[str], time: str = "timestamp") -> dict[str, dict[str, str]]:
    """Map symbol -> {field: column} for names ``{field}_{symbol}``; the longest matching field wins."""
    by_symbol: dict[str, dict[str, str]] = {}
    for c in columns:
        if c == time:
            continue
        match = max((f for f in fields if c.startswith(f + "_")), key=len, default=None)
        if match is None:
            continue
        by_symbol.setdefault(c[len(match) + 1:], {})[match] = c
    return by_symbol


def to_stacked(wide: DataFrame, fields: Sequence[str], time: str = "timestamp", symbol: str = "symbol") -> DataFrame:
    """Unpivot ``{field}_{symbol}`` columns into (time, symbol, fields...) rows, no shuffle.

    Every row of the wide table yields one row per symbol, all-null rows included.
    """
    mapping = wide_columns(wide.columns, fields, time)
    types = {f.name: f.dataType for f in wide.schema.fields}
    structs = []
    for sym, cols in sorted(mapping.items()):
        parts = [F.lit(sym).alias(symbol)]
        for f in fields:
            if f in cols:
                parts.append(F.col(f"`{cols[f]}`").alias(f))
            else:
                dtype = next(types[c] for c in cols.values())
                parts.append(F.lit(None).cast(dtype).alias(f))
        structs.append(F.struct(*parts))
    if not structs:
        return wide.select(time, F.lit("").alias(symbol), *[F.lit(None).cast("double").alias(f) for f in fields]).limit(0)
    return wide.select(time, F.inline(F.array(*structs)))
