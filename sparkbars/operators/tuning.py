"""Anomaly detection with settings that differ by asset class and symbol."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.operators import anomalies
from sparkbars.operators.cleaning import normalise_asset_class

#: Every setting with its type and its value where nothing else is said.
FIELDS = {
    "return_outliers": ("boolean", True),
    "return_threshold": ("double", 3.0),
    "volume_spikes": ("boolean", True),
    "volume_window": ("int", 20),
    "volume_threshold": ("double", 3.0),
    "min_volume": ("double", 0.0),
    "stale_prices": ("boolean", True),
    "max_unchanged_days": ("int", 5),
    "close_only": ("boolean", False),
}


@dataclass(frozen=True)
class DetectorSettings:
    """Settings by field for all series, for asset classes and for symbols; the most specific value of each field applies."""

    base: Mapping[str, object] = field(default_factory=dict)
    asset_classes: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    symbols: Mapping[str, Mapping[str, object]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = {name for level in self._levels() for name in level} - set(FIELDS)
        if unknown:
            raise ValueError(f"unknown detector settings: {sorted(unknown)}")

    def _levels(self) -> list[Mapping[str, object]]:
        return [self.base, *self.asset_classes.values(), *self.symbols.values()]

    @property
    def widest_window(self) -> int:
        return max(int(level.get("volume_window", FIELDS["volume_window"][1])) for level in self._levels())


#: Wider limits for crypto, no volume alarms for currencies, which report none, and a peg that is judged by its close.
DEFAULT_SETTINGS = DetectorSettings(
    asset_classes={"crypto": {"return_threshold": 5.0, "volume_window": 30}, "forex": {"volume_spikes": False}},
    symbols={"USDC-USD": {"volume_window": 60, "close_only": True}},
)


def _overrides(series: DataFrame, key: str, levels: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """(key, own): one row of settings per overridden key, null where a field isn't set."""
    fields = ", ".join(f"{name}: {kind}" for name, (kind, _) in FIELDS.items())
    rows = []
    for name, level in levels.items():
        values = [level.get(f) for f in FIELDS]
        rows.append((name, tuple(float(v) if FIELDS[f][0] == "double" and v is not None else v for f, v in zip(FIELDS, values))))
    return series.sparkSession.createDataFrame(rows, f"{key} string, own struct<{fields}>")


def resolve_settings(series: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Add every setting to a table of series with ``symbol`` and ``asset_class``.

    Symbols match exactly, asset classes without regard to case or plural.
    """
    by_symbol = _overrides(series, "symbol", settings.symbols).withColumnRenamed("own", "_symbol")
    by_class = _overrides(series, "_class", settings.asset_classes).select(normalise_asset_class(F.col("_class")).alias("_class"), F.col("own").alias("_of_class"))
    joined = series.withColumn("_class", normalise_asset_class(F.col("asset_class"))).join(by_symbol, "symbol", "left").join(by_class, "_class", "left")

    def resolved(name: str) -> Column:
        kind, value = FIELDS[name]
        return F.coalesce(F.col(f"_symbol.{name}"), F.col(f"_of_class.{name}"), F.lit(settings.base.get(name, value)).cast(kind)).alias(name)

    return joined.select(*series.columns, *map(resolved, FIELDS))


def tuned_anomalies(bars: DataFrame, keys: Sequence[str], settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Return outliers, volume spikes and stale prices, each series judged by its own settings.

    ``bars`` needs ``symbol`` among its keys and ``asset_class``, of which a series' latest one counts. All series are scored in one
    plan, whatever their windows. Without overrides the anomalies are those of ``detect_anomalies``.
    """
    series = bars.groupBy(*keys).agg(F.max_by("asset_class", "timestamp").alias("asset_class"))
    own = bars.drop("asset_class", *FIELDS).join(resolve_settings(series, settings).drop("asset_class"), list(keys))

    def found(anomaly: DataFrame, detector: str, threshold: str, window: Column) -> DataFrame:
        low, high = (F.col(c) if c in anomaly.columns else F.lit(None).cast("double").alias(c) for c in ("expected_low", "expected_high"))
        return anomaly.select(
            *keys, "timestamp", F.lit(detector).alias("detector"), "severity", "value", low, high,
            F.col(threshold).cast("double").alias("threshold"), window.cast("int").alias("window"),
        )

    none = F.lit(None)
    returns = anomalies.with_returns(own.where("return_outliers"), keys)
    outliers = anomalies.outliers_mad(returns, keys, F.col("return_threshold"), carry=["return_threshold"])
    spikes = anomalies.tuned_volume_spikes(
        own.where("volume_spikes"), keys, "volume_window", settings.widest_window,
        F.col("volume_threshold"), F.col("min_volume"), ["volume_threshold", "volume_window"],
    )
    stale = anomalies.stale_prices(own.where("stale_prices"), keys, F.col("max_unchanged_days"), F.col("close_only"), ["max_unchanged_days"])
    return (
        found(outliers, "return_outlier", "return_threshold", none)
        .unionByName(found(spikes, "volume_spike", "volume_threshold", F.col("volume_window")))
        .unionByName(found(stale, "stale_price", "max_unchanged_days", none))
    )
