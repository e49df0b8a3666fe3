"""Schema migrations of stored tables in steps that can be undone."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sparkbars.sources import storage

VERSION = "schema_version"
REHEARSAL_SCHEMA = (
    "step int, direction string, from_version string, to_version string, rows bigint, columns array<string>, changed_rows bigint"
)


@dataclass(frozen=True)
class Migration:
    """An upgrade to ``version`` from the one before it, and the downgrade that undoes it."""

    version: str
    upgrade: Callable[[DataFrame], DataFrame]
    downgrade: Callable[[DataFrame], DataFrame] | None = None


def write_version(df: DataFrame, path: str, version: str) -> DataFrame:
    """Write a table that says its own schema version, in the metadata of its first column, and read it back.

    ``path`` must be new, so an earlier version is never overwritten.
    """
    first = df.columns[0]
    marked = df.withMetadata(first, {**df.schema[first].metadata, VERSION: version})
    marked.write.mode("error").parquet(path)
    return storage.read_store(df.sparkSession, path, marked.schema)


def stored_version(schema: StructType) -> str | None:
    """The version that ``write_version`` recorded with a table."""
    return schema[0].metadata.get(VERSION)


def rehearse(table: DataFrame, version: str, steps: Sequence[Migration], path: str) -> DataFrame:
    """Upgrade a table through all ``steps``, take them back, and report what each one left.

    Every version is written to a folder of its own below ``path``; ``table`` is only read. On the way down each table is compared with the one that
    had that version before: ``changed_rows`` are rows it didn't hold then, repeats counted. Steps without a downgrade are
    refused before anything is written.
    """
    final = [s.version for s in steps if s.downgrade is None]
    if final:
        raise ValueError(f"no downgrade from {', '.join(final)}")
    way_up = [(version, table)]
    report = []

    def take(direction: str, df: DataFrame, start: str, stop: str, before: DataFrame | None) -> DataFrame:
        number = len(report) + 1
        written = write_version(df, f"{path}/{number}-{stop}", stop)
        changed = 0 if before is None else written.exceptAll(before).count()
        report.append((number, direction, start, stop, written.count(), written.columns, changed))
        return written

    for step in steps:
        start, current = way_up[-1]
        way_up.append((step.version, take("up", step.upgrade(current), start, step.version, None)))
    start, current = way_up.pop()
    for step in reversed(steps):
        stop, before = way_up.pop()
        current = take("down", step.downgrade(current), start, stop, before)
        start = stop
    return table.sparkSession.createDataFrame(report, REHEARSAL_SCHEMA)
