"""Reading the landed Parquet tables.

Landed tables store wall-clock UTC times without a zone. They are read as
Spark ``timestamp`` values (instants, session zone UTC) so that every
operator works on one time type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from sparkbars.session import prepare


def as_instants(df: DataFrame) -> DataFrame:
    """Cast every zone-less timestamp column to a UTC instant."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<table_dir>/<name>.parquet``."""
    prepare(spark)
    return as_instants(spark.read.parquet(os.path.join(table_dir, f"{name}.parquet")))


class Tables:
    """Lazy accessor for the landed tables of one folder: ``Tables(spark, d).ticks``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = prepare(spark)
        self.table_dir = table_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.table_dir, name)
