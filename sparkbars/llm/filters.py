"""Bit filters of a fixed size that every executor gets whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, bits = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
        yield pa.RecordBatch.from_arrays([pa.array([cells.astype("<u4").tobytes()]), pa.array([bits.tobytes()])], names=["cells", "bits"])


def shared_filter(marks: DataFrame, cells: int) -> Broadcast:
    """The bits of all ``marks`` (cell, bits) as ``cells`` unsigned 64-bit numbers, sent to the executors once.

    At most 12 bytes per cell pass through the driver, however many marks there are.
    """
    merged = marks.groupBy("cell").agg(F.expr("bit_or(bits)").alias("bits"))
    out = np.zeros(cells, dtype="<u8")
    for row in merged.mapInArrow(_packed, "cells binary, bits binary").toLocalIterator():
        out[np.frombuffer(row.cells, "<u4")] = np.frombuffer(row.bits, "<u8")
    return marks.sparkSession.sparkContext.broadcast(out)
