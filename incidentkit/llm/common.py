"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
#: ``bytes.split()`` in Python splits at exactly these.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text between white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def blocks(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches cut into blocks of at most ``rows`` rows, to bound a task's memory.

    Python workers outlive their tasks, so what Arrow holds in reserve is given back at the end.
    """
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
    pa.default_memory_pool().release_unused()


def byte_blocks(
    batches: Iterator[pa.RecordBatch], column: str, rows: int = 10_000, size: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """The batches cut into blocks of at most ``rows`` rows and about ``size`` bytes of ``column``.

    ``column`` holds texts or lists.  A single longer value makes a block of its own.
    """
    for batch in batches:
        values = batch.column(column)
        width = 1 if not pa.types.is_list(values.type) else values.type.value_type.bit_width // 8
        ends = np.asarray(pc.cumulative_sum(pc.cast(pc.fill_null(pc.binary_length(values) if width == 1 else pc.list_value_length(values), 0), pa.int64()))) * width
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = min(first + rows, max(first + 1, int(np.searchsorted(ends, done + size, side="right"))))
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()
