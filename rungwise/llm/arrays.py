"""NumPy and Arrow idioms shared by the code that runs inside tasks."""

import ctypes
import sys
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rungwise.functions.columns import ColumnOrName

# 2**64 divided by the golden ratio: an odd multiplier that spreads hashes evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Python take a few megabytes at a time, unless the session has a limit of its own.

    A batch of texts takes several times its size on both sides of Arrow, and reused workers keep
    what they once took. With Spark's default, that adds up to a third of a small executor.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_unused_memory(result: pa.Table) -> pa.Table:
    """Give the memory that a group's work has freed back to the system, and pass its result on.

    Both Arrow's allocator and the C library's keep freed pages. Workers are reused, so each would
    carry some hundred megabytes that it no longer needs through all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)
    return result


def map_values(
    column: ColumnOrName, function: Callable[[Any], Any], returns: str
) -> Column:
    """Apply a function to each value of a column, nulls included, in Arrow batches."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in values], arrow_type)

    apply.__name__ = function.__name__
    return arrow_udf(apply, spark_type)(column)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """True for the first value, and for each value that differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_runs(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs whose first elements are marked in ``opens``."""
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())
