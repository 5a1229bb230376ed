"""Temporary Spark config overrides. They control how work is partitioned and never affect results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from accordant.dataflow.limits import MEBIBYTE, get_shuffle_partitions

_MAX_OPEN_FILES = 32
_SMALL_TASK_BYTES = 16 * MEBIBYTE
_SMALL_TASKS = 1024

_lock = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def holding(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Override a setting and restore its original value when the last concurrent context using it exits."""
    key = (spark, setting)
    with _lock:
        if not _ref_counts[key]:
            _original_values[key] = spark.conf.get(setting, None)
            spark.conf.set(setting, value)
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                if (original := _original_values.pop(key)) is None:
                    spark.conf.unset(setting)
                else:
                    spark.conf.set(setting, original)


def concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task keep a file open per output partition instead of sorting its rows by partition."""
    return holding(spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Use small shuffle partitions, for aggregations that need far more memory than their input size."""
    initial_partitions = max(_SMALL_TASKS, get_shuffle_partitions(spark))
    with (
        holding(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", _SMALL_TASK_BYTES
        ),
        holding(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            initial_partitions,
        ),
    ):
        yield
