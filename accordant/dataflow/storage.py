"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from accordant.dataflow.settings import concurrent_writers
from accordant.errors import ConfigError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder within ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ConfigError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="accordant-"))
    return sc.getCheckpointDir()


def new_id() -> str:
    return uuid.uuid4().hex[:12]


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{new_id()}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_table(frame: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    with concurrent_writers(frame.sparkSession) if partitions else nullcontext():
        frame.write.parquet(path, partitionBy=list(partitions))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def spool(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but writes Parquet. Use in loops and for wide rows that benefit from column pruning.

    A checkpoint inherits its plan's size estimate, and joins multiply those estimates. In a loop the estimate soon
    has millions of digits and query planning stalls. A Parquet table's estimate is its actual size.
    """
    return write_table(frame, new_temp_path(frame.sparkSession, "spool"))


def materialize_with_metrics(
    frame: DataFrame,
    *metrics: Column,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and return it with the values of named aggregates observed in the same pass."""
    observation = Observation()
    return store(frame.observe(observation, *metrics)), observation.get


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action so that they do not accumulate across materialized steps."""
    original = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original)
