"""Hash-sharded tables that support reading the rows for one key, such as a job ID, without a full scan."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accordant.dataflow.limits import get_shuffle_partitions
from accordant.dataflow.settings import concurrent_writers
from accordant.sources import files
from accordant.sources.sinks import CSV_OPTIONS, strict_json

_SHARD_COLUMN = "shard"
_LAYOUT_FILE = "_shards.json"
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": CSV_OPTIONS,
}
# Use a null sentinel that matches no cell, so quoted empty strings stay distinct from nulls.
_READ_OPTIONS = _WRITE_OPTIONS | {
    "csv": {**CSV_OPTIONS, "nullValue": "\0", "multiLine": True}
}


def write_sharded(
    df: DataFrame, path: str, key: str, file_format: str = "parquet", *sort_cols: Column
) -> DataFrame:
    """Write a new table sharded by the hash of the integer column ``key``, and return the table as written.

    Skewed keys are written by multiple tasks. With ``sort_cols``, each key's rows are sorted across files.
    """
    layout = _layout(df, key, file_format)
    df = strict_json(df) if file_format == "json" else df
    sharded_df = (
        _with_shard_column(df, layout).orderBy(_SHARD_COLUMN, key, *sort_cols)
        if sort_cols
        else _rebalance_by_shard(df, layout)
    )
    return _write_shards(sharded_df, path, layout)


def repartition_by_shard(df: DataFrame, key: str) -> DataFrame:
    """Partition and sort rows as a sharded write would, in preparation for :func:`write_presharded`."""
    return _rebalance_by_shard(df, _layout(df, key)).drop(_SHARD_COLUMN)


def write_presharded(df: DataFrame, path: str, key: str) -> DataFrame:
    """Like :func:`write_sharded` without a shuffle or sort, for rows expanded after :func:`repartition_by_shard`."""
    layout = _layout(df, key)
    with concurrent_writers(df.sparkSession):
        return _write_shards(_with_shard_column(df, layout), path, layout)


def read_by_key(spark: SparkSession, path: str, key_value: int) -> DataFrame:
    """Read the rows for one key, scanning only its shard and skipping schema inference."""
    layout = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    key_filter = (
        F.col(_SHARD_COLUMN) == _compute_shard_id(F.lit(key_value), layout)
    ) & (F.col(layout["key"]) == key_value)
    return _read_shards(spark, path, layout).filter(key_filter).drop(_SHARD_COLUMN)


def _layout(df: DataFrame, key: str, file_format: str = "parquet") -> dict:
    num_shards = get_shuffle_partitions(df.sparkSession)
    return {
        "key": key,
        "format": file_format,
        "shards": num_shards,
        "schema": df.schema.jsonValue(),
    }


def _with_shard_column(df: DataFrame, layout: dict) -> DataFrame:
    return df.withColumn(_SHARD_COLUMN, _compute_shard_id(F.col(layout["key"]), layout))


def _rebalance_by_shard(df: DataFrame, layout: dict) -> DataFrame:
    return (
        _with_shard_column(df, layout)
        .hint("rebalance", _SHARD_COLUMN)
        .sortWithinPartitions(_SHARD_COLUMN, layout["key"])
    )


def _write_shards(sharded_df: DataFrame, path: str, layout: dict) -> DataFrame:
    spark = sharded_df.sparkSession
    file_format = layout["format"]
    sharded_df.write.options(**_WRITE_OPTIONS[file_format]).save(
        path, file_format, partitionBy=_SHARD_COLUMN
    )
    files.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
    return _read_shards(spark, path, layout).drop(_SHARD_COLUMN)


def _compute_shard_id(key: Column, layout: dict) -> Column:
    return F.pmod(F.hash(key.cast("bigint")), F.lit(layout["shards"]))


def _read_shards(spark: SparkSession, path: str, layout: dict) -> DataFrame:
    schema = StructType.fromJson(layout["schema"]).add(_SHARD_COLUMN, "integer")
    return spark.read.options(**_READ_OPTIONS[layout["format"]]).load(
        path, layout["format"], schema
    )
