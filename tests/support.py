"""Test helpers for comparing results, ignoring row order and floating-point rounding error."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accordant.queries import sql


def comparable(value):
    if isinstance(value, float):
        return "nan" if value != value else float(f"{round(value, 9):.10g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_counts, expected_counts = (
        Counter(
            map(comparable, collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``. Uses Arrow to avoid starting Python workers on every action."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(
        spark, f"place int, value {data_type}", enumerate(values)
    ).repartition(1)
    return [
        result
        for _, result in sorted(df.select("place", function(F.col("value"))).collect())
    ]


@cache
def stated_result(name: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run the named SQL statement in DuckDB on the tables in ``folder`` and return its columns and rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table_path in Path(folder).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = conn.sql(sql.build_statement(name))
        return list(result.columns), result.fetchall()
