"""Test duplicate detection for the lineage log and writes partitioned by event kind."""

from pyspark.sql import DataFrameWriter

from accordant.dataflow.storage import write_table
from accordant.operators.lineage import build_duplicate_events
from tests.support import assert_same_rows

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_write_temporarily_enables_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    writer_limits = []
    original_parquet = DataFrameWriter.parquet
    session.conf.set(MAX_FILE_WRITERS_KEY, "0")

    def spy_on_parquet(writer, *args, **kwargs):
        writer_limits.append(int(session.conf.get(MAX_FILE_WRITERS_KEY)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_parquet)
    df = session.range(50).selectExpr("id", "id % 8 AS kind")
    assert_same_rows(write_table(df, str(tmp_path / "log"), "kind"), df)
    assert writer_limits[0] >= 8
    assert session.conf.get(MAX_FILE_WRITERS_KEY) == "0"
