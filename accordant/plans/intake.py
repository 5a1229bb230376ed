"""Ingest uploaded files, registering readable ones as sources and recording the rest as rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accordant.dataflow.frames import union_by_name
from accordant.dataflow.storage import checkpoint
from accordant.session import run_concurrently
from accordant.sources.stored_table import StoredTable
from accordant.sources.uploads import ParsedUploads, build_preview, get_unreadable_files

_UPLOAD_COLUMNS = (
    "source_id",
    "owner_id",
    "workspace_id",
    "file_name",
    "created_at",
    "byte_count",
)


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Return registry metadata for every upload, including unreadable ones."""
    files = ParsedUploads(uploads).files().withColumn("preview", build_preview())
    return files.selectExpr(
        *_UPLOAD_COLUMNS, "readable", "row_count", "malformed_rows", "header", "preview"
    )


def summarize_uploads_by_owner(upload_metadata: DataFrame) -> DataFrame:
    """Return accepted and rejected file counts, row and byte totals, and the latest upload time per owner."""
    return upload_metadata.groupBy("owner_id").agg(
        F.expr("count_if(readable) AS accepted_files"),
        F.expr("count_if(NOT readable) AS rejected_files"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(if(readable, malformed_rows, 0)) AS malformed_rows"),
        F.expr("sum(byte_count) AS byte_count"),
        F.expr("max(created_at) AS last_upload_at"),
    )


class SourceRegistry:
    """A registry that records each upload exactly once, in the ``sources`` or ``rejected`` table under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.sources = StoredTable(spark, f"{base_dir}/sources")
        self.rejected = StoredTable(spark, f"{base_dir}/rejected")

    def register(self, uploads: DataFrame) -> None:
        """Register the uploads that are not already in either table."""
        for table in (self.sources, self.rejected):
            if table.exists():
                uploads = uploads.join(
                    table.read().select("source_id"), "source_id", "left_anti"
                )
        self.record(checkpoint(inspect_uploads(uploads)))

    def record(self, upload_metadata: DataFrame, batch: str | None = None) -> None:
        """Append inspected uploads that are known to be new."""
        accepted = (
            upload_metadata.filter("readable")
            .drop("readable")
            .withColumnRenamed("header", "column_names")
        )
        run_concurrently(
            self.spark,
            lambda: self.sources.add(accepted, batch),
            lambda: self.rejected.add(get_unreadable_files(upload_metadata), batch),
        )

    def outcomes(self) -> DataFrame:
        """Return the union of both tables with an ``accepted`` flag."""
        accepted = self.sources.read().selectExpr("*", "true AS accepted")
        return union_by_name(
            [accepted, self.rejected.read().selectExpr("*", "false AS accepted")]
        )
