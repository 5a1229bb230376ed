"""Read a folder of heterogeneous CSV files as an uploads table, and export uploads back to files."""

import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import PurePosixPath
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accordant.dataflow.frames import repartition_for_explode, union_by_name
from accordant.dataflow.joins import Dimension, skew_aware_join
from accordant.dataflow.limits import RECORDS_PER_BLOCK, MAX_UNSPLIT_UPLOAD_BYTES
from accordant.dataflow.settings import holding
from accordant.dataflow.storage import spool
from accordant.functions import csv_text
from accordant.sources import files
from accordant.sources.csv_records import SPLIT, read_records
from accordant.sources.uploads import ParsedUploads

_FILE_NAME_SQL = "substring_index(path, '/', -1) AS file_name"
_UPLOAD_EXPRS = (
    "source_id",
    "bigint(NULL) AS owner_id",
    "file_name",
    "timestamp(NULL) AS created_at",
)
# Spark's default open cost is 4 MB per file, which creates a task for every 32 files no matter how small they are.
_OPEN_COST_BYTES = 64 * 1024


def read_folder(spark: SparkSession, folder: str) -> ParsedUploads:
    """Parse and materialize the files in a folder. Large files are read in splits, so there is no size limit.

    ``source_id`` is assigned in file name order. Files with numeric names come first, sorted numerically.
    """
    names = sorted(
        (PurePosixPath(path).name for path in files.list_data_files(spark, folder)),
        key=_numeric_first_sort_key,
    )
    file_ids = pa.table(
        {
            "file_name": pa.array(names, pa.string()),
            "source_id": pa.array(range(len(names)), pa.int64()),
        }
    )
    lookup = Dimension(spark.createDataFrame(file_ids), ["file_name"])
    binary_df = spark.read.format("binaryFile").load(folder)
    is_large = F.col("length") > MAX_UNSPLIT_UPLOAD_BYTES.of(spark)
    small_df = binary_df.filter(~is_large).selectExpr(_FILE_NAME_SQL, "content")
    large_df = binary_df.filter(is_large).selectExpr(
        _FILE_NAME_SQL, "path AS location", "_metadata.file_path AS path"
    )
    with holding(spark, "spark.sql.files.openCostInBytes", _OPEN_COST_BYTES):
        small_df, large_df = spool(lookup.join_wide(small_df)), spool(
            lookup.join_wide(large_df)
        )
    # Spark skips empty files, so add them back from the listing.
    empty_df = lookup.rows.join(
        union_by_name([small_df, large_df]), "file_name", "left_anti"
    ).withColumn("content", F.lit(b""))
    uploads_df = union_by_name([small_df, empty_df]).selectExpr(
        *_UPLOAD_EXPRS, "content AS file_bytes"
    )
    return ParsedUploads(uploads_df, stored=True, cut_blocks=_read_in_blocks(large_df))


def export_uploads(uploads_df: DataFrame, folder: str) -> None:
    """Write each upload, byte for byte, as ``<source_id>.csv`` in a new folder on shared storage.

    Tasks write through PyArrow because Spark's writers append line terminators. Each file is written atomically.
    """
    if files.exists(uploads_df.sparkSession, folder):
        raise FileExistsError(folder)
    files.make_folder(uploads_df.sparkSession, folder)
    folder_uri = files.qualify_path(uploads_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_local = folder_uri.startswith("file:")
        filesystem, path = (
            (fs.LocalFileSystem(), folder_uri[5:])
            if is_local
            else fs.FileSystem.from_uri(folder_uri)
        )
        for batch in batches:
            for source_id, content in zip(*batch.columns):
                temp_path = f"{path}/.{uuid4()}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py())
                filesystem.move(temp_path, f"{path}/{source_id}.csv")
            yield batch.select(["source_id"])

    uploads_df.select("source_id", "file_bytes").mapInArrow(
        write_partition, "source_id bigint"
    ).count()


def _read_in_blocks(large_files_df: DataFrame) -> DataFrame | None:
    """Read the files into numbered blocks of ``records`` with their ``header``, or return ``None`` if there are none."""
    spark = large_files_df.sparkSession
    paths_by_dialect = defaultdict(list)
    for (location,) in large_files_df.select("location").collect():
        # Escape special characters because Spark treats paths as glob patterns.
        paths_by_dialect[_detect_csv_dialect(spark, location)].append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)
        )
    if not paths_by_dialect:
        return None
    records_df = union_by_name(
        read_records(spark, paths, *dialect, in_order=False, skip_unclosed=True)[0]
        for dialect, paths in paths_by_dialect.items()
    )
    part_keys = [*SPLIT, "part"]
    parts_df = records_df.withColumn(
        "part", F.expr(f"line DIV {RECORDS_PER_BLOCK.of(spark)}")
    ).groupBy(*part_keys)
    parts_df = parts_df.agg(
        F.expr(
            "sort_array(collect_list(struct(line, place, fields))).fields AS records"
        )
    )
    parts_df = spool(parts_df.selectExpr("*", "records[0] AS opening"))

    # The window only processes one narrow row per block. A file with no records gets one empty block.
    file_window = Window.partitionBy("path").orderBy("start", "part")
    metadata_df = large_files_df.join(
        parts_df.drop("records"), "path", "left"
    ).withColumns(
        {
            "block": F.row_number().over(file_window) - 1,
            "header": F.first("opening").over(file_window),
        }
    )
    blocks_df = union_by_name(
        [
            skew_aware_join(parts_df, metadata_df.drop("opening"), part_keys),
            metadata_df.filter("part IS NULL"),
        ]
    )
    skip_header_sql = "coalesce(filter(records, (record, n) -> block > 0 OR n > 0), array()) AS records"
    return repartition_for_explode(
        blocks_df.selectExpr(*_UPLOAD_EXPRS, "header", "block", skip_header_sql),
        "source_id",
        "block",
    )


def _detect_csv_dialect(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return a file's delimiter and line separator. The delimiter is detected by the same rule as for uploads."""
    sample = files.read_bytes(spark, path, csv_text.SNIFF_BYTES).decode(
        csv_text.LATIN_1
    )
    return max(csv_text.DELIMITERS, key=sample.count), (
        "\r" if sample.count("\r") > 2 * sample.count("\n") else "\n"
    )


def _numeric_first_sort_key(name: str) -> tuple:
    stem = PurePosixPath(name).stem
    return (0, int(stem), name) if stem.removeprefix("-").isdecimal() else (1, 0, name)
