"""Parse CSV files stored one per row in a ``file_bytes`` column, each with its own dialect and header.

A small file is parsed by the task that scans it, without a shuffle. For a large file, that task only finds the
record boundaries. The records are then repartitioned across all tasks in blocks, and file-level statistics
are aggregated from those blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accordant.dataflow.frames import (
    compute_once,
    repartition_for_explode,
    union_by_name,
)
from accordant.dataflow.joins import skew_aware_join
from accordant.dataflow.limits import RECORDS_PER_BLOCK, MAX_UNSPLIT_UPLOAD_BYTES
from accordant.dataflow.storage import checkpoint, materialize_with_metrics
from accordant.functions import csv_text
from accordant.functions.missing import null_if_marker

# Propagated with each upload's rows, so ownership and priority don't require reading the uploads again.
FILE_COLUMNS = ("source_id", "owner_id", "created_at")

PREVIEW_ROWS = 20


def detect_csv_format(uploads: DataFrame) -> DataFrame:
    """Add each file's ``byte_count``, ``encoding``, ``has_bom`` and ``delimiter``."""
    content = F.col("file_bytes")
    return uploads.withColumns(
        {
            "byte_count": F.expr("bigint(length(file_bytes))"),
            "encoding": csv_text.detect_encoding(content),
            "has_bom": csv_text.has_byte_order_mark(content),
            "delimiter": csv_text.detect_delimiter(content),
        }
    )


class ParsedUploads:
    """Uploads parsed into *blocks* of records. Each block has the upload's columns, with the bytes replaced by:

    * file-level columns: ``header``, ``row_count`` (valid records), ``malformed_rows`` and ``first_rows``;
    * block-level columns: the ``block`` index, ``records`` and ``kept`` (valid records, no wider than the header);
    * offsets: ``records_before`` and ``kept_before``, the total and valid record counts of the preceding blocks.

    A file with an unclosed quote has no header and no records. A file is *readable* if it has a valid record.

    With ``stored``, the bytes are read and parsed in one pass and materialized for reuse. Otherwise only large
    files are materialized, and small files are parsed lazily by each consumer, so they are never written.

    ``cut_blocks`` holds additional files already split into blocks of ``records``. Missing columns are set to null.

    Attributes:
        small_files: the small files, each in a single block.
        large_blocks: the materialized blocks of the remaining files, or ``None`` if there are none.
    """

    def __init__(
        self,
        uploads: DataFrame,
        stored: bool = False,
        cut_blocks: DataFrame | None = None,
    ):
        uploads = uploads.withColumn(
            "is_large",
            F.length("file_bytes") > MAX_UNSPLIT_UPLOAD_BYTES.of(uploads.sparkSession),
        )
        large_count = F.expr("count_if(is_large) AS large")
        if stored:
            parsed_df, metrics = materialize_with_metrics(
                _parse_records(_split_into_blocks(_cut(uploads)), F.col("is_large")),
                large_count,
            )
            small_files_df = parsed_df.filter("NOT is_large")
            raw_blocks_df = parsed_df.filter("is_large")
        else:
            raw_blocks_df, metrics = materialize_with_metrics(
                _split_into_blocks(_cut(uploads.filter("is_large"))), large_count
            )
            small_files_df = _parse_records(
                _cut(uploads.filter("NOT is_large")).withColumn("block", F.lit(0))
            )
        self.small_files = _parse_single_block_files(small_files_df)
        self.large_blocks = None
        if metrics["large"] or cut_blocks is not None:
            blocks_df = _parse_records(
                repartition_for_explode(raw_blocks_df, "source_id", "block")
            )
            self.large_blocks = _parse_multi_block_files(
                blocks_df
                if cut_blocks is None
                else union_by_name([blocks_df, cut_blocks])
            )

    def blocks(self) -> DataFrame:
        return (
            self.small_files
            if self.large_blocks is None
            else self.small_files.unionByName(self.large_blocks)
        )

    def files(self) -> DataFrame:
        """Return one row per upload, with a ``readable`` flag."""
        return (
            self.blocks()
            .filter("block = 0")
            .selectExpr("* EXCEPT (records, kept)", "row_count > 0 AS readable")
        )

    def cells(self) -> DataFrame:
        """Return one row per cell of each readable upload. Absent fields and missing-value markers become null."""
        return cells(self.blocks())

    def ragged_records(self) -> DataFrame:
        """Return records of readable files with more (``dropped``) or fewer (``padded``) fields than the header."""
        records_df = self.blocks().selectExpr(
            "source_id",
            "records_before",
            "array_size(header) AS header_fields",
            "posexplode(if(row_count > 0, records, NULL)) AS (position, cells)",
        )
        return records_df.filter("array_size(cells) != header_fields").selectExpr(
            "source_id",
            "records_before + position + 1 AS record_number",
            "header_fields",
            "array_size(cells) AS record_fields",
            "if(array_size(cells) > header_fields, 'dropped', 'padded') AS outcome",
            "cells",
        )


def explode_valid_records(blocks_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per valid record, with a zero-based ``row_index``, its ``fields`` and the block's ``columns``."""
    records_df = blocks_df.selectExpr(
        *columns, "kept_before", "posexplode(kept) AS (position, fields)"
    )
    return records_df.selectExpr(
        "* EXCEPT (kept_before, position)", "kept_before + position AS row_index"
    )


def cells(blocks_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per valid record and header column, with the block's ``columns``."""
    cells_df = explode_valid_records(
        blocks_df, "source_id", "header", *columns
    ).selectExpr(
        "* EXCEPT (header)", "posexplode(header) AS (column_index, column_name)"
    )
    return cells_df.withColumn(
        "cell", cell_at(F.col("fields"), F.col("column_index"))
    ).drop("fields")


def cell_at(fields: Column, index: Column) -> Column:
    """Return the field at ``index``, or null if it is out of range or a missing-value marker."""
    return null_if_marker(F.get(fields, index))


def build_preview() -> Column:
    """Return a file's first rows padded to the header width, with missing values as empty strings."""
    return F.transform(
        "first_rows",
        lambda fields: F.transform(
            "header", lambda _, index: F.coalesce(cell_at(fields, index), F.lit(""))
        ),
    )


def get_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the uploads with no valid records, each with an error code and reason."""
    return files_df.filter("NOT readable").selectExpr(
        "source_id",
        "owner_id",
        "file_name",
        "'INVALID_CSV' AS error_code",
        "if(header IS NULL, 'The file is empty or ends inside a quote', 'The file has no usable record') AS reason",
    )


def _cut(uploads: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the parsed ``header`` and the unparsed data records in ``lines``."""
    delimiter = F.col("delimiter")
    lines = csv_text.split_records(csv_text.decode_text(F.col("file_bytes")), delimiter)
    quotes_closed = ~csv_text.ends_inside_quote(
        F.expr("try_element_at(lines, -1)"), delimiter
    )
    header = F.when(
        quotes_closed, csv_text.split_fields(F.expr("get(lines, 0)"), delimiter)
    )
    return compute_once(
        detect_csv_format(uploads).withColumn("lines", lines), header=header
    ).selectExpr(
        "* EXCEPT (file_bytes, lines)",
        "if(header IS NULL, array(), slice(lines, 2, array_size(lines))) AS lines",
    )


def _split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split each file's ``lines`` into numbered blocks. A small file is a single block."""
    size = RECORDS_PER_BLOCK.of(files_df.sparkSession)
    slices_sql = f"transform(sequence(1, greatest(array_size(lines), 1), {size}), start -> slice(lines, start, {size}))"
    return files_df.selectExpr(
        "* EXCEPT (lines)",
        f"posexplode(if(is_large, {slices_sql}, array(lines))) AS (block, lines)",
    )


def _parse_records(blocks_df: DataFrame, defer: Column | bool = False) -> DataFrame:
    """Parse ``lines`` into ``records``. Blocks matching ``defer`` are left to be parsed after repartitioning."""
    records = F.transform(
        "lines", lambda line: csv_text.split_fields(line, F.col("delimiter"))
    )
    defer = F.lit(defer)
    return blocks_df.withColumns(
        {"records": F.when(~defer, records), "lines": F.when(defer, F.col("lines"))}
    )


def _with_valid_records(blocks_df: DataFrame) -> DataFrame:
    valid_records = F.expr(
        "filter(records, record -> array_size(record) <= array_size(header))"
    )
    return compute_once(blocks_df.drop("lines", "is_large"), kept=valid_records)


def _parse_single_block_files(files_df: DataFrame) -> DataFrame:
    return _with_valid_records(files_df).selectExpr(
        "*",
        "0L AS records_before",
        "0L AS kept_before",
        "bigint(array_size(kept)) AS row_count",
        "bigint(array_size(records) - array_size(kept)) AS malformed_rows",
        f"slice(kept, 1, {PREVIEW_ROWS}) AS first_rows",
    )


def _parse_multi_block_files(blocks_df: DataFrame) -> DataFrame:
    blocks_df = checkpoint(_with_valid_records(blocks_df))

    # These windows only process one narrow row per block.
    running_window = Window.partitionBy("source_id").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_count = F.col("records")
    valid_count = F.col("kept")
    counts_df = blocks_df.selectExpr(
        "source_id",
        "block",
        "array_size(records) AS records",
        "array_size(kept) AS kept",
        f"slice(kept, 1, {PREVIEW_ROWS}) AS head",
    ).withColumn("kept_before", F.sum(valid_count).over(running_window) - valid_count)
    preview = F.expr(
        f"if(kept_before < {PREVIEW_ROWS}, slice(head, 1, int({PREVIEW_ROWS} - kept_before)), NULL)"
    )
    totals_df = counts_df.select(
        "source_id",
        "block",
        "kept_before",
        (F.sum(record_count).over(running_window) - record_count).alias(
            "records_before"
        ),
        F.sum(valid_count).over(file_window).alias("row_count"),
        F.sum(record_count - valid_count).over(file_window).alias("malformed_rows"),
        F.flatten(F.collect_list(preview).over(file_window)).alias("first_rows"),
    )
    return skew_aware_join(blocks_df, totals_df, ["source_id", "block"])
