"""Map uploads to the staging schema of :mod:`accordant.operators.mapping`.

Each upload has its own header and column types. These are stored as row values rather than in the DataFrame
schema, so one query plan can map any number of files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import compute_once
from accordant.dataflow.joins import skew_aware_join
from accordant.functions.columns import sql_list
from accordant.functions.missing import is_missing_marker
from accordant.functions.numbers import is_plain_number, normalize_number, plain_number
from accordant.functions.roles import match_roles
from accordant.operators.mapping import KEY_LIKE_PERCENT
from accordant.schema import KEY, ROLES
from accordant.sources.uploads import (
    FILE_COLUMNS,
    ParsedUploads,
    cell_at,
    cells,
    explode_valid_records,
)

_FIELDS_SQL = f"array({sql_list(ROLES)})"
_IS_UNLABELLED_SQL = "roles[0] IS NULL"

# Select the candidate key column with the highest cardinality; ties go to the leftmost.
_FALLBACK_LABEL_SQL = f"""
    array_min(transform(distinct_values, (count, index) ->
        if(NOT numeric[index] OR count * 100 >= row_count * {KEY_LIKE_PERCENT}, struct(-count, index), NULL))).index"""
# When several fields match the same column, only the last field is mapped to it.
_UNCONTESTED_MAPPINGS_SQL = f"""
    transform(claims, (claim, n) -> if(array_position(slice(claims, n + 2, {len(ROLES)}), claim) = 0, claim, NULL))"""


def detect_upload_roles(uploads: ParsedUploads) -> DataFrame:
    """Find the column whose header best matches each field, for every readable upload."""
    files = _with_roles(uploads.files().filter("readable"))
    return files.selectExpr(
        "source_id", "header", "posexplode(roles) AS (place, role)"
    ).selectExpr(
        "source_id",
        f"{_FIELDS_SQL}[place] AS field",
        "coalesce(role.match_kind, 'none') AS match_kind",
        "role.column_index",
        "get(header, role.column_index) AS column_name",
    )


def upload_schemas(uploads: ParsedUploads) -> DataFrame:
    """Return each readable upload's column-to-field mapping, flagging any column chosen as the fallback label."""
    files = _with_column_mapping(uploads).filter("block = 0 AND row_count > 0")
    return files.selectExpr(
        "*", "posexplode(header) AS (column_index, column_name)"
    ).selectExpr(
        "source_id",
        "column_index",
        "column_name",
        f"get({_FIELDS_SQL}, int(array_position(mapped, column_index)) - 1) AS field",
        f"{_IS_UNLABELLED_SQL} AND mapped[0] <=> column_index AS by_fallback",
    )


def stage_uploads(uploads: ParsedUploads) -> DataFrame:
    """Stage the rows of all readable uploads with their ``FILE_COLUMNS``. ``row_id`` is the index within a file.

    ``numerals`` holds the original text of the cells in numeric columns, in ``ROLES`` order.
    """
    layout_columns = (
        "header",
        "numeric",
        "mapped",
        "unmapped",
        "roles[0].column_index AS label",
    )
    records = explode_valid_records(
        _with_column_mapping(uploads), *FILE_COLUMNS, *layout_columns
    )
    fields = F.col("fields")

    def parse_cell(column_index: Column, role_index: Column) -> Column:
        cell = cell_at(fields, column_index)
        is_number = F.get("numeric", column_index) & (role_index != ROLES.index(KEY))
        text = F.when(~is_number, cell)
        number = F.when(is_number, cell.try_cast("double"))
        return F.struct(
            text.alias("text"),
            number.alias("number"),
            F.when(is_number, cell).alias("numeral"),
        )

    extracted_columns = {
        "cells": F.transform("mapped", parse_cell),
        "extras": F.transform(
            "unmapped",
            lambda index: _comparison_key(
                cell_at(fields, index), F.get("numeric", index)
            ),
        ),
        "raw_label": cell_at(fields, F.col("label")),
    }
    staging_exprs = ["cells.numeral AS numerals"]
    for role_index, field in enumerate(ROLES):
        staging_exprs += [
            f"get(header, mapped[{role_index}]) AS {field}_column",
            f"get(cells, {role_index}).text AS {field}_text",
            f"get(cells, {role_index}).number AS {field}_number",
        ]
    return records.withColumns(extracted_columns).selectExpr(
        *FILE_COLUMNS,
        "row_index AS row_id",
        *staging_exprs,
        "extras",
        "label IS NOT NULL AS has_label",
        "raw_label",
    )


def _with_roles(blocks: DataFrame) -> DataFrame:
    return compute_once(blocks, roles=match_roles(F.col("header")))


def _comparison_key(cell: Column, is_numeric: Column) -> Column:
    """Normalize a cell for equality comparison, so that ``5`` and ``5.0`` match in a numeric column."""
    return F.when(is_numeric, normalize_number(cell)).otherwise(cell)


def _with_column_mapping(uploads: ParsedUploads) -> DataFrame:
    """Add ``mapped``, the column index of each field in ``ROLES``, and the ``unmapped`` indexes."""
    blocks = _with_single_block_column_stats(_with_roles(uploads.small_files))
    if uploads.large_blocks is not None:
        blocks = blocks.unionByName(
            _with_multi_block_column_stats(_with_roles(uploads.large_blocks))
        )
    candidates_sql = f"transform(roles, (role, n) -> if(n = 0 AND role IS NULL, {_FALLBACK_LABEL_SQL}, role.column_index))"
    mapped = compute_once(
        blocks.selectExpr("*", f"{candidates_sql} AS claims"),
        mapped=F.expr(_UNCONTESTED_MAPPINGS_SQL),
    )
    return mapped.selectExpr(
        "*", "array_except(sequence(0, array_size(header) - 1), mapped) AS unmapped"
    )


def _with_single_block_column_stats(files: DataFrame) -> DataFrame:
    """Add per-column ``numeric`` flags and, if no header matches the label field, ``distinct_values`` counts."""

    def is_numeric(_: Column, index: Column) -> Column:
        def is_number_or_missing(fields: Column) -> Column:
            cell = F.get(fields, index)
            return F.isnull(cell) | is_plain_number(cell) | is_missing_marker(cell)

        return F.forall("kept", is_number_or_missing)

    def count_distinct_values(numeric: Column, index: Column) -> Column:
        values = F.transform(
            "kept", lambda fields: _comparison_key(cell_at(fields, index), numeric)
        )
        return F.array_size(F.array_compact(F.array_distinct(values))).cast("bigint")

    typed_files = compute_once(files, numeric=F.transform("header", is_numeric))
    return typed_files.withColumn(
        "distinct_values",
        F.when(
            F.expr(_IS_UNLABELLED_SQL), F.transform("numeric", count_distinct_values)
        ),
    )


def _with_multi_block_column_stats(blocks: DataFrame) -> DataFrame:
    """Add the same statistics as :func:`_with_single_block_column_stats` for files that span multiple blocks."""
    cell = F.col("cell")
    is_unlabelled = F.col("unlabelled")
    column_stats = cells(blocks, f"{_IS_UNLABELLED_SQL} AS unlabelled").groupBy(
        "source_id", "column_index"
    )
    column_stats = column_stats.agg(
        F.bool_and(cell.isNull() | is_plain_number(cell)).alias("numeric"),
        F.count_distinct(F.when(is_unlabelled, cell)).alias("texts"),
        F.count_distinct(F.when(is_unlabelled, plain_number(cell))).alias("numbers"),
    )
    # The collected list is bounded: one entry per header column.
    stats_sql = "sort_array(collect_list(struct(column_index, numeric, if(numeric, numbers, texts) AS distinct_values)))"
    file_stats = column_stats.groupBy("source_id").agg(F.expr(f"{stats_sql} AS facts"))
    return skew_aware_join(
        blocks,
        file_stats.select("source_id", "facts.numeric", "facts.distinct_values"),
        ["source_id"],
    )
