"""Map tables with arbitrary schemas to a common staging schema, so they all share the same cleaning code.

A staged row has its ``row_id`` and, for each field of ``ROLES``:

* ``<field>_column``: the raw column mapped to the field, or null if the source has none;
* ``<field>_text`` or ``<field>_number``: the raw value, depending on the column's type; both null if it is missing.

``extras`` holds the unmapped values, so rows that differ only in those are not deduplicated. ``has_label`` indicates
whether a header matches the label role, and ``raw_label`` is that column's value even if it is mapped to another field.
Uploads are staged in :mod:`accordant.operators.upload_mapping`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from accordant.dataflow.frames import union_by_name
from accordant.functions.columns import quoted, sql_list, sql_text
from accordant.functions.missing import null_if_missing
from accordant.functions.roles import find_role
from accordant.schema import KEY, ROLES
from accordant.sources.source import Source

# Minimum percentage of distinct values for a numeric column to qualify as the fallback label column.
KEY_LIKE_PERCENT = 80


def map_columns(source: Source, strict: bool = False) -> dict[str, str]:
    """Map each field in the source to its raw column. Scans the data only if no header matches the label role."""
    column_by_field = {
        field: find_role(source.data_columns, field, strict) for field in ROLES
    }
    if column_by_field[KEY] is None:
        column_by_field[KEY] = _find_highest_cardinality_column(source)
    field_by_column = {
        column: field for field, column in column_by_field.items() if column is not None
    }
    return {field: column for column, field in field_by_column.items()}


def stage_sources(sources: Sequence[Source], strict: bool = False) -> DataFrame:
    """Stage and union all sources, with each source's name in ``source`` and its index in ``priority``."""
    return stage_with_layout(sources, strict)[0]


def stage_with_layout(
    sources: Sequence[Source], strict: bool = False
) -> tuple[DataFrame, dict[str, Column]]:
    """Like :func:`stage_sources`, but also return expressions for the columns that can be derived from ``priority``.

    Those columns do not need to be shuffled or materialized.
    """
    mappings = [map_columns(source, strict) for source in sources]
    staged = union_by_name(
        _stage_source(source, index, mappings[index], strict)
        for index, source in enumerate(sources)
    )
    metadata = {
        f"{field}_column": [mapping.get(field) for mapping in mappings]
        for field in ROLES
    }
    metadata["source"] = [source.name for source in sources]
    return staged, {
        name: F.expr(f"get(array({sql_list(values)}), priority)")
        for name, values in metadata.items()
    }


def _stage_source(
    source: Source, priority: int, mapping: Mapping[str, str], strict: bool
) -> DataFrame:
    aliases = {
        column: f"_cell{index}" for index, column in enumerate(source.data_columns)
    }
    numeric_columns = {
        column.name for column in source.data_fields if _is_numeric(column)
    }
    normalized = source.rows.select(
        quoted(source.order_column),
        *source.carried,
        *map(_normalize_raw_column, source.data_fields),
    )

    field_exprs = []
    for field in ROLES:
        column = mapping.get(field)
        is_number = column in numeric_columns and field != KEY
        alias = aliases.get(column, "NULL")
        field_exprs += [
            f"{sql_text(column)} AS {field}_column",
            f"string({'NULL' if is_number else alias}) AS {field}_text",
            f"double({alias if is_number else 'NULL'}) AS {field}_number",
        ]

    label_column = find_role(source.data_columns, KEY, strict)
    extras = [
        f"string({alias})"
        for column, alias in aliases.items()
        if column not in mapping.values()
    ]
    return normalized.toDF("row_id", *source.carried, *aliases.values()).selectExpr(
        f"{sql_text(source.name)} AS source",
        f"{priority} AS priority",
        "bigint(row_id) AS row_id",
        *source.carried,
        *field_exprs,
        f"CAST(array({', '.join(extras)}) AS ARRAY<STRING>) AS extras",
        f"{label_column is not None} AS has_label",
        f"string({aliases.get(label_column, 'NULL')}) AS raw_label",
    )


def _is_numeric(column: StructField) -> bool:
    return isinstance(column.dataType, (NumericType, BooleanType))


def _normalize_raw_column(column: StructField) -> Column:
    """Convert missing values to null and cast booleans to 1 or 0."""
    value = F.expr(quoted(column.name))
    return (
        value.cast("int")
        if isinstance(column.dataType, BooleanType)
        else null_if_missing(value, column.dataType)
    )


def _find_highest_cardinality_column(source: Source) -> str | None:
    columns = source.data_fields
    row_count, *counts = source.rows.agg(
        F.count("*"),
        *[F.count_distinct(_normalize_raw_column(column)) for column in columns],
    ).first()
    cardinalities = {
        column.name: count
        for column, count in zip(columns, counts)
        if not _is_numeric(column) or count * 100 >= row_count * KEY_LIKE_PERCENT
    }
    return max(cardinalities, key=cardinalities.get, default=None)
