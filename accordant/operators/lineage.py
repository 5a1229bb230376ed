"""Cell-level lineage: one event for everything that cleaning renamed, changed, rejected, filled or dropped.

Events are read off the cleaned rows, which still hold their raw cells. A job that wants no lineage pays
nothing for it, and scores use counters instead of this log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.config import Config
from accordant.dataflow.frames import union_by_name
from accordant.dataflow.storage import checkpoint, spool
from accordant.functions.columns import sql_list
from accordant.functions.numbers import is_tidy_number
from accordant.operators.cleaning import CONVERSION_ERROR, OK, RANGE_VIOLATION
from accordant.operators.duplicates import (
    find_dropped_duplicates,
    group_exact_duplicates,
)
from accordant.schema import CANONICAL_COLUMNS, NUMERIC_FIELDS, KEY, YEAR

SCHEMA_MAPPING = "SCHEMA_MAPPING"
COUNTRY_NORMALIZATION = "COUNTRY_NORMALIZATION"
NUMERIC_CLEANING = "NUMERIC_CLEANING"
DATE_NORMALIZATION = "DATE_NORMALIZATION"
MISSING_VALUE = "MISSING_VALUE"
DUPLICATE_RESOLUTION = "DUPLICATE_RESOLUTION"

EVENT_REASONS = {
    SCHEMA_MAPPING: "The column was given its canonical name",
    COUNTRY_NORMALIZATION: "The label is a spelling of a known entity",
    CONVERSION_ERROR: "The cell holds no usable number",
    RANGE_VIOLATION: "The number lies outside the allowed range",
    NUMERIC_CLEANING: "The number was taken out of its text",
    DATE_NORMALIZATION: "The year was taken out of its text",
    MISSING_VALUE: "The gap was filled by imputation",
    DUPLICATE_RESOLUTION: "The row repeats an earlier row of its source",
}

WHOLE_ROW = "*"

_TRACKED_FIELDS = (KEY, *NUMERIC_FIELDS)
# Until an event is written out, its kind is a number, which keeps the generated code short.
_EVENT_CODES = {kind: code for code, kind in enumerate(EVENT_REASONS)}
_KIND_SQL = f"get(array({sql_list(EVENT_REASONS)}), code) AS kind"
_REASON_SQL = f"get(array({sql_list(EVENT_REASONS.values())}), code) AS reason"


def _cell_sql(field: str) -> str:
    """SQL for what a row knows of one field's cell."""
    name, number, outcome = (
        (KEY, "NULL", "NULL") if field == KEY else ("NULL", field, f"{field}_outcome")
    )
    return (
        f"struct('{field}' AS field, {field}_column AS source_column, "
        f"{field}_text AS original_text, {field}_number AS original_number, "
        f"string({name}) AS name, double({number}) AS number, string({outcome}) AS outcome, "
        f"{'resolved' if field == KEY else 'false'} AS resolved)"
    )


def _event_codes(cell: Column) -> list[Column]:
    """A cell's events of renaming, of reading and of filling it, each null if there was none."""
    text = cell["original_text"]
    outcome = cell["outcome"]
    is_read_text = (outcome == OK) & text.isNotNull()
    is_year = cell["field"] == YEAR
    # Text without a year is left for the quarantine to report; only a fractional year is an error.
    is_unusable = (outcome == CONVERSION_ERROR) & (~is_year | text.isNull())
    reading = (
        F.when(
            cell["resolved"] & (text != cell["name"]),
            _EVENT_CODES[COUNTRY_NORMALIZATION],
        )
        .when(is_read_text & is_year, _EVENT_CODES[DATE_NORMALIZATION])
        .when(is_read_text & ~is_tidy_number(text), _EVENT_CODES[NUMERIC_CLEANING])
        .when(is_unusable, _EVENT_CODES[CONVERSION_ERROR])
        .when(outcome == RANGE_VIOLATION, _EVENT_CODES[RANGE_VIOLATION])
    )
    renaming = F.when(
        cell["source_column"] != cell["field"], _EVENT_CODES[SCHEMA_MAPPING]
    )
    filling = F.when(
        cell["number"].isNotNull() & (outcome != OK), _EVENT_CODES[MISSING_VALUE]
    )
    return [renaming, reading, filling]


def build_cell_events(
    rows: DataFrame, origin: Sequence[str], fields: Sequence[str] = _TRACKED_FIELDS
) -> DataFrame:
    """The events of the given fields' cells. ``origin`` are the columns of a row that each of its events gets.

    An event has ``row_id``, ``field``, ``kind``, the raw ``source_column``, its cell in ``original_text`` or
    ``original_number``, the result in ``new_name`` or ``new_number``, and a ``reason``.
    """
    cells = rows.selectExpr(
        *origin,
        "row_id",
        f"explode(array({', '.join(map(_cell_sql, fields))})) AS cell",
    )
    events = cells.withColumn(
        "code", F.explode(F.array(_event_codes(F.col("cell"))))
    ).filter("code IS NOT NULL")
    gives_number = tuple(
        _EVENT_CODES[kind]
        for kind in (NUMERIC_CLEANING, DATE_NORMALIZATION, MISSING_VALUE)
    )
    return events.selectExpr(
        *origin,
        "row_id",
        "cell.field",
        _KIND_SQL,
        "cell.source_column",
        "cell.original_text",
        "cell.original_number",
        f"if(code = {_EVENT_CODES[COUNTRY_NORMALIZATION]}, cell.name, NULL) AS new_name",
        f"if(code IN {gives_number}, cell.number, NULL) AS new_number",
        _REASON_SQL,
    )


def build_imputation_events(
    rows: DataFrame, origin: Sequence[str], config: Config
) -> DataFrame:
    """Only the events of imputed cells. Fields that the config never fills are not even read."""
    return build_cell_events(
        rows, origin, config.imputed_fields or NUMERIC_FIELDS
    ).filter(f"kind = '{MISSING_VALUE}'")


def build_cleaning_events(
    rows: DataFrame, origin: Sequence[str], sets: DataFrame | None = None
) -> DataFrame:
    """The events of all cells and of all exact duplicates, each with its row's name.

    ``rows`` are read several times, so they should be stored. Pass their :func:`equal_sets` if those are at hand.
    """
    return union_by_name(
        [
            build_cell_events(rows, [*origin, KEY]),
            build_duplicate_events(rows, origin, sets),
        ]
    )


def build_duplicate_events(
    rows: DataFrame, origin: Sequence[str], sets: DataFrame | None = None
) -> DataFrame:
    """One event for each row that repeats an earlier row of the same origin."""
    dropped = find_dropped_duplicates(
        rows, group_exact_duplicates(rows, origin) if sets is None else sets, origin
    )
    described = {
        "field": WHOLE_ROW,
        "kind": DUPLICATE_RESOLUTION,
        "reason": EVENT_REASONS[DUPLICATE_RESOLUTION],
    }
    return dropped.withColumns({name: F.lit(text) for name, text in described.items()})


def build_conflict_events(settled: DataFrame, origin: Sequence[str]) -> DataFrame:
    """One event per settled conflict, from its ``country_name``, ``field``, ``selected_value`` and ``policy``."""
    return settled.filter("selected_value IS NOT NULL").selectExpr(
        *origin,
        KEY,
        "field",
        f"'{DUPLICATE_RESOLUTION}' AS kind",
        "selected_value AS new_number",
        "concat('The rows of the country disagree; settled by ', policy) AS reason",
    )


def count_events(rows: DataFrame, origin: Sequence[str]) -> DataFrame:
    """The log in brief, without listing its events: ``event_count`` and ``first_row_id`` per origin, field and kind.

    Each count also has the ``row_count`` of its origin. The rows are cleaned once, and are counted by the pattern of
    their events, of which there are few.
    """
    # A pattern has one bit for each field and kind.
    bits = [
        F.coalesce(
            F.call_function(
                "shiftleft", F.lit(1 << place * len(_EVENT_CODES)).cast("bigint"), code
            ),
            F.lit(0),
        )
        for place, field in enumerate(_TRACKED_FIELDS)
        for code in _event_codes(F.expr(_cell_sql(field)))
    ]
    pattern = sum(bits).alias("pattern")
    rows = spool(rows.select(*origin, "row_id", *CANONICAL_COLUMNS, "extras", pattern))
    counts = [F.expr("count(*) AS event_count"), F.expr("min(row_id) AS first_row_id")]
    patterns = checkpoint(rows.groupBy(*origin, "pattern").agg(*counts))
    events = patterns.selectExpr(
        "*",
        f"explode(sequence(0, {len(_TRACKED_FIELDS) * len(_EVENT_CODES) - 1})) AS bit",
    )
    events = events.filter("getbit(pattern, bit) = 1").selectExpr(
        "*", f"bit % {len(_EVENT_CODES)} AS code"
    )
    field = f"get(array({sql_list(_TRACKED_FIELDS)}), int(bit DIV {len(_EVENT_CODES)})) AS field"
    kinds = events.selectExpr("*", field, _KIND_SQL).groupBy(*origin, "field", "kind")
    cells = kinds.agg(
        F.expr("sum(event_count) AS event_count"),
        F.expr("min(first_row_id) AS first_row_id"),
    )
    duplicates = (
        build_duplicate_events(rows, origin)
        .groupBy(*origin, "field", "kind")
        .agg(*counts)
    )
    sizes = patterns.groupBy(*origin).agg(F.expr("sum(event_count) AS row_count"))
    return union_by_name([cells, duplicates]).join(sizes, list(origin))
