"""Dataset validation: 19 data quality checks that must all pass.

Each dataset is aggregated to one row of *statistics* and the checks are evaluated on that row, so any number of
datasets can be validated in one pass. The statistics are ``row_count``, ``distinct_names``, ``<column>_nulls``
and, per numeric field, ``<field>_outside`` and ``<field>_numeric``. An absent column has a null ``<column>_nulls``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from accordant.config import DEFAULTS, Config
from accordant.functions.columns import sql_list, sql_text
from accordant.functions.missing import null_if_nan
from accordant.functions.numbers import plain_number, is_within_bounds
from accordant.functions.ratios import percentage
from accordant.schema import ATTRIBUTES, CANONICAL_COLUMNS, NUMERIC_FIELDS, KEY
from accordant.sources.uploads import ParsedUploads, cell_at, explode_valid_records

PASS = "PASS"
FAIL = "FAIL"

# SQL over the validation statistics: total null count across the non-key columns.
MISSING_ATTRIBUTE_COUNT_SQL = " + ".join(f"{column}_nulls" for column in ATTRIBUTES)
# SQL over a validation result: its checks, each with a message describing the outcome.
CHECKS_WITH_MESSAGES_SQL = """
    transform(checks, check -> struct(check.check_code, check.rule, check.limit, check.passed, check.actual, CASE
        WHEN check.actual IS NULL THEN concat(check.rule, ': ', if(check.passed, 'yes', 'no'))
        WHEN check.check_code = 'NON_EMPTY' THEN concat('Rows in the dataset: ', bigint(check.actual))
        WHEN check.check_code = 'NO_DUPLICATES'
            THEN concat('Rows that repeat a country: ', bigint(check.actual), '; the limit is ', check.limit)
        WHEN startswith(check.check_code, 'RANGE_')
            THEN concat('Values of ', lower(substr(check.check_code, 7)), ' outside ', check.limit, ': ',
                bigint(check.actual))
        ELSE concat('Rows without ', if(check.check_code = 'COUNTRY_KEY', 'a country',
            lower(substr(check.check_code, 9))), ': ', check.actual, '%; the limit is ', check.limit)
    END AS message))"""


def _aggregate_validation_counts(
    df: DataFrame,
    group_keys: Sequence[str],
    config: Config,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate validation counts from the canonical columns and each numeric field's parsed ``_value`` column."""
    out_of_range_aggs = [
        F.count_if(
            ~is_within_bounds(F.col(f"{field}_value"), config.ranges.of(field))
        ).alias(f"{field}_outside")
        for field in NUMERIC_FIELDS
    ]
    return df.groupBy(*group_keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr(
            f"count(DISTINCT {KEY}) + CAST(count_if({KEY} IS NULL) > 0 AS INT) AS distinct_names"
        ),
        *[
            F.expr(f"count_if({column} IS NULL) AS {column}_nulls")
            for column in CANONICAL_COLUMNS
        ],
        *out_of_range_aggs,
        *also,
    )


def compute_validation_stats(
    dataset: DataFrame,
    group_keys: Sequence[str] = (),
    config: Config = DEFAULTS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute validation statistics for a table, optionally per group. Columns may be absent or of the wrong type."""
    column_types = {column.name: column.dataType for column in dataset.schema}
    missing_columns = [
        column for column in CANONICAL_COLUMNS if column not in column_types
    ]
    numeric_columns = [
        field
        for field in NUMERIC_FIELDS
        if isinstance(column_types.get(field), NumericType)
    ]

    column_exprs = {
        column: F.expr("CAST(NULL AS STRING)") for column in missing_columns
    }
    column_exprs |= {
        field: null_if_nan(F.expr(f"CAST({field} AS DOUBLE)"))
        for field in numeric_columns
    }
    value_exprs = {
        f"{field}_value": (
            F.col(field)
            if field in numeric_columns
            else plain_number(F.col(field).cast("string"))
        )
        for field in NUMERIC_FIELDS
    }
    stats = _aggregate_validation_counts(
        dataset.withColumns(column_exprs).withColumns(value_exprs),
        group_keys,
        config,
        also,
    )
    return stats.withColumns(
        {
            f"{field}_numeric": F.lit(field in numeric_columns)
            for field in NUMERIC_FIELDS
        }
        | {
            f"{column}_nulls": F.expr("CAST(NULL AS BIGINT)")
            for column in missing_columns
        }
    )


def compute_upload_validation_stats(
    uploads: ParsedUploads, config: Config = DEFAULTS
) -> DataFrame:
    """Compute validation statistics for each readable raw upload, using the leftmost column per canonical name."""
    column_indexes_sql = f"transform(array({sql_list(CANONICAL_COLUMNS)}), name -> int(array_position(header, name)) - 1)"
    records = explode_valid_records(
        uploads.blocks().selectExpr("*", f"{column_indexes_sql} AS places"),
        "source_id",
        "places",
    )
    fields = F.col("fields")
    column_exprs = {
        column: cell_at(fields, F.expr(f"places[{index}]"))
        for index, column in enumerate(CANONICAL_COLUMNS)
    }
    value_exprs = {
        f"{field}_value": plain_number(F.col(field)) for field in NUMERIC_FIELDS
    }
    parsed_records = records.withColumns(column_exprs).withColumns(value_exprs)
    is_numeric_aggs = [
        F.expr(f"count({field}) = count({field}_value) AS {field}_numeric")
        for field in NUMERIC_FIELDS
    ]
    return _aggregate_validation_counts(
        parsed_records, ["source_id", "places"], config, is_numeric_aggs
    ).withColumns(
        {
            f"{column}_nulls": F.expr(f"if(places[{index}] >= 0, {column}_nulls, NULL)")
            for index, column in enumerate(CANONICAL_COLUMNS)
        }
    )


def _build_check_sql(
    code: str,
    rule: str,
    limit: str,
    passed_sql: str,
    actual_sql: str = "NULL",
    needs: str | None = None,
) -> str:
    """Build the SQL for one check. The check is skipped if the column named by ``needs`` is absent."""
    check_sql = (
        f"struct('{code}' AS check_code, {sql_text(rule)} AS rule, {sql_text(limit)} AS `limit`, "
        f"{passed_sql} AS passed, CAST({actual_sql} AS DOUBLE) AS actual)"
    )
    return (
        check_sql if needs is None else f"if({needs}_nulls IS NULL, NULL, {check_sql})"
    )


def _build_checks(config: Config) -> list[str]:
    max_unresolved_pct = config.thresholds.maximum_unresolved_country_percentage
    max_duplicate_pct = config.thresholds.maximum_duplicate_percentage
    max_missing_pct = config.thresholds.maximum_missing_percentage

    def build_null_check_args(column: str, limit: float) -> tuple[str, str, str]:
        index = CANONICAL_COLUMNS.index(column)
        passed_sql = f"coalesce(null_counts[{index}] * 100 <= {limit}BD * greatest(row_count, 1), false)"
        return f"{limit:g}%", passed_sql, f"null_percentages[{index}]"

    duplicate_count = "row_count - distinct_names"
    has_required_columns = " AND ".join(
        f"{column}_nulls IS NOT NULL" for column in CANONICAL_COLUMNS
    )
    duplicates_within_limit = (
        f"({duplicate_count}) * 100 <= {max_duplicate_pct}BD * row_count"
    )
    checks = [
        _build_check_sql(
            "NON_EMPTY",
            "The dataset has rows",
            "at least 1",
            "row_count > 0",
            "row_count",
        ),
        _build_check_sql(
            "REQUIRED_COLUMNS",
            "All canonical columns exist",
            ", ".join(CANONICAL_COLUMNS),
            has_required_columns,
        ),
        _build_check_sql(
            "COUNTRY_KEY",
            "Rows have a country",
            *build_null_check_args(KEY, max_unresolved_pct),
        ),
        _build_check_sql(
            "NO_DUPLICATES",
            "Countries occur once",
            f"{max_duplicate_pct:g}%",
            duplicates_within_limit,
            duplicate_count,
            needs=KEY,
        ),
    ]
    for column in CANONICAL_COLUMNS:
        checks.append(
            _build_check_sql(
                f"MISSING_{column.upper()}",
                f"{column} is filled",
                *build_null_check_args(column, max_missing_pct),
                column,
            )
        )
    for field in NUMERIC_FIELDS:
        code = field.upper()
        bounds = str(config.ranges.of(field))
        out_of_range_count = f"{field}_outside"
        checks.append(
            _build_check_sql(
                f"DTYPE_{code}",
                f"{field} is numeric",
                "numeric",
                f"{field}_numeric",
                needs=field,
            )
        )
        checks.append(
            _build_check_sql(
                f"RANGE_{code}",
                f"{field} is in range",
                bounds,
                f"{out_of_range_count} = 0",
                out_of_range_count,
                field,
            )
        )
    return checks


def judge(stats: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Evaluate the checks, adding ``checks``, sorted ``failed_checks`` codes, pass/fail counts and ``validation_status``."""
    # Treat an empty dataset as 100% missing.
    null_counts_sql = ", ".join(
        f"{column}_nulls + CAST(row_count = 0 AS INT)" for column in CANONICAL_COLUMNS
    )
    null_percentages = F.transform(
        "null_counts", lambda count: percentage(count, F.expr("greatest(row_count, 1)"))
    )
    return (
        stats.selectExpr("*", f"array({null_counts_sql}) AS null_counts")
        .withColumn("null_percentages", null_percentages)
        .selectExpr(
            "* EXCEPT (null_counts, null_percentages)",
            f"array_compact(array({', '.join(_build_checks(config))})) AS checks",
        )
        .selectExpr(
            "*",
            "sort_array(filter(checks, check -> NOT check.passed).check_code) AS failed_checks",
        )
        .selectExpr(
            "*",
            "array_size(checks) - array_size(failed_checks) AS checks_passed",
            "array_size(failed_checks) AS checks_failed",
            f"if(array_size(failed_checks) = 0, '{PASS}', '{FAIL}') AS validation_status",
        )
    )


def explode_checks(results: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per check: ``check_code``, ``rule``, ``limit``, ``passed``, ``actual`` and the dataset's status."""
    return results.selectExpr(
        *passthrough_columns, "inline_outer(checks)", "validation_status"
    )


def validate(
    dataset: DataFrame, group_keys: Sequence[str] = (), config: Config = DEFAULTS
) -> DataFrame:
    """Validate a table, optionally per group, and return one row per check."""
    return explode_checks(
        judge(compute_validation_stats(dataset, group_keys, config), config),
        *group_keys,
    )
