"""Harmonize each upload independently to produce per-file data quality reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.config import DEFAULTS, Config
from accordant.dataflow.frames import full_outer_join
from accordant.functions.ratios import rounded_ratio
from accordant.operators.cleaning import rejection_count_aggs
from accordant.operators.imputation import impute_missing_values
from accordant.operators.merge import (
    build_digests,
    nullify_placeholder_name,
    named,
    resolve_source_conflicts,
)
from accordant.operators.scoring import (
    RATIO_DECIMAL_PLACES,
    score_harmonized,
    score_raw_profiles,
    score_select_exprs,
)
from accordant.operators.validation import (
    CHECKS_WITH_MESSAGES_SQL,
    FAIL,
    MISSING_ATTRIBUTE_COUNT_SQL,
    PASS,
    judge,
    compute_validation_stats,
)
from accordant.plans.harmonization import run_status
from accordant.schema import KEY


def build_quality_reports(
    file_rows: DataFrame, file_profiles: DataFrame, config: Config = DEFAULTS
) -> DataFrame:
    """Report counts, before/after scores with deductions and ratios, and checks with messages per readable upload.

    ``file_rows`` holds the materialized, cleaned upload rows. A file with no country names is validated as empty.
    """
    denominator = F.expr("greatest(label_count, 1)")
    resolved_ratio = rounded_ratio(
        F.expr("label_count - unresolved_labels"), denominator, RATIO_DECIMAL_PLACES
    )
    raw_scores = score_raw_profiles(file_profiles).withColumn(
        "resolved_ratio", F.when(F.col("has_label"), resolved_ratio.cast("double"))
    )
    input_stats = raw_scores.selectExpr(
        "source_id",
        "row_count AS input_rows",
        "missing_cells AS missing_before",
        *score_select_exprs("before"),
        "ratios AS ratios_before",
        "resolved_ratio",
    )
    digests = build_digests(
        named(impute_missing_values(file_rows, config, ["source_id"])),
        ["source_id", KEY],
    )
    datasets = resolve_source_conflicts(
        digests.withColumn("priority", F.lit(0)),
        ["source_id", KEY],
        config.conflict_policy,
    )
    validation_stats = compute_validation_stats(
        nullify_placeholder_name(datasets), ["source_id"], config
    )
    file_stats = full_outer_join(
        [
            input_stats,
            validation_stats,
            file_rows.groupBy("source_id").agg(*rejection_count_aggs()),
        ],
        ["source_id"],
    )
    validation_results = judge(
        file_stats.fillna(0, validation_stats.columns).fillna(
            True, validation_stats.columns
        ),
        config,
    )
    return score_harmonized(
        validation_results.selectExpr(
            "*", f"{MISSING_ATTRIBUTE_COUNT_SQL} AS missing_cells"
        )
    ).selectExpr(
        *input_stats.columns,
        "row_count AS output_rows",
        "missing_cells AS missing_after",
        "conversion_errors",
        "range_violations",
        *score_select_exprs("after"),
        "ratios AS ratios_after",
        f"{CHECKS_WITH_MESSAGES_SQL} AS checks",
        "failed_checks",
        f"if(validation_status = '{PASS}', '{run_status(PASS)}', '{run_status(FAIL)}') AS run_status",
    )
