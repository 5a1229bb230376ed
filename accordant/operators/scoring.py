"""Data quality scores from 0 to 100, with point deductions per defect type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.joins import with_group_aggregates
from accordant.functions.ratios import rounded_ratio
from accordant.schema import CANONICAL_COLUMNS

# Maximum points deducted for each defect type.
DEFECT_WEIGHTS = {
    "missing": 25,
    "duplicate": 10,
    "unresolved": 20,
    "conversion": 15,
    "range": 15,
    "schema": 15,
}
DEDUCTION_COLUMNS = tuple(f"{defect}_points" for defect in DEFECT_WEIGHTS)
# Ranges are only enforced during cleaning, so raw sources have no range deduction.
RAW_DEDUCTION_COLUMNS = tuple(
    name for name in DEDUCTION_COLUMNS if name != "range_points"
)
RATIO_DECIMAL_PLACES = 4

_SOURCES_PER_BLOCK = 4096


def score(counts: DataFrame, **defect_ratios: tuple[str, str]) -> DataFrame:
    """Add ``<defect>_points``, the underlying ``ratios`` and ``score`` to rows that have a ``row_count``.

    Each keyword maps a defect to a ``(numerator, denominator)`` pair of SQL expressions. Deductions are capped at
    the defect's weight, and omitted defects deduct nothing. Empty datasets get a score of 0 and null deductions.
    """
    deductions = {
        name: F.expr("if(row_count > 0, 0, NULL)") for name in DEDUCTION_COLUMNS
    }
    ratios = []
    for defect, (numerator, denominator) in defect_ratios.items():
        weighted_numerator = F.expr(
            f"if(row_count > 0, {DEFECT_WEIGHTS[defect]} * least({numerator}, {denominator}), NULL)"
        )
        deductions[f"{defect}_points"] = rounded_ratio(
            weighted_numerator, F.expr(denominator)
        )
        ratios.append(
            rounded_ratio(F.expr(numerator), F.expr(denominator), RATIO_DECIMAL_PLACES)
            .cast("double")
            .alias(f"{defect}_ratio")
        )
    return counts.withColumns(deductions | {"ratios": F.struct(*ratios)}).selectExpr(
        f"* EXCEPT ({', '.join(DEDUCTION_COLUMNS)})",
        *[f"CAST({name} AS DOUBLE) AS {name}" for name in DEDUCTION_COLUMNS],
        f"CAST(coalesce(100 - ({' + '.join(DEDUCTION_COLUMNS)}), 0) AS DOUBLE) AS score",
    )


def score_select_exprs(suffix: str) -> list[str]:
    """Return SQL that selects the score as ``quality_<suffix>`` and its deductions as a ``deductions_<suffix>`` struct."""
    return [
        f"score AS quality_{suffix}",
        f"struct({', '.join(DEDUCTION_COLUMNS)}) AS deductions_{suffix}",
    ]


def compare_deductions(scores: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot :func:`score_select_exprs` columns into ``points_before`` and ``points_after`` per ``defect``."""
    defect_structs_sql = ", ".join(
        f"struct('{defect}' AS defect, deductions_before.{column} AS points_before, "
        f"deductions_after.{column} AS points_after)"
        for defect, column in zip(DEFECT_WEIGHTS, DEDUCTION_COLUMNS)
    )
    return scores.selectExpr(
        *passthrough_columns,
        "quality_before",
        "quality_after",
        f"inline(array({defect_structs_sql}))",
    )


def score_raw_profiles(profiles: DataFrame) -> DataFrame:
    """Score source profiles. An all-null label column counts as fully unresolved."""
    return score(
        profiles,
        missing=("missing_cells", "row_count * column_count"),
        duplicate=("duplicate_rows", "row_count"),
        unresolved=(
            "if(has_label AND label_count = 0, 1, unresolved_labels)",
            "greatest(label_count, 1)",
        ),
        conversion=("conversion_failures", "row_count"),
        schema=("if(has_label, 0, 1)", "1"),
    )


def score_harmonized(counts: DataFrame) -> DataFrame:
    """Score harmonized datasets by ``missing_cells`` and their inputs' ``conversion_errors`` and ``range_violations``."""
    return score(
        counts,
        missing=("missing_cells", f"row_count * {len(CANONICAL_COLUMNS)}"),
        conversion=("conversion_errors", "row_count"),
        range=("range_violations", "row_count"),
    )


def compute_weighted_scores(
    scores: DataFrame, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Average source scores and deductions per run, weighted by row count. An empty source has weight 1.

    Deductions are summed in order of the zero-based ``priority``, and the running total is rounded
    half-even to hundredths after each source. A source's contribution therefore depends only on the
    parity of the running total. These steps compose associatively, so sources are folded within blocks
    and then across blocks, and no single task has to hold all of a run's sources.
    """
    weighted = with_group_aggregates(
        scores.withColumn("weight", F.expr("greatest(row_count, 1)")),
        run_keys,
        F.expr("sum(weight) AS total"),
        F.expr("sum(row_count) AS input_rows"),
        F.expr("sum(CAST(rint(score * 100) AS BIGINT) * weight) AS score_total"),
    )
    steps_sql = f"""
        transform(
            transform(array({", ".join(DEDUCTION_COLUMNS)}), points -> CAST(rint(coalesce(points, 0) * 100) AS BIGINT) * weight),
            share -> transform(array(0, 1), parity -> share DIV total + CASE
                WHEN 2 * (share % total) = total THEN (share DIV total + parity) % 2
                ELSE CAST(2 * (share % total) > total AS INT) END)) AS steps"""
    run_columns = [*run_keys, "input_rows", "total", "score_total"]
    source_steps = weighted.selectExpr(
        *run_columns,
        "priority",
        f"priority DIV {_SOURCES_PER_BLOCK} AS block",
        steps_sql,
    )
    run_steps = _fold_rounding_steps(
        _fold_rounding_steps(source_steps, [*run_columns, "block"], "priority"),
        run_columns,
        "block",
    )
    return run_steps.select(
        *run_keys,
        "input_rows",
        *[
            F.expr(f"steps[{index}][0] / 100 AS {name}")
            for index, name in enumerate(DEDUCTION_COLUMNS)
        ],
        rounded_ratio(F.col("score_total"), F.expr("total * 100"))
        .cast("double")
        .alias("score"),
    )


def _fold_rounding_steps(
    steps: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Fold ``steps`` in order per key. A step holds, per defect, the hundredths added to an even and an odd total."""
    fold_sql = f"""
        aggregate(
            sort_array(collect_list(struct({order_by}, steps))),
            array_repeat(array(0L, 0L), {len(DEDUCTION_COLUMNS)}),
            (so_far, next) -> zip_with(so_far, next.steps, (sums, step) ->
                transform(sums, (added, parity) -> added + step[CAST((added + parity) % 2 AS INT)]))) AS steps"""
    return steps.groupBy(*keys).agg(F.expr(fold_sql))
