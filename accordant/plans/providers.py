"""Compare a feed's providers by data quality and by agreement with other providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import compute_once, full_outer_join
from accordant.dataflow.joins import skew_aware_join, with_group_aggregates
from accordant.dataflow.limits import PROVIDER_COUNT_THRESHOLD
from accordant.dataflow.storage import checkpoint, spool
from accordant.functions.columns import text_array
from accordant.operators.cleaning import rejection_total_aggs
from accordant.operators.merge import nullify_placeholder_name
from accordant.operators.profiling import profile_sources
from accordant.operators.scoring import score_harmonized, score_raw_profiles
from accordant.operators.validation import (
    MISSING_ATTRIBUTE_COUNT_SQL,
    judge,
    compute_validation_stats,
)
from accordant.plans.harmonization import Harmonization
from accordant.schema import KEY, YEAR

TRUST_ITERATIONS = 10
# Avoids division by zero when weighting a provider with zero error.
ERROR_FLOOR = 0.01

_SUBJECT_KEYS = [KEY, YEAR]


def build_scorecards(feed: Harmonization) -> DataFrame:
    """Harmonize each provider as a separate source and return its counts, quality scores and validation status."""
    input_stats = score_raw_profiles(
        profile_sources(feed.staged, feed.lookup, ["provider"])
    )
    input_stats = input_stats.selectExpr(
        "provider", "row_count AS input_rows", "score AS quality_before"
    )
    datasets = nullify_placeholder_name(feed.merged(per=["provider"]))
    output_stats = compute_validation_stats(
        datasets, ["provider"], feed.config, also=rejection_total_aggs()
    )
    provider_stats = full_outer_join(
        [input_stats, output_stats], ["provider"]
    ).selectExpr("*", f"{MISSING_ATTRIBUTE_COUNT_SQL} AS missing_cells")
    return judge(score_harmonized(provider_stats), feed.config).selectExpr(
        "provider",
        "input_rows",
        "row_count AS output_rows",
        "conversion_errors",
        "range_violations",
        "quality_before",
        "score AS quality_after",
        "validation_status",
    )


def compute_trust_weights(
    rows: DataFrame, metric: str, iterations: int = TRUST_ITERATIONS
) -> DataFrame:
    """Compute each provider's ``claim_count``, ``mean_error`` against the consensus, and resulting ``weight``.

    A claim is a provider's first non-null ``metric`` value for a resolved country and year. The consensus is the
    weighted mean of two or more claims. Each iteration updates the consensus and then the weights.
    """
    claim_rows = compute_once(
        rows, claim=F.expr(f"if(resolved AND {YEAR} IS NOT NULL, {metric}, NULL)")
    )
    claims = claim_rows.filter("claim IS NOT NULL").groupBy(*_SUBJECT_KEYS, "provider")
    claims = checkpoint(claims.agg(F.expr("min_by(claim, row_id) AS claim")))
    provider_threshold = PROVIDER_COUNT_THRESHOLD.of(rows.sparkSession)
    providers = [
        row.provider
        for row in claims.select("provider").distinct().take(provider_threshold + 1)
    ]
    if len(providers) <= provider_threshold:
        return _refine_weights_without_shuffle(claims, providers, iterations)
    return _refine_weights_with_joins(claims, iterations)


def _compute_provider_weights(claims: DataFrame) -> DataFrame:
    """Compute provider weights from the mean absolute error of their claims against the ``consensus`` column."""
    errors = claims.groupBy("provider").agg(
        F.expr("count(*) AS claim_count"),
        F.expr("avg(abs(claim - consensus)) AS mean_error"),
    )
    return errors.selectExpr("*", f"1 / ({ERROR_FLOOR}D + mean_error) AS weight")


def _refine_weights_without_shuffle(
    claims: DataFrame, providers: list[str], iterations: int
) -> DataFrame:
    """Refine the weights without shuffling claims on each iteration.

    Requires few enough providers that a country-year's claims fit in one row and the weights in an array literal.
    """
    provider_names = text_array(providers)
    indexed_claims = claims.withColumn(
        "provider",
        (F.array_position(provider_names, F.col("provider")) - 1).cast("int"),
    )
    grouped_claims = indexed_claims.groupBy(*_SUBJECT_KEYS).agg(
        F.expr("collect_list(struct(provider, claim)) AS claims")
    )
    grouped_claims = checkpoint(
        grouped_claims.filter("array_size(claims) > 1").select("claims")
    )

    def update_weights(weights: dict[int, float]) -> DataFrame:
        weight = f"array({', '.join(f'{weights.get(index, 1)}D' for index in range(len(providers)))})[next.provider]"
        weighted_sum = (
            f"aggregate(claims, 0D, (total, next) -> total + {weight} * next.claim)"
        )
        total_weight = f"aggregate(claims, 0D, (total, next) -> total + {weight})"
        with_consensus = grouped_claims.selectExpr(
            "claims", f"{weighted_sum} / {total_weight} AS consensus"
        )
        return _compute_provider_weights(
            with_consensus.selectExpr("consensus", "inline(claims)")
        )

    result = update_weights({})
    for _ in range(iterations - 1):
        result = update_weights({row.provider: row.weight for row in result.collect()})
    return result.withColumn("provider", F.get(provider_names, "provider"))


def _refine_weights_with_joins(claims: DataFrame, iterations: int) -> DataFrame:
    overlapping_claims = with_group_aggregates(
        claims, _SUBJECT_KEYS, F.expr("count(*) AS rivals")
    ).filter("rivals > 1")
    claims = checkpoint(overlapping_claims.drop("rivals"))
    consensus = F.expr("sum(claim * weight) / sum(weight) AS consensus")
    result = _compute_provider_weights(
        with_group_aggregates(
            claims.selectExpr("*", "1D AS weight"), _SUBJECT_KEYS, consensus
        )
    )
    for _ in range(iterations - 1):
        weighted_claims = skew_aware_join(
            claims, spool(result.select("provider", "weight")), ["provider"]
        )
        result = _compute_provider_weights(
            with_group_aggregates(weighted_claims, _SUBJECT_KEYS, consensus)
        )
    return result
