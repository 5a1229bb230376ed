"""Quality scorecards and trust weights for bulletin providers."""

from pyspark.sql import DataFrame, SparkSession

from accordant.plans import providers
from accordant.queries import inputs
from accordant.sources.tables import BULLETINS


def provider_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonize each provider's bulletins separately and score their quality before and after."""
    return providers.build_scorecards(
        inputs.build_harmonization(spark, folder, BULLETINS)
    )


def provider_trust_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each provider's trust weight from its agreement with other providers on life expectancy."""
    return providers.compute_trust_weights(
        inputs.build_harmonization(spark, folder, BULLETINS).rows, "life_expectancy"
    )
