"""Impute missing numeric values according to an explicit policy.

An imputed cell keeps its cleaning outcome, which lets lineage distinguish it from an observed value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.config import MEAN_IMPUTATIONS, Config
from accordant.dataflow.joins import with_group_aggregates
from accordant.schema import METRICS, YEAR


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    """Fill nulls in numeric fields. A field for which the source has no column stays null."""
    return df.withColumns(
        {
            field: F.coalesce(
                F.col(field), F.when(F.expr(f"{field}_column IS NOT NULL"), value)
            )
            for field, value in fill_values.items()
        }
    )


def impute_missing_values(
    df: DataFrame, config: Config, group_by: Sequence[str] = ("source",)
) -> DataFrame:
    """Apply the configured imputation policies. Means are computed within each ``group_by`` group."""
    if YEAR in config.imputed_fields:
        df = fill_nulls(df, {YEAR: F.lit(config.default_year)})
    if config.missing_imputation == "constant":
        df = fill_nulls(
            df, {metric: F.lit(float(config.fill_value)) for metric in METRICS}
        )
    if config.missing_imputation in MEAN_IMPUTATIONS:
        means = {metric: f"_{metric}_mean" for metric in METRICS}
        with_means = with_group_aggregates(
            df, group_by, *[F.avg(metric).alias(mean) for metric, mean in means.items()]
        )
        df = fill_nulls(
            with_means, {metric: F.col(mean) for metric, mean in means.items()}
        ).drop(*means.values())
    return df
