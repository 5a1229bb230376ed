"""Impute life expectancy from GDP, population and year, to improve on mean imputation.

The model is a sum of step functions, each fitted to the median residuals of the preceding ones.
Medians minimize absolute error and are robust to outliers that are off by orders of magnitude.
Fitting each step function takes a single aggregation.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.config import DEFAULTS
from accordant.dataflow.joins import Dimension

TARGET = "life_expectancy"
HAS_INPUTS = "gdp > 0 AND population > 0 AND year IS NOT NULL"

# Binned features: log GDP per capita (bin width 1/8), five-year period and log population.
_FEATURE_EXPRS = (
    "floor(8 * (ln(gdp) - ln(population)))",
    "floor(year / 5)",
    "floor(ln(population))",
)
_MIN_EXAMPLES = 10
_BOUNDS = DEFAULTS.ranges.of(TARGET)


@dataclass(frozen=True)
class LifeExpectancyModel:
    """Additive model: the training ``median`` plus a per-bin effect for each feature in ``_FEATURE_EXPRS``."""

    median: float
    mean: float
    effects: tuple[Dimension, ...] = ()

    @classmethod
    def fit(cls, train_df: DataFrame) -> "LifeExpectancyModel":
        """Fit the model to materialized, cleaned rows that have all inputs and the target."""
        midpoint = (_BOUNDS.low + _BOUNDS.high) / 2
        stats_df = train_df.selectExpr(
            f"percentile_approx({TARGET}, 0.5) AS median", f"avg({TARGET}) AS mean"
        )
        model = cls(*stats_df.fillna(midpoint).first())
        for feature in _FEATURE_EXPRS:
            residuals_df = model.predict(train_df).selectExpr(
                f"{feature} AS _step", f"{TARGET} - predicted AS residual"
            )
            bins_df = residuals_df.groupBy("_step").agg(
                F.expr("percentile_approx(residual, 0.5, 1000) AS _effect"),
                F.expr("count(*) AS examples"),
            )
            effect = Dimension(
                bins_df.filter(f"examples >= {_MIN_EXAMPLES}").drop("examples"),
                ["_step"],
            )
            model = replace(model, effects=(*model.effects, effect))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Bins with too few training examples add nothing to the overall median."""
        df = df.withColumn("predicted", F.lit(self.median))
        for feature, effect in zip(_FEATURE_EXPRS, self.effects):
            joined_df = effect.join(df.withColumn("_step", F.expr(feature)), "left")
            df = joined_df.withColumn(
                "predicted", F.expr("predicted + coalesce(_effect, 0)")
            ).drop("_step", "_effect")
        return df.withColumn(
            "predicted",
            F.expr(f"least(greatest(predicted, {_BOUNDS.low}), {_BOUNDS.high})"),
        )

    def evaluate(self, predictions_df: DataFrame) -> dict:
        """Compute the mean absolute error on held-out rows for the model and for a training-mean baseline."""
        metrics_df = predictions_df.agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(F.col(TARGET) - F.col("predicted"))).alias("model_error"),
            F.avg(F.abs(F.col(TARGET) - self.mean)).alias("mean_error"),
        )
        return metrics_df.first().asDict()
