"""Infer a column's role from its values, for files with uninformative or misleading headers.

Columns with a recognized header provide the training data. Features are derived only from cell values.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.functions.columns import sql_list
from accordant.functions.numbers import first_number
from accordant.functions.roles import exact_role
from accordant.functions.years import extract_year
from accordant.schema import ROLES

_ROLES = f"array({sql_list(ROLES)})"

# Per-cell features. They are integers so that their mean does not depend on summation order.
_FEATURE_EXPRS = (
    "int(number IS NULL)",
    "int(year IS NOT NULL)",
    "length(cell)",
    *[f"int(decimals = {decimals})" for decimals in range(4)],
    *[f"int(number < {threshold})" for threshold in (1, 10, 40, 100, 1000)],
)


def extract_column_features(cells_df: DataFrame) -> DataFrame:
    """Compute ``features`` for each uploaded column with non-null values, plus ``header_role`` for known headers."""
    cell = F.col("cell")
    parsed_df = cells_df.filter("cell IS NOT NULL").withColumns(
        {
            "number": first_number(cell),
            "year": extract_year(cell),
            "decimals": F.length(F.regexp_extract(cell, r"\.([0-9]+)", 1)),
        }
    )
    means_sql = ", ".join(
        f"coalesce(sum({feature}), 0) / count(*)" for feature in _FEATURE_EXPRS
    )
    features_df = parsed_df.groupBy("source_id", "column_index", "column_name").agg(
        F.expr(f"array({means_sql}) AS features")
    )
    return features_df.withColumn("header_role", exact_role(F.col("column_name"))).drop(
        "column_name"
    )


def predict_roles(features_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_role`` and ``confidence`` using a model fitted to the materialized features in ``train_df``."""
    if train_df.isEmpty():
        return features_df.selectExpr(
            "*", f"{_ROLES}[0] AS predicted_role", "0D AS confidence"
        )
    labeled_df = train_df.select(
        array_to_vector(F.col("features")).alias("vector"),
        F.expr(f"double(array_position({_ROLES}, header_role) - 1)").alias("label"),
    )
    model = RandomForestClassifier(
        featuresCol="vector", numTrees=20, maxDepth=5, seed=0
    ).fit(labeled_df)
    scored_df = model.transform(
        features_df.withColumn("vector", array_to_vector(F.col("features")))
    )
    return scored_df.select(
        *features_df.columns,
        F.expr(f"{_ROLES}[int(prediction)] AS predicted_role"),
        F.least(F.array_max(vector_to_array(F.col("probability"))), F.lit(1.0)).alias(
            "confidence"
        ),
    )


def evaluate(predictions_df: DataFrame) -> dict:
    """Compute accuracy on held-out columns, using ``header_role`` as the ground truth."""
    metrics_df = predictions_df.selectExpr(
        "count(*) AS test_columns", "avg(int(predicted_role = header_role)) AS accuracy"
    )
    return metrics_df.first().asDict()
