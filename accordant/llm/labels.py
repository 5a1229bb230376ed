"""Label resolution and cross-validation folds for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority ``label`` (0 or 1) per ``doc_id``, ignoring nulls and other values. Ties are dropped."""
    votes = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        F.col("doc_id").cast("long")
    )
    positive_rates = votes.agg(F.avg("label").alias("share")).filter("share != 0.5")
    return positive_rates.toDF("doc_id", "share").selectExpr(
        "doc_id", "int(share > 0.5) AS label"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
