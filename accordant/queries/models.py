"""Learned help with gaps, headers and labels. Each job writes its held-out record to ``evaluation.json``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accordant.dataflow.storage import checkpoint, new_temp_path
from accordant.learning import column_roles, label_matching
from accordant.learning.life_expectancy import HAS_INPUTS, TARGET, LifeExpectancyModel
from accordant.operators import lineage
from accordant.operators.cleaning import cell_lineage_columns, parse_numeric_fields
from accordant.operators.imputation import fill_nulls
from accordant.plans.reports import report_evaluation
from accordant.queries import inputs
from accordant.schema import NUMERIC_FIELDS
from accordant.sources.tables import BULLETINS


def learned_life_expectancy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict life expectancy from GDP, population and year. Every fifth year is held out for testing."""
    output = output or new_temp_path(spark, "life_expectancy")
    subset_expr = f"CASE WHEN {TARGET} IS NULL THEN 'impute' WHEN year % 5 = 0 THEN 'test' ELSE 'train' END AS subset"
    parsed_rows = parse_numeric_fields(
        inputs.load_staged_sources(spark, folder, BULLETINS)
    )
    rows = checkpoint(
        parsed_rows.selectExpr(
            "source",
            "row_id",
            *NUMERIC_FIELDS,
            *cell_lineage_columns(TARGET),
            subset_expr,
        )
    ).filter(HAS_INPUTS)

    model = LifeExpectancyModel.fit(rows.filter("subset = 'train'"))
    predictions = model.predict(rows)
    report_evaluation(
        spark, output, model.evaluate(predictions.filter("subset = 'test'"))
    )
    imputed = fill_nulls(
        predictions.filter("subset = 'impute'"), {TARGET: F.col("predicted")}
    )
    events = lineage.build_cell_events(imputed, ["source"], [TARGET])
    events.filter(f"kind = '{lineage.MISSING_VALUE}'").write.parquet(
        f"{output}/lineage"
    )
    return predictions.selectExpr(
        "row_id", "subset", f"{TARGET} AS observed", "predicted"
    )


def learned_column_roles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each uploaded column's role from its values. Every fifth upload is held out for testing."""
    subset_expr = "CASE WHEN header_role IS NULL THEN 'unlabelled' WHEN source_id % 5 = 0 THEN 'test' ELSE 'train' END"
    column_features = column_roles.extract_column_features(
        inputs.load_parsed_uploads(spark, folder).cells()
    )
    dataset = checkpoint(column_features.withColumn("subset", F.expr(subset_expr)))
    predictions = column_roles.predict_roles(
        dataset, dataset.filter("subset = 'train'")
    )
    evaluation = column_roles.evaluate(predictions.filter("subset = 'test'"))
    report_evaluation(spark, output or new_temp_path(spark, "column_roles"), evaluation)
    return predictions.drop("features")


def learned_label_matching(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the most likely entity for each unresolved label using a model trained on known aliases."""
    labels = inputs.load_unresolved_labels(spark, folder).select(
        "label_key", "row_count"
    )
    matches, evaluation = label_matching.propose_matches(
        labels, inputs.entities(spark, folder)
    )
    report_evaluation(
        spark, output or new_temp_path(spark, "label_matching"), evaluation
    )
    return matches
