"""Jobs that operate on datasets saved by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from accordant.dataflow.storage import checkpoint, new_temp_path
from accordant.plans import datasets
from accordant.plans.reports import report_checks
from accordant.queries import inputs
from accordant.schema import CANONICAL_COLUMNS, KEY, METRICS
from accordant.sources.sinks import write_json_records, write_sorted_csv
from accordant.sources.stored_table import StoredTable
from accordant.sources.tables import read_table


def audit_latest_output(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    dataset_id: int | None = None,
) -> DataFrame:
    """Run the 19 checks on the given dataset (the latest by default) and write a report with their thresholds."""
    checks = datasets.audit_dataset(inputs.stored_rows(spark, folder), dataset_id)
    report = report_checks(checks, output or new_temp_path(spark, "audit"))
    return report.selectExpr(
        "dataset_id", "check_code", "passed", "actual", "validation_status"
    )


def gate_stored_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Revalidate and score every saved dataset to identify those that no longer pass."""
    validation_results = datasets.gate_datasets(inputs.stored_rows(spark, folder))
    return validation_results.select(
        "dataset_id",
        "row_count",
        "failed_checks",
        "checks_passed",
        "validation_status",
        "score",
    )


def chart_latest_output(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the summary chart data in bar order and return it: countries by GDP, labelled with life expectancy."""
    stored_rows = inputs.stored_rows(spark, folder)
    latest = (
        stored_rows if stored_rows.isEmpty() else datasets.select_dataset(stored_rows)
    )
    bars = datasets.chart_bars(latest, "row_id").selectExpr(
        "row_id", "bar_number", KEY, "gdp", "annotation"
    )
    bars = checkpoint(bars)
    write_sorted_csv(bars, output or new_temp_path(spark, "chart"), by="bar_number")
    return bars


def page_stored_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate every saved dataset, sorted by country, with 50 rows per page."""
    return datasets.paginate(
        inputs.stored_rows(spark, folder).select("row_id", "dataset_id", KEY)
    )


def diff_batch_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the countries added, removed or changed in each batch run compared with the previous run."""
    return datasets.diff_successive(
        inputs.stored_rows(spark, folder).filter("job_id IS NULL")
    )


def publish_workspace_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each workspace's latest dataset with unique country names, and list rejected datasets in ``refused``."""
    output = output or new_temp_path(spark, "publishing")
    published = datasets.PublishedTables(spark, f"{output}/published")
    requests = read_table(spark, folder, "job_requests")
    rejected = datasets.publish_newest(
        inputs.stored_rows(spark, folder), requests, published
    )
    StoredTable(spark, f"{output}/refused").replace(rejected)
    return published.read()


def export_json_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the saved rows as strictly valid JSON and read them back.

    ``nulled_cells`` counts the NaN and infinite values replaced with null.
    """
    output = output or new_temp_path(spark, "json_export")
    non_finite_exprs = [
        f"int(coalesce(abs({metric}) >= double('inf'), false))" for metric in METRICS
    ]
    records = inputs.stored_rows(spark, folder).selectExpr(
        "row_id",
        "dataset_id",
        *CANONICAL_COLUMNS,
        f"{' + '.join(non_finite_exprs)} AS nulled_cells",
    )
    write_json_records(records, output)
    return spark.read.schema(records.schema).json(
        output, mode="FAILFAST", allowNonNumericNumbers=False
    )
