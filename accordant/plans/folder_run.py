"""Harmonize a directory of CSV files in a single plan, treating each file as a separate source.

::

    <output>/dataset/       CSV, sorted by country_name
    <output>/unreadable/    Parquet, the files that were skipped and why
    <output>/checks.md      the validation results
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.config import DEFAULTS, Config
from accordant.dataflow.storage import checkpoint
from accordant.errors import ConfigError
from accordant.operators.aliases import AliasLookup
from accordant.operators.cleaning import parse_numeric_fields
from accordant.operators.imputation import impute_missing_values
from accordant.operators.merge import (
    build_source_digests,
    nullify_placeholder_name,
    resolve_source_conflicts,
)
from accordant.operators.upload_mapping import stage_uploads
from accordant.operators.validation import validate
from accordant.plans.reports import report_checks
from accordant.schema import CANONICAL_COLUMNS, KEY
from accordant.session import run_concurrently
from accordant.sources.folders import read_folder
from accordant.sources.sinks import write_sorted_csv
from accordant.sources.uploads import get_unreadable_files


def harmonize_folder(
    entities: DataFrame, input_dir: str, output_dir: str, config: Config = DEFAULTS
) -> tuple[DataFrame, str]:
    """Merge the files in filename order and return the dataset with its validation status.

    Encoding, delimiter, header and column types can differ between files. In addition to the canonical columns,
    each country has a ``file_count`` and ``row_count`` of the inputs that contributed to it.
    """
    if config.strict_roles:
        raise ConfigError(
            "strict_roles does not apply to a folder of files with differing headers"
        )
    spark = entities.sparkSession
    uploads, lookup = run_concurrently(
        spark, lambda: read_folder(spark, input_dir), lambda: AliasLookup.of(entities)
    )
    rows = impute_missing_values(
        parse_numeric_fields(stage_uploads(uploads), config), config, ["source_id"]
    )
    digests = build_source_digests(
        rows.withColumnRenamed("source_id", "priority"), lookup
    )
    count_aggs = [
        F.expr("count(*) AS file_count"),
        F.expr("sum(row_count) AS row_count"),
    ]
    countries = checkpoint(
        nullify_placeholder_name(
            resolve_source_conflicts(digests, [KEY], config.conflict_policy, count_aggs)
        )
    )
    dataset = countries.select(*CANONICAL_COLUMNS)
    checks, *_ = run_concurrently(
        spark,
        lambda: report_checks(validate(dataset, config=config), output_dir),
        lambda: write_sorted_csv(dataset, f"{output_dir}/dataset"),
        lambda: get_unreadable_files(uploads.files())
        .select("file_name", "reason")
        .write.parquet(f"{output_dir}/unreadable"),
    )
    return countries, checks.first().validation_status
