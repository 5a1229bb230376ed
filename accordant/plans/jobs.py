"""Batch harmonization of the uploads for multiple requested jobs.

All jobs share one query plan, with ``job_id`` as an additional key. Each upload is parsed, cleaned and aggregated
to one digest per country only once, however many jobs use it. Per-job options are then applied to the digests.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.config import CONFLICT_POLICIES, DEFAULTS, MEAN_IMPUTATIONS
from accordant.dataflow.bloom import BloomFilter
from accordant.dataflow.frames import full_outer_join
from accordant.dataflow.joins import (
    Dimension,
    skew_aware_join,
    many_to_many_join,
    with_group_aggregates,
)
from accordant.dataflow.numbering import with_row_number
from accordant.dataflow.storage import checkpoint, spool
from accordant.functions.columns import sql_list
from accordant.functions.products import exact_product, exact_sum
from accordant.operators import lineage
from accordant.operators.cleaning import rejection_count_aggs, rejection_total_aggs
from accordant.operators.duplicates import drop_exact_duplicates
from accordant.operators.merge import (
    ORIGIN_ID_COLUMNS,
    build_digests,
    nullify_placeholder_name,
    named,
    resolve_source_conflicts,
)
from accordant.operators.scoring import (
    DEDUCTION_COLUMNS,
    score_harmonized,
    score_raw_profiles,
    score_select_exprs,
    compute_weighted_scores,
)
from accordant.operators.validation import (
    MISSING_ATTRIBUTE_COUNT_SQL,
    judge,
    compute_validation_stats,
)
from accordant.schema import CANONICAL_COLUMNS, NUMERIC_FIELDS, KEY, METRICS, YEAR
from accordant.session import run_concurrently
from accordant.sources.uploads import FILE_COLUMNS

# Per numeric field, the column holding the imputation value for a job and file; null if nothing is imputed.
FILL_COLUMNS = {field: f"{field}_fill" for field in NUMERIC_FIELDS}

_OPTIONS_SCHEMA = "conflict_policy string, year_imputation string, default_year int, missing_imputation string"


@dataclass(frozen=True)
class Jobs:
    """A batch of job ``requests``, their ``job_sources``, and the ``uploads`` those sources reference."""

    requests: DataFrame
    job_sources: DataFrame
    uploads: DataFrame

    def only(self, job_ids: DataFrame) -> "Jobs":
        """Filter to the given jobs. Uploads they do not reference are neither shuffled nor parsed."""
        selected_jobs = Dimension(job_ids, ["job_id"])
        job_sources = selected_jobs.join(self.job_sources)
        referenced_sources = Dimension(
            job_sources.select("source_id").distinct(), ["source_id"]
        )
        uploads = spool(referenced_sources.join_wide(self.uploads, "left_semi"))
        return replace(
            self,
            requests=selected_jobs.join(self.requests),
            job_sources=job_sources,
            uploads=uploads,
        )

    def likely_uploads(self) -> DataFrame:
        """Drop unreferenced uploads using a Bloom filter, which avoids a shuffle. A few false positives may remain."""
        return BloomFilter(
            self.job_sources, ["source_id"], self.job_sources.count()
        ).split(self.uploads)[0]

    def options(self) -> DataFrame:
        """Parse each job's ``conflict_policy``, optional ``default_year`` to impute, and ``fills_means`` flag.

        The request config is unvalidated text. Defaults apply when an option is missing or null, or when the
        config is not a JSON object.
        """
        # Parse as an array so that trailing text after the object is rejected rather than silently ignored.
        parse_config_sql = f"from_json(concat('[', config_json, ']'), 'array<struct<{_OPTIONS_SCHEMA}>>', map('allowSingleQuotes', 'false'))"
        parsed = self.requests.selectExpr(
            "job_id",
            "owner_id",
            f"if(json_object_keys(config_json) IS NULL, NULL, {parse_config_sql}) AS objects",
        )
        return parsed.selectExpr(
            "*", "if(array_size(objects) = 1, objects[0], NULL) AS given"
        ).selectExpr(
            "job_id",
            "owner_id",
            f"coalesce(given.conflict_policy, '{DEFAULTS.conflict_policy}') AS conflict_policy",
            "if(given.year_imputation = 'default', given.default_year, NULL) AS default_year",
            f"coalesce(given.missing_imputation IN ({sql_list(MEAN_IMPUTATIONS)}), false) AS fills_means",
        )

    def resolve(self, readable_files: DataFrame) -> DataFrame:
        """Return one row per requested source, with the job's options, ``is_found`` and ``job_loadable``.

        ``readable_files`` must contain ``FILE_COLUMNS``; its other columns are also joined to matched sources.
        A job is loadable if all of its sources are readable files belonging to the job's owner.
        """
        options_dim, files_dim = run_concurrently(
            self.requests.sparkSession,
            lambda: Dimension(self.options(), ["job_id"]),
            lambda: Dimension(readable_files, ["source_id", "owner_id"]),
        )
        joined = files_dim.join(
            options_dim.join(self.job_sources.select("job_id", "source_id")), "left"
        )
        flagged_sources = checkpoint(
            joined.selectExpr("*", "created_at IS NOT NULL AS is_found")
        )
        return with_group_aggregates(
            flagged_sources, ["job_id"], F.expr("bool_and(is_found) AS job_loadable")
        )

    def files(self, readable_files: DataFrame) -> DataFrame:
        """Return the files of all loadable jobs."""
        return self.resolve(readable_files).filter("job_loadable")


def with_upload_order_priority(files: DataFrame) -> DataFrame:
    """Add a ``priority`` sort key that puts earlier uploads first, without the cost of row numbering."""
    return files.selectExpr("*", "struct(created_at, source_id) AS priority")


def with_sequential_priority(job_files: DataFrame) -> DataFrame:
    """Add a zero-based ``priority`` in upload order within each job, and the job's ``source_count``."""
    numbered = with_row_number(
        job_files, ["job_id"], ["created_at", "source_id"], "number", size="size"
    )
    return numbered.selectExpr(
        "* EXCEPT (number, size)",
        "int(number - 1) AS priority",
        "int(size) AS source_count",
    )


def has_known_policy() -> Column:
    """Return a predicate that is true when the merge supports the job's ``conflict_policy``."""
    return F.expr(f"conflict_policy IN ({sql_list(CONFLICT_POLICIES)})")


def input_columns(job_files: DataFrame) -> DataFrame:
    """List the distinct ``header`` column names for each job, numbered from 0 in order of first appearance."""
    columns = with_upload_order_priority(job_files).selectExpr(
        "*", "posexplode(array_distinct(header)) AS (place, column_name)"
    )
    distinct_columns = columns.groupBy("job_id", "column_name").agg(
        F.expr("min(struct(priority, place)) AS first"),
        F.expr("count(*) AS file_count"),
    )
    return with_row_number(
        distinct_columns, ["job_id"], ["first"], "number"
    ).selectExpr(
        "job_id",
        "column_name",
        "int(number - 1) AS column_number",
        "first.priority.source_id AS first_source_id",
        "file_count",
    )


def join_rows_to_jobs(
    file_rows: DataFrame, job_files: DataFrame, *job_columns: str
) -> DataFrame:
    """Join each file's materialized rows to every job that uses the file."""
    return many_to_many_join(
        file_rows,
        job_files.selectExpr("job_id", "source_id", *job_columns),
        ["source_id"],
    )


def score_job_inputs(job_files: DataFrame, file_profiles: DataFrame) -> DataFrame:
    """Compute each job's ``quality_before`` and ``deductions_before`` from its raw file profiles."""
    scores = score_raw_profiles(file_profiles).select(
        "source_id", "row_count", *DEDUCTION_COLUMNS, "score"
    )
    scored_files = skew_aware_join(
        job_files.select("job_id", *FILE_COLUMNS), scores, ["source_id"]
    )
    return compute_weighted_scores(
        with_sequential_priority(scored_files), ["job_id"]
    ).selectExpr("job_id", *score_select_exprs("before"))


def count_job_events(jobs: Jobs, file_rows: DataFrame) -> DataFrame:
    """Count lineage events and affected files per loadable job and event ``kind``.

    ``file_rows`` is scanned several times, so it should be materialized.
    """
    grouped_by_file = lineage.count_events(file_rows, ["source_id"]).groupBy(
        "source_id", "kind"
    )
    event_counts = checkpoint(grouped_by_file.agg(F.expr("sum(event_count) AS count")))
    grouped_by_job = join_rows_to_jobs(
        event_counts, jobs.files(file_rows.select(*FILE_COLUMNS).distinct())
    ).groupBy("job_id", "kind")
    return grouped_by_job.agg(
        F.expr("sum(count) AS event_count"), F.expr("count(*) AS file_count")
    )


def _build_file_digests(file_rows: DataFrame, counts_duplicates: bool) -> DataFrame:
    """Build one digest per file and country, including the aggregates needed for means and summaries.

    Also computes ``distinct_rows`` if ``counts_duplicates`` is set.
    """
    metric_aggs = {
        f"{metric}_{agg_func}": f"{agg_func}({metric})"
        for metric in METRICS
        for agg_func in ("sum", "count")
    }
    agg_exprs = [
        "bool_or(year_column IS NOT NULL) AS has_year",
        *[f"{expr} AS {name}" for name, expr in metric_aggs.items()],
    ]
    if not counts_duplicates:
        return build_digests(
            file_rows,
            [*FILE_COLUMNS, KEY],
            also=[*map(F.expr, agg_exprs), *rejection_count_aggs()],
        )

    # Deduplicate first: a distinct count inside the digest aggregation would sort and shuffle a full digest per row.
    # Grouping normalizes -0.0 to 0.0, so each duplicate group also keeps the original metrics of its first row.
    agg_exprs += [f"min_by({metric}, row_id) AS own_{metric}" for metric in METRICS]
    deduplicated = drop_exact_duplicates(
        file_rows, FILE_COLUMNS, also=[*map(F.expr, agg_exprs), *rejection_count_aggs()]
    )
    deduplicated = deduplicated.withColumns(
        {metric: F.col(f"own_{metric}") for metric in METRICS}
    )
    total_exprs = [
        "bool_or(has_year) AS has_year",
        *[f"sum({name}) AS {name}" for name in (*metric_aggs, "copies")],
    ]
    digests = build_digests(
        deduplicated,
        [*FILE_COLUMNS, KEY],
        also=[*map(F.expr, total_exprs), *rejection_total_aggs()],
    )
    return digests.selectExpr(
        "* EXCEPT (row_count, copies)",
        "row_count AS distinct_rows",
        "copies AS row_count",
    )


class JobHarmonization:
    """Builds the datasets for all *runnable* jobs: those that are loadable and have a supported conflict policy.

    Args:
        file_rows: the cleaned rows of the jobs' uploads.
        counts_duplicates: whether to count exact duplicates, which adds a shuffle. Required by :meth:`summaries`.

    Attributes:
        sources: all requested sources, as returned by :meth:`Jobs.resolve`.
        files: the files of the runnable jobs, with their ``FILL_COLUMNS``.
    """

    def __init__(
        self, jobs: Jobs, file_rows: DataFrame, counts_duplicates: bool = False
    ):
        self._digests = checkpoint(
            _build_file_digests(file_rows, counts_duplicates).drop(*ORIGIN_ID_COLUMNS)
        )

        agg_exprs = ["bool_or(has_year) AS has_year", "sum(row_count) AS input_rows"]
        agg_exprs += [
            f"try_divide(sum({metric}_sum), sum({metric}_count)) AS {metric}_mean"
            for metric in METRICS
        ]
        if counts_duplicates:
            agg_exprs.append("sum(row_count - distinct_rows) AS exact_duplicates")
        self.sources = jobs.resolve(
            self._digests.groupBy(*FILE_COLUMNS).agg(
                *map(F.expr, agg_exprs), *rejection_total_aggs()
            )
        )
        runnable = self.sources.filter("job_loadable").filter(has_known_policy())
        self.files = runnable.selectExpr(
            "*",
            f"if(has_year, default_year, NULL) AS {FILL_COLUMNS[YEAR]}",
            *[
                f"if(fills_means, {metric}_mean, NULL) AS {FILL_COLUMNS[metric]}"
                for metric in METRICS
            ],
        )
        self._job_digests = join_rows_to_jobs(
            named(self._digests), self.files, "conflict_policy", *FILL_COLUMNS.values()
        )

    def merged(self) -> DataFrame:
        """Merge the sources into one row per job and country, applying each job's policies.

        An imputed column has no nulls within a file, so only the value in its first row can be selected.
        """
        imputed_columns = {
            f"{field}_first": F.expr(f"coalesce({field}_first, {fill_column})")
            for field, fill_column in FILL_COLUMNS.items()
        }
        digests = with_upload_order_priority(self._job_digests).withColumns(
            imputed_columns
        )
        return resolve_source_conflicts(
            digests, ["job_id", "conflict_policy", KEY], policy=F.col("conflict_policy")
        )

    def datasets(self) -> DataFrame:
        return nullify_placeholder_name(self.merged()).selectExpr(
            "job_id", *CANONICAL_COLUMNS
        )

    def verdicts(self, datasets: DataFrame) -> DataFrame:
        """Return the validation result for each job's rows in ``datasets``."""
        return self._judged(self.files.select("job_id").distinct(), datasets)

    def summaries(self, datasets: DataFrame) -> DataFrame:
        """Return :meth:`verdicts` plus row counts, duplicates removed, rejected and missing cells, and the score.

        If a job's joined row count exceeds 38 digits, ``duplicates_removed`` is null and ``count_overflowed`` is true.
        """
        input_stats = self.files.groupBy("job_id").agg(
            F.expr("sum(input_rows) AS input_rows"),
            F.expr("sum(exact_duplicates) AS exact_duplicates"),
            *rejection_total_aggs(),
        )
        factors = self._job_digests.groupBy("job_id", KEY, "distinct_rows").count()
        rows_per_key = factors.groupBy("job_id", KEY).agg(
            exact_product("distinct_rows", times="count").alias("merged_rows")
        )
        rows_per_job = rows_per_key.groupBy("job_id").agg(
            exact_sum("merged_rows").alias("merged_rows")
        )
        job_stats = self._judged(input_stats, datasets, rows_per_job).selectExpr(
            "*", f"{MISSING_ATTRIBUTE_COUNT_SQL} AS missing_cells"
        )
        return score_harmonized(job_stats).selectExpr(
            "job_id",
            "input_rows",
            "row_count AS output_rows",
            "try_add(if(row_count = 0, 0, merged_rows), exact_duplicates - row_count) AS duplicates_removed",
            "row_count > 0 AND merged_rows IS NULL AS count_overflowed",
            "conversion_errors",
            "range_violations",
            "missing_cells AS missing_after",
            *score_select_exprs("after"),
            "validation_status",
            "failed_checks",
            "checks",
        )

    @staticmethod
    def _judged(
        runnable_jobs: DataFrame, datasets: DataFrame, *extra_stats: DataFrame
    ) -> DataFrame:
        validation_stats = compute_validation_stats(datasets, ["job_id"])
        job_stats = full_outer_join(
            [runnable_jobs, validation_stats, *extra_stats], ["job_id"]
        )
        # A job whose files contain no country names has no rows. Validate it as an empty dataset with valid types.
        return judge(
            job_stats.fillna(0, validation_stats.columns).fillna(
                True, validation_stats.columns
            )
        )
