"""Per-job audit logs: merge conflicts and cell-level lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import union_by_name
from accordant.dataflow.storage import spool
from accordant.functions.columns import sql_list
from accordant.operators import lineage
from accordant.operators.cleaning import CONVERSION_ERROR
from accordant.operators.conflicts import merged_rivals
from accordant.operators.imputation import fill_nulls
from accordant.operators.merge import named
from accordant.plans.jobs import (
    FILL_COLUMNS,
    with_sequential_priority,
    join_rows_to_jobs,
)
from accordant.schema import CANONICAL_COLUMNS, KEY, ROLES, YEAR
from accordant.sources.shards import (
    repartition_by_shard,
    write_sharded,
    write_presharded,
)

_ORIGIN_COLUMNS = ["job_id", "source_id"]


class JobLogs:
    """Conflict and lineage logs for the jobs in ``job_files``, using each job's own policies.

    Args:
        job_files: files in the schema of :attr:`JobHarmonization.files`.
        file_rows: the materialized, cleaned upload rows.

    Attributes:
        conflicts: one row per conflicting value of a field among a job's merged rows.
    """

    def __init__(self, job_files: DataFrame, file_rows: DataFrame):
        option_exprs = ("conflict_policy AS policy", "priority", *FILL_COLUMNS.values())
        job_rows = join_rows_to_jobs(
            file_rows, with_sequential_priority(job_files), *option_exprs
        )
        self._rows = fill_nulls(
            job_rows,
            {field: F.col(fill_column) for field, fill_column in FILL_COLUMNS.items()},
        )
        self._values = spool(
            self._rows.select(
                *_ORIGIN_COLUMNS,
                "policy",
                "priority",
                "row_id",
                *CANONICAL_COLUMNS,
                "extras",
            )
        )
        conflicting_values = merged_rivals(
            named(self._values), ["job_id", "policy", KEY], F.col("policy")
        )
        self.conflicts = conflicting_values.select(
            "job_id", KEY, "field", "value_number", "value", "policy", "selected_value"
        )

    def lineage(self) -> DataFrame:
        """Return lineage events for renamed, changed, rejected or imputed cells, and for duplicates and conflicts.

        An unparseable year is treated as a missing value here, not as a conversion error.
        """
        cell_events = lineage.build_cell_events(
            repartition_by_shard(self._rows, "job_id"),
            [*_ORIGIN_COLUMNS, KEY, "numerals"],
        )
        numeric_text_sql = (
            f"get(numerals, int(array_position(array({sql_list(ROLES)}), field)) - 1)"
        )
        original_text = F.expr(
            f"if(kind = '{lineage.MISSING_VALUE}', NULL, coalesce(original_text, {numeric_text_sql}))"
        )
        events = [
            cell_events.filter(
                f"field != '{YEAR}' OR kind != '{CONVERSION_ERROR}'"
            ).withColumn("original_text", original_text),
            repartition_by_shard(
                lineage.build_duplicate_events(self._values, _ORIGIN_COLUMNS), "job_id"
            ),
            lineage.build_conflict_events(
                repartition_by_shard(
                    self.conflicts.filter("value_number = 1"), "job_id"
                ),
                ["job_id"],
            ),
        ]
        detail_columns = (
            "field",
            "kind",
            "source_column",
            "original_text",
            "new_number",
            "reason",
        )
        return union_by_name(events).selectExpr(
            *_ORIGIN_COLUMNS, "row_id AS row_index", KEY, *detail_columns
        )

    def write_conflicts(self, path: str) -> DataFrame:
        """Write and return the conflicts table, sharded by job. :meth:`lineage` then reads conflicts from it."""
        self.conflicts = write_sharded(self.conflicts, path, "job_id")
        return self.conflicts

    def write_lineage(self, path: str) -> DataFrame:
        """Write and return the lineage table, sharded by job. Rows are repartitioned before expanding into events."""
        return write_presharded(self.lineage(), path, "job_id")
