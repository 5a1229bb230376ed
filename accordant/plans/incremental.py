"""Update a harmonized dataset incrementally as batches arrive, producing the same result as a full rebuild."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accordant.config import KEEP_FIRST_NON_NULL, MEAN_IMPUTATIONS
from accordant.dataflow.storage import checkpoint
from accordant.errors import ConfigError
from accordant.functions.years import utc_quarter
from accordant.operators.merge import (
    merge_digests,
    build_source_digests,
    nullify_placeholder_name,
    resolve_source_conflicts,
)
from accordant.plans.harmonization import Harmonization
from accordant.schema import KEY
from accordant.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# Batch name for the non-feed sources.
BASE_BATCH = "base"

_TOTAL_ROWS_SQL = "coalesce(sum(row_count), 0)"
_DIGEST_KEYS = [KEY, "source", "priority"]
_LAST_RECEIVED_SQL = "max(last_received_at) AS last_received_at"


class IncrementalDataset:
    """A dataset backed by a stored table with one digest per source and country.

    Each digest tracks which row its values came from, so late-arriving rows merge in the correct order
    without reprocessing earlier batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _DIGEST_KEYS)

    def merge(self, run: Harmonization) -> None:
        """Upsert the new rows of a run. One of its sources must be a feed with a ``received_at`` passthrough column.

        The first batch loads the non-feed sources. Later merges scan only feed rows past the high-water mark.
        These are aggregated in one pass, then upserted as one batch per calendar quarter, oldest first. If row
        counts show that any other rows were added or removed, the table is rebuilt to prevent data loss.
        """
        if run.config.missing_imputation in MEAN_IMPUTATIONS:
            raise ConfigError(
                "A mean changes with every batch, so it cannot be filled in incrementally"
            )
        digests = self._new_digests(run) if self.table.exists() else None
        if digests is None:
            digests = _build_batch_digests(run, F.lit(True))
            self.table.replace(
                digests.filter("batch IS NULL").drop("batch"), self._label(BASE_BATCH)
            )
        for (batch,) in sorted(digests.select("batch").dropna().distinct().collect()):
            self._upsert(batch, digests.filter(F.col("batch") == batch).drop("batch"))

    def read(self, feed_name: str, policy: str = KEEP_FIRST_NON_NULL) -> DataFrame:
        """Return the dataset with each country's ``last_received_at`` and ``feed_rows`` count from ``feed_name``."""
        feed_rows = F.sum(
            F.when(F.col("source") == feed_name, F.col("row_count")).otherwise(0)
        ).alias("feed_rows")
        return nullify_placeholder_name(
            resolve_source_conflicts(
                self.table.read(),
                [KEY],
                policy,
                [feed_rows, F.expr(_LAST_RECEIVED_SQL)],
            )
        )

    def _new_digests(self, run: Harmonization) -> DataFrame | None:
        """Return digests of rows past the high-water mark, or None if stored plus new rows don't match the input count."""
        merged_row_count, high_water_mark = (
            self.table.read()
            .selectExpr(_TOTAL_ROWS_SQL, "unix_micros(max(last_received_at))")
            .first()
        )
        is_new = (
            F.isnotnull("received_at")
            if high_water_mark is None
            else F.expr(f"received_at > timestamp_micros({high_water_mark})")
        )
        digests = _build_batch_digests(run, is_new)
        if (
            merged_row_count + digests.selectExpr(_TOTAL_ROWS_SQL).first()[0]
            == run.staged.count()
        ):
            return digests
        log.warning(
            "Rows have changed behind what %s has merged, so it is rebuilt",
            self.table.path,
        )
        return None

    def _upsert(self, batch: str, digests: DataFrame) -> None:
        combined_digests = digests.unionByName(self.table.read(only=digests))
        self.table.add(
            merge_digests(
                combined_digests, _DIGEST_KEYS, also=[F.expr(_LAST_RECEIVED_SQL)]
            ),
            self._label(batch),
        )

    def _label(self, batch: str) -> str:
        """Return the label to record a batch under, adding a ``+N`` suffix for subsequent writes to the same batch."""
        previous_write_count = sum(
            label.partition("+")[0] == batch for label in self.table.batches()
        )
        return f"{batch}+{previous_write_count}" if previous_write_count else batch


def _build_batch_digests(run: Harmonization, predicate: Column) -> DataFrame:
    """Build and checkpoint digests of rows matching ``predicate``, grouped by ``batch`` (null for non-feed rows)."""
    received_at = F.col("received_at")
    rows = run.figures.filter(predicate).withColumns(
        {"batch": utc_quarter(received_at), "last_received_at": received_at}
    )
    return checkpoint(
        build_source_digests(
            rows, run.lookup, ["batch", "source"], [F.expr(_LAST_RECEIVED_SQL)]
        )
    )
