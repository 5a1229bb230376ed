"""Streaming jobs for the bulletin feed. They apply the same cleaning logic as the batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from accordant.config import DEFAULTS, KEEP_FIRST_ROW, MEAN_IMPUTATIONS, Config
from accordant.dataflow.frames import compute_once
from accordant.errors import ConfigError
from accordant.functions.columns import sql_list
from accordant.functions.ratios import exceeds_percent
from accordant.functions.years import utc_date
from accordant.operators import lineage
from accordant.operators.aliases import AliasLookup, with_label_key
from accordant.operators.cleaning import (
    MISSING,
    REJECTED_OUTCOMES,
    cell_lineage_columns,
    count_cells_with_outcomes,
    clean_staged_rows,
    rejection_count_aggs,
)
from accordant.operators.imputation import impute_missing_values
from accordant.operators.mapping import map_columns, stage_sources
from accordant.schema import ATTRIBUTES, CANONICAL_COLUMNS, KEY, METRICS, YEAR
from accordant.sources.stored_table import StoredTable
from accordant.sources.tables import BULLETINS, as_source
from accordant.streaming.job import StreamingJob, UpsertingJob, cached

LATE_AFTER_HOURS = 24


class BulletinJob(StreamingJob):
    """Base class for jobs that resolve bulletin labels against a static entity list."""

    feed_table = BULLETINS

    def __init__(
        self,
        entities: DataFrame,
        folder: str,
        inbox: str | None = None,
        config: Config = DEFAULTS,
    ):
        if config.missing_imputation in MEAN_IMPUTATIONS:
            raise ConfigError(
                "A mean changes with every batch, so a stream cannot fill it in"
            )
        super().__init__(entities.sparkSession, folder, inbox)
        self.lookup = AliasLookup.of(entities)
        self.config = config

    def cleaned(self, stream_df: DataFrame) -> DataFrame:
        source = as_source(BULLETINS, stream_df)
        lookup = self.lookup
        strict = self.config.strict_roles
        if not lookup.known.is_small:
            lookup = lookup.expecting(
                with_label_key(self.arrived(), map_columns(source, strict)[KEY])
            )
        return impute_missing_values(
            clean_staged_rows(stage_sources([source], strict), lookup, self.config),
            self.config,
        )

    def precedence(self, column: str) -> str:
        """Return the SQL sort key that ranks bulletins for ``column`` under the conflict policy; null if ineligible."""
        return (
            "row_id"
            if self.config.conflict_policy == KEEP_FIRST_ROW
            else f"if({column} IS NULL, NULL, row_id)"
        )


class CleanBulletins(BulletinJob):
    """Appends each cleaned bulletin to ``rows`` and its rejected cells to ``lineage``."""

    @property
    def rows(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/rows")

    @property
    def lineage(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/lineage")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        cleaned_df = self.cleaned(stream_df).withColumn(
            "rejected_cells", count_cells_with_outcomes(*REJECTED_OUTCOMES)
        )
        return cleaned_df.writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        return self.rows.read()

    def _append(self, cleaned_df: DataFrame, batch_id: int) -> None:
        columns = [
            "row_id",
            "provider",
            "received_at",
            *CANONICAL_COLUMNS,
            "resolved",
            "rejected_cells",
        ]
        raw_cells_sql = ", ".join(
            column for metric in METRICS for column in cell_lineage_columns(metric)
        )
        rejections_sql = f"if(rejected_cells > 0, struct(source, {raw_cells_sql}), NULL) AS rejections"
        with cached(cleaned_df.selectExpr(*columns, rejections_sql)) as batch_df:
            self.rows.add(batch_df.selectExpr(*columns), str(batch_id))
            rejected_df = batch_df.filter("rejected_cells > 0").selectExpr(
                *columns, "rejections.*"
            )
            events_df = lineage.build_cell_events(
                rejected_df, ["source"], METRICS
            ).filter(f"kind IN ({sql_list(REJECTED_OUTCOMES)})")
            self.lineage.add(events_df, str(batch_id))


class DistinctBulletins(BulletinJob, UpsertingJob):
    """Deduplicates cleaned bulletins, no matter how far apart the duplicates arrive.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines
    them map-side. A row is new if its first and last batch timestamps match. That check only avoids redundant writes:
    the table is keyed on the row's values, so it has no duplicates even if two batches share a timestamp.
    """

    keys = (*CANONICAL_COLUMNS, "footnote")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
        cleaned_df = self.cleaned(stream_df).withColumns(
            {"footnote": F.col("extras")[0], "batch_time": F.current_timestamp()}
        )
        distinct_df = cleaned_df.groupBy(*self.keys).agg(
            F.expr("min(row_id) AS row_id"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        return distinct_df.filter("is_new").selectExpr("row_id", *self.keys)


class HarmonizedCountries(BulletinJob, UpsertingJob):
    """Maintains one row per country. A late-arriving bulletin with a lower ``row_id`` overrides stored values."""

    keys = (KEY,)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        first_value_aggs = [
            F.expr(f"min_by({name}, {self.precedence(name)}) AS {name}")
            for name in ATTRIBUTES
        ]
        by_country = self.cleaned(stream_df).groupBy(KEY)
        return by_country.agg(
            *first_value_aggs,
            F.expr("count(*) AS row_count"),
            F.expr("min(row_id) AS first_row_id"),
        )


class DailyQuality(BulletinJob, UpsertingJob):
    """Counts rows and defects per provider and UTC publication date, setting ``alert`` above the quality gate limits."""

    keys = ("provider", "report_day")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        report_day = utc_date(F.coalesce("published_at", "received_at")).alias(
            "report_day"
        )
        delay_micros_sql = "unix_micros(received_at) - unix_micros(published_at)"
        daily_stats = self.cleaned(stream_df).groupBy("provider", report_day)
        daily_stats = daily_stats.agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"count_if({delay_micros_sql} > {LATE_AFTER_HOURS} * 3600 * 1000000L) AS late_rows"
            ),
            F.expr("count_if(NOT resolved) AS unresolved_rows"),
            F.sum(count_cells_with_outcomes(MISSING)).alias("missing_cells"),
            *rejection_count_aggs(),
        )
        thresholds = self.config.thresholds
        row_count = F.col("row_count")
        bad_cell_count = F.expr("missing_cells + conversion_errors + range_violations")
        unresolved_alert = exceeds_percent(
            F.col("unresolved_rows"),
            row_count,
            thresholds.maximum_unresolved_country_percentage,
        )
        missing_alert = exceeds_percent(
            bad_cell_count,
            row_count * len(METRICS),
            thresholds.maximum_missing_percentage,
        )
        return daily_stats.withColumn("alert", unresolved_alert | missing_alert)


class ConflictAlerts(BulletinJob, UpsertingJob):
    """Maintains an alert for each resolved country, year and metric once two bulletins report different values."""

    keys = (KEY, YEAR, "field")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        cleaned_df = compute_once(
            self.cleaned(stream_df),
            has_subject=F.expr(f"resolved AND {YEAR} IS NOT NULL"),
        )
        stats_sql = ", ".join(
            f"struct('{metric}' AS field, count({metric}) AS report_count, "
            f"min({metric}) AS min_value, max({metric}) AS max_value, "
            f"min_by({metric}, {self.precedence(metric)}) AS selected_value, "
            f"min_by(provider, {self.precedence(metric)}) AS selected_provider)"
            for metric in METRICS
        )
        stats_df = (
            cleaned_df.filter("has_subject")
            .groupBy(KEY, YEAR)
            .agg(F.expr(f"array({stats_sql}) AS figures"))
        )
        return stats_df.selectExpr(KEY, YEAR, "inline_outer(figures)").filter(
            "min_value != max_value"
        )
