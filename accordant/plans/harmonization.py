"""Harmonize sources that are already loaded as DataFrames."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.config import DEFAULTS, Config
from accordant.dataflow.frames import fill_missing_groups
from accordant.dataflow.storage import checkpoint, spool
from accordant.errors import ConfigError
from accordant.functions.roles import find_role
from accordant.operators.aliases import AliasLookup
from accordant.operators.cleaning import (
    parse_numeric_fields,
    rejection_count_aggs,
    rejection_total_aggs,
    row_rejection_counts,
    resolve_labels,
)
from accordant.operators.duplicates import drop_exact_duplicates
from accordant.operators.imputation import impute_missing_values
from accordant.operators.mapping import stage_with_layout
from accordant.operators.merge import (
    build_source_digests,
    nullify_placeholder_name,
    resolve_source_conflicts,
)
from accordant.operators.profiling import profile_sources
from accordant.operators.scoring import score_harmonized, score_raw_profiles
from accordant.operators.validation import (
    PASS,
    judge,
    compute_validation_stats,
    validate,
)
from accordant.schema import ATTRIBUTES, CANONICAL_COLUMNS, KEY
from accordant.session import run_concurrently
from accordant.sources.source import Source


def run_status(validation_status: str) -> str:
    """Return ``completed`` if validation passed and ``failed`` otherwise."""
    return "completed" if validation_status == PASS else "failed"


class Harmonization:
    """Clean and merge sources, given in descending priority order, into one row per country.

    Results are lazy DataFrames that each recompute the cleaning steps. Each reads and cleans only the columns
    it needs, which is cheaper than materializing every cleaned row.
    """

    def __init__(
        self, sources: Sequence[Source], entities: DataFrame, config: Config = DEFAULTS
    ):
        if not sources or len({source.name for source in sources}) < len(sources):
            raise ConfigError(
                "A run needs at least one source, and a name of its own for each"
            )
        self.sources = list(sources)
        self.config = config
        self.lookup, (self.staged, self._layout) = run_concurrently(
            entities.sparkSession,
            lambda: AliasLookup.of(entities),
            lambda: stage_with_layout(sources, config.strict_roles),
        )

    @cached_property
    def figures(self) -> DataFrame:
        """All source rows with parsed metrics and year, after imputation and before label resolution."""
        return impute_missing_values(
            parse_numeric_fields(self.staged, self.config), self.config
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All source rows with their canonical values, including resolved labels."""
        resolved = resolve_labels(self.figures, self.lookup)
        return (
            resolved
            if self.lookup.known.is_small
            else resolved.withColumns(self._layout)
        )

    def stored_rows(self) -> DataFrame:
        """Materialize :attr:`rows` for column-pruned reads, excluding label keys and passthrough columns."""
        passthrough_columns = [
            column for source in self.sources for column in source.carried
        ]
        return spool(
            self.rows.drop("label_key", *passthrough_columns, *self._layout)
        ).withColumns(self._layout)

    @property
    def source_names(self) -> list[str]:
        return [source.name for source in self.sources]

    @property
    def input_columns(self) -> list[str]:
        """The distinct raw column names, in order of first appearance."""
        return list(
            dict.fromkeys(
                column for source in self.sources for column in source.data_columns
            )
        )

    def distinct_rows(self) -> DataFrame:
        """Drop exact duplicates from each source's cleaned rows, counting rejected cells across all copies."""
        return drop_exact_duplicates(
            self.rows, ["source", "priority"], also=rejection_count_aggs()
        )

    def digests(self, per: Sequence[str] = ()) -> DataFrame:
        """Build per-source aggregates for the merge. Exact duplicates are kept, as they cannot affect merged values."""
        return build_source_digests(
            self.figures.withColumns(row_rejection_counts()),
            self.lookup,
            per,
            rejection_total_aggs(),
        )

    def merged(self, per: Sequence[str] = ()) -> DataFrame:
        """Return one row per name and ``per`` group, with its input ``row_count`` and rejected cell counts."""
        total_aggs = [F.expr("sum(row_count) AS row_count"), *rejection_total_aggs()]
        return resolve_source_conflicts(
            self.digests(per), [KEY, *per], self.config.conflict_policy, total_aggs
        )

    def dataset(self) -> DataFrame:
        """Return the harmonized dataset in the canonical schema."""
        return nullify_placeholder_name(self.merged().selectExpr(*CANONICAL_COLUMNS))

    def score(self) -> DataFrame:
        """Return the dataset's quality score as a single row, with deductions for missing and rejected cells."""
        missing_cells = F.expr(
            " + ".join(f"count_if({column} IS NULL)" for column in ATTRIBUTES)
        ).alias("missing_cells")
        return score_harmonized(
            self.merged()
            .agg(
                F.expr("count(*) AS row_count"), missing_cells, *rejection_total_aggs()
            )
            .fillna(0)
        )

    def checks(self) -> DataFrame:
        """Return the validation check results for the dataset."""
        return validate(self.dataset(), config=self.config)

    def source_profiles(self, stored_rows: DataFrame | None = None) -> DataFrame:
        """Profile each raw source, including empty ones. Pass materialized :attr:`rows` to avoid rereading sources."""
        expected_groups = [
            (source.name, priority, len(source.data_columns), self._has_label(source))
            for priority, source in enumerate(self.sources)
        ]
        profiles = profile_sources(
            self.staged if stored_rows is None else stored_rows, self.lookup, ["source"]
        )
        return fill_missing_groups(
            profiles,
            ["source", "priority", "column_count", "has_label"],
            expected_groups,
        )

    def source_scores(self, stored_rows: DataFrame | None = None) -> DataFrame:
        """Return :meth:`source_profiles` with each source's score and deductions."""
        return score_raw_profiles(self.source_profiles(stored_rows))

    def _has_label(self, source: Source) -> bool:
        return find_role(source.data_columns, KEY, self.config.strict_roles) is not None


def harmonize_table(
    df: DataFrame,
    entities: DataFrame,
    order_column: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Harmonize a single DataFrame and add a ``run_status`` column based on the validation result.

    If ``order_column`` is omitted, the current row order is used.
    """
    source = (
        Source("table", df, order_column)
        if order_column
        else Source.in_current_order("table", df)
    )
    dataset = checkpoint(Harmonization([source], entities, config).dataset())
    validation_result = (
        judge(compute_validation_stats(dataset, config=config), config)
        .select("validation_status")
        .first()
    )
    return dataset.withColumn(
        "run_status", F.lit(run_status(validation_result.validation_status))
    )
