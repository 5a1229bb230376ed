"""Extend an entity list with aliases for unresolved labels, then rerun harmonization.

::

    <output>/entities/         Parquet, the extended entity list, reusable in later runs
    <output>/added_aliases/    Parquet, each new alias with its entity, reason and resolved row count
    <output>/dataset/          CSV, sorted by country_name
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.config import DEFAULTS, Config
from accordant.dataflow.storage import checkpoint, write_table
from accordant.operators.aliases import build_lookup_table
from accordant.operators.merge import nullify_placeholder_name
from accordant.plans.curation import (
    find_safe_aliases,
    summarize_unresolved_labels,
    with_aliases,
)
from accordant.plans.harmonization import Harmonization
from accordant.schema import CANONICAL_COLUMNS, KEY
from accordant.sources.entities import iso_countries
from accordant.sources.sinks import write_sorted_csv
from accordant.sources.source import Source


def extend_and_harmonize(
    sources: Sequence[Source],
    output_dir: str,
    entities: DataFrame | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Extend the entity list and return the harmonized dataset, with newly resolved rows counted in ``gained_rows``.

    ``entities`` defaults to the ISO 3166 countries.
    """
    entities = (
        iso_countries(sources[0].rows.sparkSession) if entities is None else entities
    )
    lookup = checkpoint(build_lookup_table(entities))
    unresolved_labels = checkpoint(summarize_unresolved_labels(sources, lookup))
    new_aliases = find_safe_aliases(unresolved_labels, lookup).join(
        unresolved_labels.select("label_key", "row_count"), "label_key", "left"
    )
    new_aliases = write_table(
        new_aliases.fillna(0, ["row_count"]), f"{output_dir}/added_aliases"
    )
    extended_entities = write_table(
        with_aliases(entities, new_aliases), f"{output_dir}/entities"
    )

    newly_resolved_counts = new_aliases.groupBy(KEY).agg(
        F.expr("sum(row_count) AS gained_rows")
    )
    merged = (
        Harmonization(sources, extended_entities, config)
        .merged()
        .select(*CANONICAL_COLUMNS)
    )
    dataset = checkpoint(
        nullify_placeholder_name(
            merged.join(newly_resolved_counts, KEY, "left").fillna(0, ["gained_rows"])
        )
    )
    write_sorted_csv(dataset.select(*CANONICAL_COLUMNS), f"{output_dir}/dataset")
    return dataset
