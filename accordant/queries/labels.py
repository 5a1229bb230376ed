"""Entity resolution queries for aliases and unresolved labels."""

from pyspark.sql import DataFrame, SparkSession

from accordant.dataflow.storage import checkpoint
from accordant.operators import aliases
from accordant.plans import curation
from accordant.queries import inputs
from accordant.sources.tables import read_sources


def build_alias_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup table that maps normalized names, aliases and codes to entities."""
    return aliases.build_lookup_table(inputs.entities(spark, folder))


def alias_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find names and aliases that are ignored because they already map to an earlier entity."""
    return aliases.find_alias_collisions(inputs.entities(spark, folder))


def group_overlapping_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Group entities connected by shared names or aliases, so related collisions can be resolved together."""
    return curation.group_entities(inputs.entities(spark, folder))


def unresolved_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each unresolved label with its counts, most common spelling and frequency rank."""
    ranked = curation.rank_by_frequency(inputs.load_unresolved_labels(spark, folder))
    return ranked.selectExpr(
        "label_key",
        "row_count",
        "spellings",
        "source_count",
        "top_spelling",
        "frequency_rank",
    )


def frequent_unresolved_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top candidates for new aliases: labels that each account for over 1 percent of unresolved rows."""
    frequent_labels = curation.filter_frequent_labels(
        inputs.load_unresolved_labels(spark, folder)
    )
    return frequent_labels.withColumnRenamed("row_count", "row_estimate")


def suggest_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a known entity within an edit distance of 2 for each misspelled label."""
    lookup = checkpoint(build_alias_lookup(spark, folder))
    return curation.suggest_aliases(
        curation.summarize_unresolved_labels(read_sources(spark, folder), lookup),
        lookup,
    )


def cluster_unresolved_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster unresolved labels transitively connected by single edits, so each cluster can become one new entity."""
    return curation.cluster_labels(inputs.load_unresolved_labels(spark, folder))
