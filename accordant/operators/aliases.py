"""Entity resolution: match labels to known entities by name, alias or code.

An entity table has the columns ``entity_id``, ``canonical_name``, ``iso_alpha2``, ``iso_alpha3`` and
``aliases``. A lookup key shared by several entities resolves to the lowest ``entity_id``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.joins import Dimension, skew_aware_join
from accordant.dataflow.limits import MAX_FREQUENT_LABELS
from accordant.dataflow.storage import checkpoint, materialize_with_metrics
from accordant.functions.labels import label_key
from accordant.schema import ISO_CODE_COLUMNS, KEY

_ALL_NAMES_SQL = "concat(array(canonical_name), coalesce(aliases, array()))"
_MAX_FREQUENT_ENTRY_LENGTH = 256


def with_label_key(df: DataFrame, label_column: str) -> DataFrame:
    """Add the ``label_key`` join key derived from ``label_column``."""
    return df.withColumn("label_key", label_key(F.col(label_column)))


def _build_candidate_keys(entities: DataFrame, labels_sql: str) -> DataFrame:
    exploded = entities.selectExpr(
        "entity_id",
        f"upper(canonical_name) AS {KEY}",
        *[f"upper(nullif({code}, '')) AS {code}" for code in ISO_CODE_COLUMNS],
        f"posexplode({labels_sql}) AS (position, spelling)",
    )
    return with_label_key(exploded.filter("spelling IS NOT NULL"), "spelling")


def explode_name_keys(entities: DataFrame) -> DataFrame:
    """Return one row per entity name or alias with its ``label_key``; ``own_name`` flags the canonical name."""
    return _build_candidate_keys(entities, _ALL_NAMES_SQL).selectExpr(
        "entity_id", KEY, "label_key", "position = 0 AS own_name"
    )


def build_lookup_table(entities: DataFrame) -> DataFrame:
    """Return one row per distinct ``label_key`` with the entity it resolves to."""
    codes_sql = ", ".join(f"nullif({code}, '')" for code in ISO_CODE_COLUMNS)
    candidates = _build_candidate_keys(
        entities, f"concat({_ALL_NAMES_SQL}, array({codes_sql}))"
    )
    winner = F.expr(
        f"min(struct(entity_id, {KEY}, {', '.join(ISO_CODE_COLUMNS)})) AS winner"
    )
    return candidates.groupBy("label_key").agg(winner).select("label_key", "winner.*")


def find_alias_collisions(entities: DataFrame) -> DataFrame:
    """Return the names and aliases that are shadowed because their key resolves to a lower ``entity_id``."""
    name_keys = (
        explode_name_keys(entities)
        .groupBy("entity_id", "label_key")
        .agg(F.expr("bool_or(own_name) AS own_name"))
    )
    winners = build_lookup_table(entities).selectExpr(
        "label_key", "entity_id AS winner_id", f"{KEY} AS winner_name"
    )
    return (
        skew_aware_join(name_keys, winners, ["label_key"], "left")
        .filter("entity_id != winner_id")
        .select("entity_id", "label_key", "winner_id", "winner_name", "own_name")
    )


@dataclass(frozen=True)
class AliasLookup:
    """An entity lookup table, built and sized once for reuse across joins.

    Attributes:
        frequent: lookup entries for the labels that are expected to be frequent; see :meth:`expecting`.
    """

    known: Dimension
    frequent: DataFrame | None = None

    @classmethod
    def of(cls, entities: DataFrame) -> "AliasLookup":
        return cls(Dimension(build_lookup_table(entities), ["label_key"]))

    def expecting(self, sample: DataFrame) -> "AliasLookup":
        """Return a lookup tuned for data, such as a stream, with a ``label_key`` distribution similar to ``sample``.

        A label is frequent if its share is at least ``1 / MAX_FREQUENT_LABELS``. At most ``MAX_FREQUENT_LABELS``
        labels can qualify, which bounds the broadcast size.
        """
        counts = sample.filter("label_key IS NOT NULL").groupBy("label_key").count()
        counts, metrics = materialize_with_metrics(
            counts, F.expr("coalesce(sum(count), 0) AS labels")
        )
        frequent = counts.filter(
            F.col("count") * MAX_FREQUENT_LABELS.of(sample.sparkSession)
            >= metrics["labels"]
        )
        entries = frequent.selectExpr("label_key", "true AS _is_frequent").join(
            self.known.rows, "label_key", "left"
        )
        is_short = (
            F.octet_length(F.concat_ws("", "label_key", KEY, *ISO_CODE_COLUMNS))
            <= _MAX_FREQUENT_ENTRY_LENGTH
        )
        return replace(self, frequent=checkpoint(entries.filter(is_short)))

    def resolve(
        self, df: DataFrame, label_column: str, apart_by: Sequence[str] = ()
    ) -> DataFrame:
        """Look up ``label_column`` and add ``label_key``, ``country_name``, the ISO codes and ``resolved``.

        An unmatched label falls back to its upper-cased key, so its variants still match each other. A null label gets
        an empty name. If the lookup is too large to broadcast, ``df`` is sampled for hot keys and then shuffled, so it
        should be materialized or cheap to recompute. With ``frequent`` entries, only rows with other labels are
        shuffled.
        """
        if self.known.is_small or self.frequent is None:
            return _with_resolved_name(
                self.known.look_up(
                    df,
                    "left",
                    apart_by=apart_by,
                    label_key=label_key(F.col(label_column)),
                )
            )
        df = with_label_key(df, label_column)
        joined = df.join(F.broadcast(self.frequent), "label_key", "left")
        is_rare = F.expr("label_key IS NOT NULL AND _is_frequent IS NULL")
        rare_rows = (
            joined.filter(is_rare)
            .select(df.columns)
            .join(self.known.rows.hint("merge"), "label_key", "left")
        )
        return _with_resolved_name(
            joined.filter(~is_rare).drop("_is_frequent").unionByName(rare_rows)
        )

    def resolve_tallies(self, aggregates: DataFrame) -> DataFrame:
        """Like :meth:`resolve`, for data already aggregated by ``label_key``. The input is computed only once."""
        return _with_resolved_name(
            self.known.look_up(
                aggregates if self.known.is_small else checkpoint(aggregates), "left"
            )
        )


def _with_resolved_name(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        f"* EXCEPT (entity_id, {KEY})",
        f"coalesce({KEY}, upper(label_key), '') AS {KEY}",
        "entity_id IS NOT NULL AS resolved",
    )
