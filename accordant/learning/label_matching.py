"""Fuzzy matching of reworded, abbreviated or transliterated labels to entities, trained on known aliases.

Each pair of an alias and its entity's name is a training example. The matcher learns:

* *transliterations* that map characters, such as Cyrillic or accented letters, to ASCII;
* *stop words* that can be added or removed without changing the meaning, such as "Territory of" or "Terr.";
* the match probability, given the similarity of two labels after transliteration and stop word removal.

A label's *core* is its normalized form after those two steps. A name or alias is a candidate for a label if their
cores are within a small edit distance, or if the label is an acronym or truncation of it. All candidates are
generated with equi-joins, which avoids comparing each label with every key.
"""

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import union_by_name
from accordant.dataflow.joins import Dimension, skew_aware_join, many_to_many_join
from accordant.dataflow.storage import checkpoint
from accordant.operators.aliases import explode_name_keys
from accordant.operators.similarity import LONG_TEXT_THRESHOLD, edit_distance_join
from accordant.schema import KEY
from accordant.session import run_concurrently

# Matching cores must share a minimum number of characters, so short cores are allowed fewer edits, or none.
_MAX_EDIT_DISTANCE = 2
_MIN_SHARED_CHARS = 4
# Minimum length of a truncated word.
_WORD_PREFIX_LENGTH = 3
_MIN_EXAMPLES = 3
_NUM_FOLDS = 5

# Distance features for a label and a candidate, with the default weights used when there is too little training data.
_FEATURES = {
    "distance": -1.0,
    "distance / greatest(length(core), 1)": -5.0,
    "levenshtein(spelling, known_spelling) / greatest(length(spelling), length(known_spelling), 1)": -1.0,
    "ln(entities)": -2.0,
    "kind = 'initials'": -1.5,
    "kind IN ('stubs', 'prefix')": -1.0,
}
_PRIOR_INTERCEPT = 3.0


def _word_prefixes_sql(words: str, length: int, separator: str) -> str:
    return f"if(size({words}) > 1, array_join(transform({words}, word -> left(word, {length})), '{separator}'), NULL)"


# Blocking keys: the forms used to index known names and aliases, and the forms used to look up a label.
_WORD_PREFIXES = _word_prefixes_sql("words", _WORD_PREFIX_LENGTH, " ")
_PREFIXES = f"""
    transform(sequence({_MIN_SHARED_CHARS}, greatest(least(length(core), {LONG_TEXT_THRESHOLD}), {_MIN_SHARED_CHARS})),
        letters -> ('prefix', if(letters < length(core), left(core, letters), NULL)))"""
_KNOWN_FORMS = f"""
    concat(array(('core', string(core)), ('stubs', {_WORD_PREFIXES}), ('initials', {_word_prefixes_sql("words", 1, "")}),
        ('initials', {_word_prefixes_sql("split(spelling, ' ')", 1, "")})), {_PREFIXES})"""
_SHORT_FORMS = f"array(('stubs', {_WORD_PREFIXES}), ('initials', replace(spelling, ' ')), ('prefix', string(core)))"


def build_alias_examples(entities_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entity names, and the aliases that differ from them, each paired with its entity's ``name_key``."""
    keys_df = checkpoint(
        explode_name_keys(entities_df).filter("label_key != ''").distinct()
    )
    names_df = keys_df.filter("own_name").drop("own_name")
    name_keys_df = names_df.selectExpr("entity_id", "label_key AS name_key")
    pairs_df = skew_aware_join(
        keys_df.filter("NOT own_name"), name_keys_df, ["entity_id"]
    )
    return names_df, checkpoint(
        pairs_df.filter("label_key != name_key").drop("own_name")
    )


@dataclass(frozen=True)
class LabelMatcher:
    """Learned transliterations (``letters``), stop words (``fillers``) and a logistic model over ``_FEATURES``."""

    letters: dict[str, str]
    fillers: Dimension
    intercept: float = _PRIOR_INTERCEPT
    weights: tuple[float, ...] = tuple(_FEATURES.values())

    @classmethod
    def learn_rewriting(cls, aliases_df: DataFrame) -> "LabelMatcher":
        transliterations = _learn_transliterations(aliases_df)
        return cls(transliterations, _learn_stop_words(aliases_df, transliterations))

    def calibrated(self, candidates_df: DataFrame) -> "LabelMatcher":
        """Return a matcher with weights fitted to materialized candidates labeled by ``is_match``."""
        num_positive, num_negative = candidates_df.selectExpr(
            "count_if(is_match)", "count_if(NOT is_match)"
        ).first()
        if min(num_positive, num_negative) < _MIN_EXAMPLES:
            return self
        vector = array_to_vector(F.col("features")).alias("features")
        train_df = candidates_df.select(vector, F.expr("double(is_match) AS label"))
        model = LogisticRegression(regParam=0.05, maxIter=10).fit(train_df)
        return replace(
            self,
            intercept=model.intercept,
            weights=tuple(map(float, model.coefficients)),
        )

    def candidates(self, labels_df: DataFrame, known_df: DataFrame) -> DataFrame:
        """Generate candidate entities from ``known_df``, with ``features``, for each distinct ``label_key``.

        A blocking key shared by several entities resolves to the lowest ``entity_id``, as a shared alias does.
        """
        probes_df, blocking_index = run_concurrently(
            labels_df.sparkSession,
            lambda: checkpoint(
                self._with_cores(labels_df.select("label_key").distinct())
            ),
            lambda: Dimension(self._by_form(known_df), ["kind", "form"]),
        )
        cores_df = probes_df.selectExpr("core AS probe").distinct()
        targets_df = blocking_index.rows.filter("kind = 'core'").selectExpr(
            "form AS target"
        )
        fuzzy_df = edit_distance_join(
            cores_df, targets_df, _MAX_EDIT_DISTANCE, _MIN_SHARED_CHARS
        )
        fuzzy_df = fuzzy_df.selectExpr(
            "probe AS core", "'core' AS kind", "target AS form", "distance"
        )
        abbreviations_df = probes_df.selectExpr(
            "*", f"inline({_SHORT_FORMS}) AS (kind, form)", "0 AS distance"
        )
        pairs_df = blocking_index.join(
            many_to_many_join(probes_df, fuzzy_df, ["core"]).unionByName(
                abbreviations_df
            ),
            costly=True,
        )
        features_sql = f"array({', '.join(f'double({feature})' for feature in _FEATURES)}) AS features"
        return pairs_df.selectExpr(
            "label_key", "entity_id", KEY, "matched_key", features_sql
        )

    def best(self, candidates_df: DataFrame) -> DataFrame:
        """Return the highest-scoring candidate for each label, with a ``confidence`` between 0 and 1."""
        logit = self.intercept + sum(
            F.get("features", index) * weight
            for index, weight in enumerate(self.weights)
        )
        scored_df = candidates_df.withColumn("confidence", 1 / (1 + F.exp(-logit)))
        best_match = F.expr(
            f"min(struct(-confidence AS doubt, entity_id, {KEY}, matched_key, confidence)) AS best"
        )
        return (
            scored_df.groupBy("label_key")
            .agg(best_match)
            .select("label_key", "best.*")
            .drop("doubt")
        )

    def _with_cores(self, keys_df: DataFrame) -> DataFrame:
        """Add the transliterated ``spelling``, its ``words`` without stop words, and their concatenation ``core``."""
        words = keys_df.withColumn(
            "spelling", _transliterate("label_key", self.letters)
        )
        words = words.selectExpr(
            "*", "posexplode(split(spelling, ' ')) AS (place, word)"
        )
        flagged_df = self.fillers.join(words, "left")
        content_words_sql = (
            "sort_array(collect_list(if(is_filler, NULL, struct(place, word)))).word"
        )
        words = F.expr(
            f"if(size({content_words_sql}) > 0, {content_words_sql}, split(spelling, ' ')) AS words"
        )
        return (
            flagged_df.groupBy(*keys_df.columns, "spelling")
            .agg(words)
            .withColumn("core", F.array_join("words", ""))
        )

    def _by_form(self, known_df: DataFrame) -> DataFrame:
        first_entity_sql = f"min(struct(entity_id, {KEY}, label_key AS matched_key, spelling AS known_spelling)) AS first"
        cores_df = self._with_cores(known_df.select("label_key", "entity_id", KEY))
        forms_df = cores_df.selectExpr(
            "*", f"inline({_KNOWN_FORMS}) AS (kind, form)"
        ).filter("form IS NOT NULL")
        index_df = forms_df.groupBy("kind", "form").agg(
            F.expr(first_entity_sql), F.expr("count(DISTINCT entity_id) AS entities")
        )
        return index_df.select("kind", "form", "entities", "first.*")


def _transliterate(column: str, transliterations: dict[str, str]) -> Column:
    return F.translate(
        column, "".join(transliterations), "".join(transliterations.values())
    )


def _learn_transliterations(aliases_df: DataFrame) -> dict[str, str]:
    """Map non-ASCII characters to ASCII by majority vote over aligned aliases and names of equal length.

    At most one row per Unicode character is collected to the driver.
    """
    aligned_df = aliases_df.filter("length(label_key) = length(name_key)").selectExpr(
        "inline(arrays_zip(split(label_key, ''), split(name_key, ''))) AS (one, other)"
    )
    pairs_df = aligned_df.selectExpr(
        "greatest(one, other) AS letter", "least(one, other) AS plain"
    )
    counts_df = (
        pairs_df.filter("octet_length(letter) > 1 AND octet_length(plain) = 1")
        .groupBy("letter", "plain")
        .count()
    )
    most_frequent_df = counts_df.groupBy("letter").agg(
        F.expr("max_by(plain, count) AS plain"),
        F.expr("max(count) / sum(count) AS share"),
    )
    return dict(
        most_frequent_df.filter("share > 0.5").select("letter", "plain").collect()
    )


def _learn_stop_words(
    aliases_df: DataFrame, transliterations: dict[str, str]
) -> Dimension:
    """Find words that appear on only one side of an overlapping alias/name pair for several entities."""
    tokenized_df = aliases_df.select(
        "entity_id",
        F.split(_transliterate("label_key", transliterations), " ").alias("alias"),
        F.split(_transliterate("name_key", transliterations), " ").alias("name"),
    )
    unmatched_words_df = tokenized_df.filter("arrays_overlap(alias, name)").selectExpr(
        "entity_id",
        "explode(array_except(array_union(alias, name), array_intersect(alias, name))) AS word",
    )
    counts_df = unmatched_words_df.groupBy("word").agg(
        F.expr("count(DISTINCT entity_id) AS entities")
    )
    return Dimension(
        counts_df.filter(f"entities >= {_MIN_EXAMPLES}").selectExpr(
            "word", "true AS is_filler"
        ),
        ["word"],
    )


def propose_matches(
    labels_df: DataFrame, entities_df: DataFrame
) -> tuple[DataFrame, dict]:
    """Return the most likely entity for each label, and evaluation metrics on held-out aliases.

    Labels with no candidates get a null entity and confidence 0. For evaluation, entities are split into five folds
    and the aliases of two are held out as unknown labels: one fold to fit the weights, the other to test them. The
    final matcher is refitted on all of these examples and uses every name and alias.
    """
    names_df, aliases_df = build_alias_examples(entities_df)
    aliases_df = aliases_df.withColumn(
        "fold", F.pmod(F.xxhash64("entity_id"), F.lit(_NUM_FOLDS))
    )
    train_df = aliases_df.filter("fold > 1")
    holdout_df = aliases_df.filter("fold <= 1").selectExpr(
        "label_key", "entity_id AS meant", "fold"
    )
    labels_df = checkpoint(labels_df)

    def fit_and_search(
        examples_df: DataFrame, queries_df: DataFrame
    ) -> tuple[LabelMatcher, DataFrame]:
        matcher = LabelMatcher.learn_rewriting(examples_df)
        return matcher, checkpoint(
            matcher.candidates(queries_df, union_by_name([names_df, examples_df]))
        )

    (eval_matcher, eval_candidates_df), (matcher, candidates_df) = run_concurrently(
        labels_df.sparkSession,
        lambda: fit_and_search(train_df, holdout_df),
        lambda: fit_and_search(aliases_df, labels_df),
    )
    examples_df = many_to_many_join(holdout_df, eval_candidates_df, ["label_key"])
    examples_df = checkpoint(
        examples_df.selectExpr("features", "entity_id = meant AS is_match", "fold")
    )
    predictions_df = eval_matcher.calibrated(examples_df.filter("fold = 1")).best(
        eval_candidates_df
    )
    metrics_df = skew_aware_join(
        holdout_df.filter("fold = 0"), predictions_df, ["label_key"], "left"
    ).selectExpr(
        "count(*) AS held_out_aliases",
        "count(entity_id) AS matched",
        "avg(int(entity_id <=> meant)) AS accuracy",
    )
    matches_df = labels_df.join(
        matcher.calibrated(examples_df).best(candidates_df), "label_key", "left"
    )
    return matches_df.fillna(0, ["confidence"]), metrics_df.first().asDict()
