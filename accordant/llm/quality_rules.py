"""Quality rules as a short-circuit cascade.

Each rule is profiled on a sample to measure its cost and selectivity. The rules are then ordered by rejections per
second, and each runs only on the texts that passed all earlier rules. The order affects the runtime and the reported
rejection reason, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.llm.documents import NamedColumns, filter_texts, map_texts, map_documents
from accordant.llm.texts import Texts

SAMPLE_DOCUMENTS = 2000
_CLOCK_RESOLUTION = 1e-9


class Rule(NamedTuple):
    """A named rejection predicate. ``rejects`` must evaluate each text in a batch independently."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    Rule("too_short", lambda texts: texts.n_words < 50),
    Rule("repeated_phrases", lambda texts: texts.n_repeat_words > 0.5 * texts.n_words),
    Rule("repeated_lines", lambda texts: texts.n_dup_lines > 0.5 * texts.n_lines),
    Rule("symbols", lambda texts: texts.n_symbols > 0.1 * texts.n_words),
    Rule("shouting", lambda texts: texts.n_shouted_words > 0.4 * texts.n_words),
    Rule(
        "word_length",
        lambda texts: (texts.word_chars < 2 * texts.n_words)
        | (texts.word_chars > 15 * texts.n_words),
    ),
    Rule("digits", lambda texts: texts.n_digits > 0.3 * texts.word_chars),
    Rule("few_letters", lambda texts: texts.n_lettered_words < 0.7 * texts.n_words),
)


class RuleStep(NamedTuple):
    """A cascade step: a rule, its estimated seconds per text, and its rejection rate on the texts that reach it."""

    rule: Rule
    seconds: float
    rejected_share: float


@dataclass(frozen=True)
class Cascade:
    """Rules in execution order, and the :class:`Texts` metrics to report for every text.

    Null and empty texts have no words, so the default rules reject them as too short.
    """

    steps: tuple[RuleStep, ...]
    reported: tuple[str, ...] = ()

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        rules: Sequence[Rule] = RULES,
        reported: Sequence[str] = (),
        sample_size: int = SAMPLE_DOCUMENTS,
    ) -> "Cascade":
        """Order the rules by profiling about ``sample_size`` documents. Empty input preserves the given order."""
        fraction = min(1.0, sample_size / max(documents.count(), 1))
        profiles = map_texts(
            documents.select("text").sample(fraction, seed=0),
            lambda texts, _: _profile_rules(texts, rules, reported),
            "verdicts array<boolean>, seconds array<double>",
        )
        seconds = F.array(
            *[F.sum(F.col("seconds")[index]) for index in range(len(rules))]
        )
        # Safe to collect: there is at most one row per sampled document.
        outcomes = (
            profiles.groupBy("verdicts")
            .agg(F.count("*").alias("texts"), seconds.alias("seconds"))
            .collect()
        )
        shape = (len(outcomes), len(rules))
        counts = np.array([outcome.texts for outcome in outcomes], np.int64)
        verdicts = np.array([outcome.verdicts for outcome in outcomes], bool).reshape(
            shape
        )
        costs = np.array([outcome.seconds for outcome in outcomes]).reshape(shape).sum(
            axis=0
        ) / max(counts.sum(), 1)
        return cls(order_rules(rules, costs, verdicts, counts), tuple(reported))

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, reported metrics, ``kept`` flag and ``rejected_by`` rule, if any."""
        reasons = np.array([*[step.rule.name for step in self.steps], None])

        def evaluate_batch(texts: Texts) -> NamedColumns:
            metrics = {name: getattr(texts, name) for name in self.reported}
            n_passed = self.rules_passed(texts)
            return {
                **metrics,
                "kept": n_passed == len(self.steps),
                "rejected_by": reasons[n_passed],
            }

        columns = [
            *[f"{name} long" for name in self.reported],
            "kept boolean",
            "rejected_by string",
        ]
        return map_documents(documents, evaluate_batch, ", ".join(columns))

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass every rule."""
        return filter_texts(
            documents, lambda texts: self.rules_passed(texts) == len(self.steps)
        )

    def rules_passed(self, texts: Texts) -> np.ndarray:
        """Count the rules each text passes before its first rejection."""
        n_passed = np.zeros(len(texts), np.int64)
        remaining = np.arange(len(texts))
        for step in self.steps:
            if not len(remaining):
                break
            pass_mask = ~step.rule.rejects(texts)
            texts = texts.select(pass_mask)
            remaining = remaining[pass_mask]
            n_passed[remaining] += 1
        return n_passed


def order_rules(
    rules: Sequence[Rule], costs: np.ndarray, verdicts: np.ndarray, counts: np.ndarray
) -> tuple[RuleStep, ...]:
    """Order rules greedily by how many of the remaining texts they reject per unit of cost.

    A rule made redundant by an earlier one therefore moves to the end (Babu et al., "Adaptive ordering
    of pipelined stream filters", 2004). Ties are broken by lower cost, then by input order.

    Args:
        costs: each rule's seconds per text.
        verdicts: a row for each observed combination of rejections, with a column per rule.
        counts: the number of texts with each combination.
    """
    steps = []
    pending = list(range(len(rules)))
    remaining = counts
    while pending:
        rejected = remaining @ verdicts
        rejections_per_second = rejected / np.maximum(costs, _CLOCK_RESOLUTION)
        best = pending.pop(
            np.lexsort([costs[pending], -rejections_per_second[pending]])[0]
        )
        steps.append(
            RuleStep(
                rules[best],
                float(costs[best]),
                float(rejected[best] / max(remaining.sum(), 1)),
            )
        )
        remaining = remaining * ~verdicts[:, best]
    return tuple(steps)


def _profile_rules(
    texts: Texts, rules: Sequence[Rule], reported: Sequence[str]
) -> NamedColumns:
    """Run and time each rule in isolation. Reported metrics are always computed, so their cost is excluded."""
    verdicts = np.zeros((len(texts), len(rules)), bool)
    seconds = []
    for index, rule in enumerate(rules):
        fresh_texts = Texts(texts.strings)
        for name in reported:
            getattr(fresh_texts, name)
        start_time = time.thread_time()
        verdicts[:, index] = rule.rejects(fresh_texts)
        seconds.append((time.thread_time() - start_time) / len(texts))
    return {"verdicts": verdicts.tolist(), "seconds": [seconds] * len(texts)}
