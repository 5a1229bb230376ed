"""A quality classifier over document statistics: kernel ridge regression, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007). Each partition computes a partial sum of the normal equations, whose size does not depend on the
data, so all labelled documents are used. Isotonic regression then calibrates leave-one-out scores against the
observed fraction of good documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.joins import skew_aware_join
from accordant.dataflow.storage import spool, materialize_with_metrics
from accordant.llm.arrays import to_numpy
from accordant.llm.documents import NamedColumns, map_batches, map_documents
from accordant.llm.labels import resolve_majority_labels

FOURIER_FEATURES = 256
# The kernel's length scale, in standard deviations of the statistics.
BANDWIDTH = 4.0
RIDGE = 0.03

# Bin width for calibration. Binning the scores bounds the number of rows collected to the driver.
_SCORE_STEP = 1 / 512
_SCORE_RANGE = (-0.5, 1.5)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


STATISTICS = {
    "log_words": lambda texts: np.log1p(texts.n_words),
    "log_word_length": lambda texts: np.log1p(
        _safe_ratio(texts.word_chars, texts.n_words)
    ),
    "log_line_words": lambda texts: np.log1p(_safe_ratio(texts.n_words, texts.n_lines)),
    "symbol_share": lambda texts: _safe_ratio(texts.n_symbols, texts.word_chars),
    "digit_share": lambda texts: _safe_ratio(texts.n_digits, texts.word_chars),
    "stop_share": lambda texts: _safe_ratio(
        texts.count_bytes(b".,;:"), texts.word_chars
    ),
    "exclamation_share": lambda texts: _safe_ratio(
        texts.count_bytes(b"!?"), texts.word_chars
    ),
    "shouted_share": lambda texts: _safe_ratio(texts.n_shouted_words, texts.n_words),
    "lettered_share": lambda texts: _safe_ratio(texts.n_lettered_words, texts.n_words),
    "distinct_share": lambda texts: _safe_ratio(texts.n_distinct_words, texts.n_words),
    "repeated_word_share": lambda texts: _safe_ratio(
        texts.n_repeat_words, texts.n_words
    ),
    "repeated_line_share": lambda texts: _safe_ratio(texts.n_dup_lines, texts.n_lines),
}
# Floor on the standard deviation. Without it, rare values of a mostly zero feature would scale to extreme outliers.
_MIN_STDDEV = 0.05


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Compute and materialize statistics per ``doc_id``, so that fitting and scoring read the texts only once."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return spool(
        map_documents(
            documents,
            lambda texts: {name: fn(texts) for name, fn in STATISTICS.items()},
            schema,
        )
    )


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel, with a trailing constant 1 for the intercept."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int = 0
    ) -> "FourierMap":
        return cls(
            np.random.default_rng(seed).normal(
                size=(len(length_scales), n_features // 2)
            )
            / length_scales[:, None]
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        angles = points @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(points), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, and the isotonic calibration curve from scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        n_features: int = FOURIER_FEATURES,
        bandwidth: float = BANDWIDTH,
        ridge: float = RIDGE,
    ) -> "QualityModel":
        """Fit the model on the statistics of documents that have a ``label``: 1 for good, 0 for bad.

        With no labels every text scores 0.5. With labels of only one class, every text scores as that class.
        """
        examples, stddevs = materialize_with_metrics(
            skew_aware_join(
                statistics, resolve_majority_labels(labels), ["doc_id"]
            ).drop("doc_id"),
            *[
                F.greatest(F.stddev_pop(name), F.lit(_MIN_STDDEV)).alias(name)
                for name in STATISTICS
            ],
            store=spool,
        )
        feature_map = FourierMap.draw(
            bandwidth * np.array([stddevs[name] for name in STATISTICS]), n_features
        )
        equations = _build_normal_equations(examples, feature_map)
        inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(len(equations)))
        weights = inverse @ equations[:, -1]

        def score_leave_one_out(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[NamedColumns]:
            for batch in batches:
                features = feature_map(_to_feature_matrix(batch))
                label = to_numpy(batch["label"])
                leverage = ((features @ inverse) * features).sum(axis=1)
                score = (features @ weights - leverage * label) / (1 - leverage)
                yield {
                    "step": np.rint(np.clip(score, *_SCORE_RANGE) / _SCORE_STEP),
                    "label": label,
                }

        by_bin = map_batches(
            examples, score_leave_one_out, "step double, label int"
        ).groupBy("step")
        bin_stats = sorted(by_bin.agg(F.avg("label"), F.count("*")).collect()) or [
            (0, 0.5, 1)
        ]
        bins, positive_rates, counts = np.array(bin_stats, float).T
        return cls(
            feature_map,
            weights,
            fit_isotonic_curve(bins * _SCORE_STEP, positive_rates, counts),
        )

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, probability of being good (``score``) and raw ``ridge_score``.

        A text without words scores 0.
        """

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[NamedColumns]:
            for batch in batches:
                ridge_score = self.features(_to_feature_matrix(batch)) @ self.weights
                score = np.interp(ridge_score, *self.curve) * (
                    to_numpy(batch["log_words"]) > 0
                )
                yield {
                    "doc_id": batch["doc_id"],
                    "score": score,
                    "ridge_score": ridge_score,
                }

        return map_batches(
            statistics, score_batches, "doc_id long, score double, ridge_score double"
        )


def fit_isotonic_curve(
    scores: np.ndarray, positive_rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over sorted scores. Return each pool's mean score and positive rate, both ascending."""
    pools: list[np.ndarray] = []
    for pool in np.stack([scores * counts, positive_rates * counts, counts], axis=1):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, sizes = np.array(pools).T
    return score_sums / sizes, np.clip(positives / sizes, 0, 1)


def _build_normal_equations(examples: DataFrame, feature_map: FourierMap) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` of the features, with ``X.T @ y`` appended as the last column."""
    width = 2 * feature_map.frequencies.shape[1] + 1
    zero_value = np.zeros(width * (width + 1))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[NamedColumns]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            features = feature_map(_to_feature_matrix(batch))
            total += features.T @ np.column_stack([features, to_numpy(batch["label"])])
        yield {"sums": [total.tobytes()]}

    partial_sums = map_batches(examples, sum_partition, "sums binary").rdd.map(
        lambda row: np.frombuffer(row.sums)
    )
    # Tree aggregation limits the data sent to the driver or any one task, even with many partitions.
    return partial_sums.treeAggregate(zero_value, add, add, depth=3).reshape(
        width, width + 1
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([to_numpy(batch[name]) for name in STATISTICS])
