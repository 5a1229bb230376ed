"""Predefined jobs: each takes a Spark session and a data folder, and applies one operator to a whole table.

The tables are ``documents (doc_id, text)``, ``labels (doc_id, quality, toxic)``, ``benchmark (item_id, text)`` and
``conversations (conv_id, turn, role, text)``.
"""

import os
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accordant.errors import ConfigError
from accordant.llm import bpe
from accordant.llm.decontamination import find_leaks, report_leaks
from accordant.llm.labels import in_fold
from accordant.llm.language_model import score_corpus
from accordant.llm.line_chunks import remove_repeated_chunks
from accordant.llm.quality_classifier import QualityModel, compute_document_statistics
from accordant.llm.quality_rules import Cascade
from accordant.llm.quotations import as_transcripts, link_quotations
from accordant.llm.simhash import NearDuplicates
from accordant.llm.surrogates import pseudonymize_pii
from accordant.llm.toxicity import ToxicityModel
from accordant.sources.tables import read_parallelized, read_table

SECRET_SETTING = "spark.accordant.llm.surrogateSecret"
TOKENIZER_FILE = "word_bpe_49k.json"

_RULE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. The labels of a fifth of the documents are held out."""
    documents = read_parallelized(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(
        documents, _load_training_labels(spark, folder, "toxic", held_out)
    )
    return _select_predictions(model.score(documents), held_out, threshold=0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good. The labels of a quarter of the documents are held out."""
    statistics = compute_document_statistics(
        read_parallelized(spark, folder, "documents")
    )
    held_out = in_fold(2, 4)
    model = QualityModel.fit(
        statistics, _load_training_labels(spark, folder, "quality", held_out)
    )
    return _select_predictions(model.score(statistics), held_out, threshold=0.7)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and trigram models trained on 90% of the documents."""
    scores = score_corpus(
        read_parallelized(spark, folder, "documents"), for_training=~in_fold(0, 10)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT for_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the closest match and its position."""
    leaks = find_leaks(
        read_parallelized(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
    )
    return report_leaks(read_table(spark, folder, "documents"), leaks)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    The secret is read from ``spark.accordant.llm.surrogateSecret``. It defaults to a digest of all the texts, which
    can only be computed with access to the corpus. In that case the surrogates change whenever the corpus does.
    """
    documents = read_parallelized(spark, folder, "documents")
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        digests = [
            F.sum(F.xxhash64(F.lit(seed), "text").cast("decimal(38)"))
            for seed in range(2)
        ]
        secret = ":".join(map(str, documents.agg(*digests).first()))
    return pseudonymize_pii(documents, secret)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    deduplicated = remove_repeated_chunks(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "original.doc_id", "text", "n_chunks_removed", "n_lines_removed"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    documents = read_parallelized(spark, folder, "documents")
    verdicts = Cascade.plan(documents, reported=_RULE_MEASURES).judge(documents)
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed"
    return verdicts.selectExpr("doc_id", *_RULE_MEASURES, base_failed, "kept")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    return tokenize(read_parallelized(spark, folder, "documents")).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    members = NearDuplicates.find(
        read_parallelized(spark, folder, "documents")
    ).members()
    return members.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation as a list of messages in reply order, with quotes removed."""
    return as_transcripts(link_quotations(read_table(spark, folder, "conversations")))


def tokenize(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count and digests. The folder defaults to ``TOKENIZER_DIR``."""
    location = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not location:
        raise ConfigError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    location = (
        location if urlsplit(location).scheme else f"file:{os.path.abspath(location)}"
    )
    return bpe.encode(
        documents, f"{location}/{TOKENIZER_FILE}", decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )
