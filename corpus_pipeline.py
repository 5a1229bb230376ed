"""From raw documents to token ids: quality rules, line dedup, near-dedup, decontamination and encoding.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last preserve
the input schema. Null and empty texts are dropped in the first stage and duplicate rows in the third.
Other columns pass through unchanged, and empty input produces empty output.

    spark-submit corpus_pipeline.py <data directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from accordant.dataflow.storage import new_temp_path, releasing_shuffles, write_table
from accordant.llm.decontamination import drop_contaminated, find_leaks
from accordant.llm.line_chunks import without_repeated_chunks
from accordant.llm.quality_rules import Cascade
from accordant.llm.queries import tokenize
from accordant.llm.simhash import NearDuplicates
from accordant.session import build_session
from accordant.sources.tables import read_parallelized, read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules."""
    return Cascade.plan(docs).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove chunks of lines that already appear earlier in the corpus."""
    return without_repeated_chunks(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Documents emptied by line dedup form one group."""
    return NearDuplicates.find(docs).keep_one(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return tokenize(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_parallelized(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, sf_dir), new_temp_path(spark, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
