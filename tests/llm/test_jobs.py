import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from accordant.dataflow import storage
from accordant.llm import queries
from tests.llm.corpus import (
    create_documents_df,
    assign_ids,
    generate_edge_case_rows,
    generate_text,
    write_data_folder,
)
from tests.support import assert_same_rows

DOCUMENT_JOBS = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_model_scores,
    queries.benchmark_leaks,
    queries.surrogate_texts,
    queries.deduplicated_lines,
    queries.rule_verdicts,
    queries.token_digests,
    queries.near_duplicate_groups,
]


@pytest.mark.parametrize(
    "job", [*DOCUMENT_JOBS, queries.chat_transcripts, corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_data_folder(tmp_path, [])).collect() == []


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
@pytest.mark.parametrize(
    "rows",
    [generate_edge_case_rows(), assign_ids([None, "", " "] * 3)],
    ids=["odd", "blank"],
)
def test_returns_one_output_row_per_input_row(spark, tmp_path, job, rows):
    labels = [(doc_id, i % 2, i % 2) for i, (doc_id, _) in enumerate(rows)] + [
        (1, None, None)
    ]
    result = job(
        spark,
        write_data_folder(
            tmp_path, rows, labels, assign_ids(text for _, text in rows[:12])
        ),
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )


@pytest.mark.parametrize(
    "job",
    [queries.chat_transcripts, queries.surrogate_texts, queries.deduplicated_lines],
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(
    spark, sample_folder, monkeypatch, capsys, job
):
    original_write_table = storage.write_table
    monkeypatch.setattr(
        storage,
        "write_table",
        lambda df, path: df.explain() or original_write_table(df, path),
    )
    job(spark, sample_folder).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans
    assert not any(
        node in plans
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    invalid_df = create_documents_df(spark, [(1, "")]).withColumn(
        "text", F.lit(b"a \xff b").cast("string")
    )
    assert_same_rows(
        queries.tokenize(invalid_df),
        queries.tokenize(create_documents_df(spark, [(1, "a � b")])),
    )


def test_each_pipeline_stage_removes_expected_content(either_spark, tmp_path):
    rng = random.Random(0)
    clean_text = generate_text(rng, 200)
    original_text = generate_text(rng, 3000)
    benchmark_item = generate_text(rng, 40)
    boilerplate = "\n".join(generate_text(rng, 10) for _ in range(20))
    texts = {
        "clean": clean_text,
        "null": None,
        "junk": clean_text.replace(" ", " | "),
        "first notice": f"{generate_text(rng, 100)}\n{boilerplate}",
        "second notice": f"{generate_text(rng, 100)}\n{generate_text(rng, 100)}\n{boilerplate}",
        "original": original_text,
        "near copy": f"{original_text} extra",
        "leak": f"{generate_text(rng, 100)} {benchmark_item}",
    }
    case_names = list(texts)
    rows = assign_ids(texts.values())
    folder = write_data_folder(
        tmp_path, [*rows, rows[0]], benchmark=[(1, benchmark_item)]
    )
    current_df = input_df = either_spark.read.parquet(f"{folder}/documents.parquet")
    affected_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, current_df = current_df, storage.spool(
            stage(either_spark, current_df, folder)
        )
        assert current_df.dtypes == input_df.dtypes
        affected_by_stage.append(
            {
                case_names[row.doc_id]
                for row in previous_df.exceptAll(current_df).collect()
            }
        )
    assert affected_by_stage == [
        {"null", "junk"},
        {"second notice"},
        {"clean", "near copy"},
        {"leak"},
    ]
    assert sorted(case_names[row.doc_id] for row in current_df.collect()) == [
        "clean",
        "first notice",
        "original",
        "second notice",
    ]
    assert_same_rows(
        corpus_pipeline.run(either_spark, folder), queries.tokenize(current_df)
    )
