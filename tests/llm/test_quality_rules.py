import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from accordant.llm import queries, statements
from accordant.llm.quality_rules import RULES, Cascade, Rule, RuleStep, order_rules
from accordant.llm.texts import Texts
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    assign_ids,
    generate_edge_case_rows,
    generate_text,
    stored_rows,
    write_data_folder,
)
from tests.support import assert_same_rows

VALID_TEXT = generate_text(random.Random(0), 120)
FAILING_TEXTS = {
    "too_short": "just a few words",
    "repeated_phrases": f"{VALID_TEXT} {VALID_TEXT}",
    "repeated_lines": VALID_TEXT + "\nmenu" * 5,
    "symbols": VALID_TEXT.replace(" ", "# "),
    "shouting": VALID_TEXT.upper(),
    "word_length": " ".join(word * 6 for word in VALID_TEXT.split()),
    "digits": VALID_TEXT.replace(" ", "1234 "),
    "few_letters": VALID_TEXT + "".join(f" {number}" for number in range(60)),
}


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    rng = random.Random(1)
    short_texts = [
        "".join(rng.choices("ab# \n\r", k=rng.randrange(40))) for _ in range(200)
    ]
    rows = generate_edge_case_rows() + assign_ids(
        [VALID_TEXT, *FAILING_TEXTS.values(), *short_texts], first=200
    )
    return write_data_folder(tmp_path_factory.mktemp("awkward"), rows)


def test_each_rule_rejects_only_its_target_defect():
    texts = Texts(pa.array([VALID_TEXT, *FAILING_TEXTS.values()]))
    for rule in RULES:
        assert rule.rejects(texts).tolist() == [
            name == rule.name for name in (None, *FAILING_TEXTS)
        ], rule.name


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("thorough", "cheap", "redundant", "idle")]
    rejection_matrix = np.array([[1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool)
    steps = order_rules(
        rules, np.array([10.0, 1.0, 2.0, 1.5]), rejection_matrix, np.array([20, 40, 40])
    )
    expected = [("cheap", 0.2), ("thorough", 0.5), ("idle", 0), ("redundant", 0)]
    assert [(step.rule.name, step.rejected_share) for step in steps] == expected


def test_cascade_short_circuits_rejected_texts():
    batch_sizes = []

    def make_min_words_step(min_words):
        return RuleStep(
            Rule(
                f"under_{min_words}",
                lambda texts: batch_sizes.append(len(texts))
                or texts.n_words < min_words,
            ),
            0,
            0,
        )

    cascade = Cascade(
        (
            make_min_words_step(2),
            make_min_words_step(3),
            make_min_words_step(9),
            make_min_words_step(1),
        )
    )
    assert cascade.rules_passed(
        Texts(pa.array(["a b c", "", "a b", "a"]))
    ).tolist() == [2, 0, 1, 0]
    assert batch_sizes == [4, 2, 1]


def test_plan_measures_costs_and_orders_slow_rule_last(spark):
    slow_rule = Rule("slow", lambda texts: sum(range(3_000_000)) and texts.n_words < 50)
    cascade = Cascade.plan(
        create_documents_df(spark, assign_ids([VALID_TEXT, "short"] * 10)),
        [slow_rule, RULES[0]],
    )
    assert [(step.rule.name, step.rejected_share) for step in cascade.steps] == [
        ("too_short", 0.5),
        ("slow", 0),
    ]
    assert cascade.steps[0].seconds < cascade.steps[1].seconds


def test_filter_result_is_independent_of_rule_order(spark):
    documents_df = create_documents_df(
        spark,
        generate_edge_case_rows()
        + assign_ids([VALID_TEXT, *FAILING_TEXTS.values()], first=200),
    )
    cascade = Cascade.plan(documents_df)
    expected = [
        (*row, *CLASHING_COLUMNS)
        for row in [*generate_edge_case_rows()[-6:], (200, VALID_TEXT)]
    ]
    assert_same_rows(cascade.keep(documents_df), expected)
    assert_same_rows(Cascade(cascade.steps[::-1]).keep(documents_df), expected)
    reasons_df = cascade.judge(documents_df.filter("doc_id >= 200")).select(
        "doc_id", "rejected_by"
    )
    assert_same_rows(reasons_df, assign_ids([None, *FAILING_TEXTS], first=200))


@pytest.mark.parametrize("folder_name", ["sample_folder", "awkward_folder"])
def test_job_matches_reference_sql(either_spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        assert_same_rows(
            queries.rule_verdicts(either_spark, folder),
            conn.sql(statements.QUALITY_RULES_SQL).fetchall(),
        )


def test_rule_results_match_quality_labels(spark, medium_folder):
    results_by_id = {
        row.doc_id: row for row in queries.rule_verdicts(spark, medium_folder).collect()
    }
    labelled_results = [
        (results_by_id[doc_id], label)
        for doc_id, label in stored_rows(medium_folder, "labels", "doc_id", "quality")
    ]
    assert (
        np.mean(
            [
                row.kept == bool(label)
                for row, label in labelled_results
                if row.n_words >= 50
            ]
        )
        > 0.98
    )
