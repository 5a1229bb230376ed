"""Test approximate, iterative and ML jobs against exact results, brute-force references and held-out data."""

import json
from collections import defaultdict
from statistics import fmean

import pytest

from accordant.functions.labels import label_key
from accordant.queries import models, providers, quality
from accordant.schema import KEY, ROLES
from accordant.sources.tables import read_table
from tests.odd_tables import write_tables
from tests.support import (
    apply_column_function,
    assert_same_rows,
    collect_rows,
    stated_result,
)


@pytest.fixture(params=["odd_folder", "medium_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_evaluation(output_dir):
    return json.loads((output_dir / "evaluation.json").read_text())


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_profiles = {
        row[:2]: row for row in stated_result("profile_source_columns", folder)[1]
    }
    estimates = collect_rows(quality.approx_column_profile(spark, folder))
    assert_same_rows(
        [row[:4] for row in estimates], [row[:4] for row in exact_profiles.values()]
    )
    for *column_key, _, _, estimate in estimates:
        assert estimate == pytest.approx(
            exact_profiles[tuple(column_key)][5], rel=0.05, abs=2
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    values_by_column = defaultdict(list)
    for source, _, field, outcome, value in stated_result("extract_numbers", folder)[1]:
        if outcome == "OK":
            values_by_column[source, field].append(value)
    estimates = collect_rows(quality.approx_metric_quantiles(spark, folder))
    assert len(estimates) == len(values_by_column) * len(quality.PERCENTILES)
    for source, field, percentile, count, estimate in estimates:
        values = values_by_column[source, field]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_trust_weights_match_reference_implementation(either_spark, odd_folder):
    columns, rows = stated_result("cleaned_bulletins", odd_folder)
    claims_by_country_year = defaultdict(dict)
    for row in sorted(
        (dict(zip(columns, row)) for row in rows), key=lambda row: row["row_id"]
    ):
        if row["resolved"] and None not in (row["year"], row["life_expectancy"]):
            claims_by_country_year[row["country_name"], row["year"]].setdefault(
                row["provider"], row["life_expectancy"]
            )

    weights = defaultdict(lambda: 1.0)
    for _ in range(10):
        errors_by_provider = defaultdict(list)
        for claims in (
            claims for claims in claims_by_country_year.values() if len(claims) > 1
        ):
            consensus = fmean(
                claims.values(), [weights[provider] for provider in claims]
            )
            for provider, claim in claims.items():
                errors_by_provider[provider].append(abs(claim - consensus))
        weights = {
            provider: 1 / (0.01 + fmean(errors))
            for provider, errors in errors_by_provider.items()
        }

    expected = [
        (provider, len(errors), fmean(errors), weights[provider])
        for provider, errors in errors_by_provider.items()
    ]
    assert len(expected) == 4
    assert_same_rows(
        providers.provider_trust_weights(either_spark, odd_folder), expected
    )


def test_life_expectancy_model_beats_mean_baseline(spark, medium_folder, tmp_path):
    predictions_pdf = models.learned_life_expectancy(
        spark, medium_folder, str(tmp_path)
    ).toPandas()
    train_pdf, test_pdf, imputed_pdf = (
        predictions_pdf[predictions_pdf.subset == subset]
        for subset in ("train", "test", "impute")
    )
    mae = (test_pdf.observed - test_pdf.predicted).abs().mean()
    assert predictions_pdf.predicted.between(0, 120).all()
    assert mae <= 0.75 * (test_pdf.observed - train_pdf.observed.mean()).abs().mean()
    assert read_evaluation(tmp_path)["model_error"] == pytest.approx(mae)
    events_df = spark.read.parquet(str(tmp_path / "lineage")).where(
        "kind = 'MISSING_VALUE'"
    )
    assert_same_rows(
        events_df.select("row_id", "new_number"),
        zip(imputed_pdf.row_id, imputed_pdf.predicted),
    )


def test_predicted_column_roles_match_held_out_headers(spark, medium_folder, tmp_path):
    predictions_pdf = models.learned_column_roles(
        spark, medium_folder, str(tmp_path)
    ).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.subset == "test"]
    accuracy = (test_pdf.predicted_role == test_pdf.header_role).mean()
    assert (
        predictions_pdf.predicted_role.isin(ROLES).all()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    assert accuracy >= 0.85
    assert read_evaluation(tmp_path)["accuracy"] == pytest.approx(accuracy)


def test_label_matching_resolves_held_out_aliases(spark, medium_folder, tmp_path):
    entities = collect_rows(read_table(spark, medium_folder, "country_aliases"))
    held_out_aliases = {
        alias.lower(): entity[0]
        for entity in entities[::4]
        for alias in entity[-1] or []
    }
    entities[::4] = [(*entity[:-1], None) for entity in entities[::4]]
    rows = [
        (row_id, label, None, None, None)
        for row_id, label in enumerate(held_out_aliases)
    ]
    data_dir = write_tables(
        tmp_path, {"country_aliases": entities, "economy_rows": rows}
    )
    matches_pdf = models.learned_label_matching(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    expected_ids = dict(
        zip(
            apply_column_function(spark, label_key, held_out_aliases),
            held_out_aliases.values(),
        )
    )
    assert (
        matches_pdf.label_key.is_unique
        and matches_pdf.confidence.between(0, 1).all()
        and len(matches_pdf) > 100
    )
    assert (
        matches_pdf.entity_id == matches_pdf.label_key.map(expected_ids)
    ).mean() >= 0.8
    assert read_evaluation(tmp_path)["accuracy"] >= 0.8


def test_label_matching_handles_typos_initials_and_abbreviations(
    either_spark, tmp_path
):
    aliases_by_name = {
        "GERMANY": ["Deutschland"],
        "UNITED KINGDOM": ["Great Britain"],
        "PAPUA NEW GUINEA": [],
        "ZIMBABWE": [],
    }
    entities = [
        (entity_id, name, None, None, aliases)
        for entity_id, (name, aliases) in enumerate(aliases_by_name.items())
    ]
    expected_ids = {
        "Deutschlnd": 0,
        "Great Britan": 1,
        "P.N.G.": 2,
        "Pap. New Guin.": 2,
        "Zimb.": 3,
        "Atlantis": None,
    }
    rows = [
        (row_id, label, None, None, None) for row_id, label in enumerate(expected_ids)
    ]
    data_dir = write_tables(
        tmp_path, {"country_aliases": entities, "economy_rows": rows}
    )
    matches_df = models.learned_label_matching(either_spark, data_dir).select(
        "label_key", "entity_id"
    )
    assert_same_rows(
        matches_df,
        [
            (label.lower().replace(".", ""), entity_id)
            for label, entity_id in expected_ids.items()
        ],
    )


def test_rewording_and_transliteration_generalize_to_other_entities(spark, tmp_path):
    # Synthetic place names. Only the last two have no aliases to train on.
    place_names = [
        prefix + suffix
        for prefix in ("bala", "doro", "kimi", "nutu")
        for suffix in ("bad", "lok", "rim", "tun")
    ]
    to_cyrillic = str.maketrans("abdiklmnortu", "абдиклмнорту")
    entities = [
        (
            entity_id,
            name.upper(),
            None,
            None,
            (
                [f"Province of {name}", name.translate(to_cyrillic)]
                if entity_id < 14
                else []
            ),
        )
        for entity_id, name in enumerate(place_names)
    ]
    input_labels = ["Province of Nuturim", "нутутун", "Somewhere else", None, ""]
    rows = [
        (row_id, label, None, None, None) for row_id, label in enumerate(input_labels)
    ]
    data_dir = write_tables(
        tmp_path, {"country_aliases": entities, "economy_rows": rows}
    )
    matches_df = models.learned_label_matching(spark, data_dir).select("label_key", KEY)
    assert_same_rows(
        matches_df,
        [
            ("province of nuturim", "NUTURIM"),
            ("нутутун", "NUTUTUN"),
            ("somewhere else", None),
        ],
    )


def test_models_handle_edge_case_rows(spark, odd_folder):
    assert (
        models.learned_life_expectancy(spark, odd_folder)
        .toPandas()
        .predicted.between(0, 120)
        .all()
    )
    assert (
        models.learned_column_roles(spark, odd_folder)
        .toPandas()
        .predicted_role.isin(ROLES)
        .all()
    )
