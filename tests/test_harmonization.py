"""End-to-end harmonization tests on small sources with hand-computed expected results."""

import csv
import json
from collections import Counter

import pytest

from accordant import (
    Config,
    Harmonization,
    Source,
    harmonize_table,
    iso_countries,
    load_entities,
    validate,
)
from accordant.cli import main
from accordant.config import DEFAULTS
from accordant.dataflow.storage import checkpoint
from accordant.operators.aliases import find_alias_collisions, build_lookup_table
from accordant.schema import ISO_CODE_COLUMNS, KEY
from tests.support import assert_same_rows, create_df

ECONOMY_FILE = """Country Name,GDP_2023,Population
USA,23.3,331.0
usa,23.3,331.0
Germany,4.2,83.0
GERMANY,,83.0
India,3.7,
India,3.7,1400.0
"""
HEALTH_FILE = """Nation,Year,Life_Expectancy
USA,2023-01-01,77.2 years
Germany,23/01/2023,81.0
India,2023.01,70.1 yrs
Brazil,Jan 2023,n/a
"""
EXPECTED_HARMONIZED_ROWS = [
    ("BRAZIL", "BR", "BRA", None, None, 2023, None),
    ("GERMANY", "DE", "DEU", 4.2, 83.0, 2023, 81.0),
    ("INDIA", "IN", "IND", 3.7, 1400.0, 2023, 70.1),
    ("UNITED STATES", "US", "USA", 23.3, 331.0, 2023, 77.2),
]


@pytest.fixture(scope="module")
def countries(spark):
    return checkpoint(iso_countries(spark))


@pytest.fixture(scope="module")
def run_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("run")
    (folder / "economy.csv").write_text(ECONOMY_FILE)
    (folder / "health.csv").write_text(HEALTH_FILE)
    input_paths = [str(folder / "economy.csv"), str(folder / "health.csv")]
    assert (
        main(
            ["harmonize", *input_paths, "--out", str(folder / "out"), "--chart"], spark
        )
        == 0
    )
    return next((folder / "out").glob("2*"))


def read_csv_rows(folder):
    return [
        row
        for part in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def harmonize_single_source(spark, countries, schema, rows, **settings):
    source = Source.in_current_order("table", create_df(spark, schema, rows))
    return Harmonization([source], countries, Config(**settings))


def failed_checks(dataset, config=DEFAULTS):
    return {
        check.check_code
        for check in validate(dataset, config=config).collect()
        if not check.passed
    }


def test_reports_contain_expected_run_metrics(run_folder):
    report = json.loads((run_folder / "quality_report.json").read_text())
    counters = {
        "input_rows": 10,
        "output_rows": 4,
        "duplicates_removed": 3,
        "missing_before": 5,
        "missing_after": 3,
    }
    quality_metrics = {
        "conflicts": 0,
        "quality_before": 80.5,
        "quality_after": 97.32,
        "checks_passed": 19,
    }
    assert (counters | quality_metrics).items() <= report.items()
    assert (
        report["deductions_after"]["missing_points"] == 2.68
        and report["ratios_after"]["missing_ratio"] == 0.1071
    )
    assert "Rows without gdp: 25.0%; the limit is 30%" in [
        check["message"] for check in report["checks"]
    ]

    summary = json.loads((run_folder / "run_summary.json").read_text())
    assert (summary["run_id"], summary["status"]) == (run_folder.name, "completed")
    assert {source["source"]: source["score"] for source in summary["sources"]} == {
        "economy": 78.89,
        "health": 82.92,
    }
    assert summary["input_columns"] == [
        "Country Name",
        "GDP_2023",
        "Population",
        "Nation",
        "Year",
        "Life_Expectancy",
    ]
    assert (
        "| MISSING_GDP | gdp is filled | 30% | 25.0 | yes |"
        in (run_folder / "run_summary.md").read_text()
    )


def test_lineage_records_every_change(spark, run_folder):
    events = (
        spark.read.parquet(str(run_folder / "lineage"))
        .select("source", "kind")
        .collect()
    )
    assert Counter(map(tuple, events)) == {
        ("economy", "SCHEMA_MAPPING"): 18,
        ("economy", "COUNTRY_NORMALIZATION"): 5,
        ("economy", "DUPLICATE_RESOLUTION"): 1,
        ("health", "SCHEMA_MAPPING"): 12,
        ("health", "COUNTRY_NORMALIZATION"): 4,
        ("health", "NUMERIC_CLEANING"): 3,
        ("health", "DATE_NORMALIZATION"): 4,
    }


def test_chart_rows_are_written_in_bar_order(run_folder):
    annotations = [row["annotation"] for row in read_csv_rows(run_folder / "chart")]
    assert annotations == ["Life Exp: 77.2y", "Life Exp: 81y", "Life Exp: 70.1y"]


def test_audit_command_validates_stored_outputs(
    spark, run_folder, odd_folder, empty_folder, capsys
):
    assert main(["audit", "--out", str(run_folder.parent)], spark) == 0
    assert main(["audit", "--csv", str(run_folder / "dataset")], spark) == 0
    assert main(["audit", "--data", odd_folder, "--dataset", "1"], spark) == 1
    assert "| RANGE_YEAR | year is in range | [1900, 2100] |" in capsys.readouterr().out
    assert main(["audit", "--data", empty_folder], spark) == 2


def test_invalid_input_exits_with_2_and_writes_nothing(spark, tmp_path, caplog):
    (tmp_path / "config.json").write_text('{"conflict_policy": "newest"}')
    command = [
        "harmonize",
        str(tmp_path / "absent.csv"),
        "--out",
        str(tmp_path / "out"),
    ]
    assert main(command, spark) == 2
    assert main([*command, "--config", str(tmp_path / "config.json")], spark) == 2
    assert "was not found" in caplog.text and "Unknown conflict_policy" in caplog.text
    assert not (tmp_path / "out").exists()


def test_profile_and_job_commands(spark, sample_folder, tmp_path, capsys):
    (tmp_path / "economy.csv").write_text(ECONOMY_FILE)
    assert main(["profile", str(tmp_path / "economy.csv")], spark) == 0
    assert "6 rows, quality score 78.89" in capsys.readouterr().out
    assert (
        main(
            [
                "job",
                "impute_default_year",
                "--data",
                sample_folder,
                "--out",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    result = spark.read.parquet(str(next((tmp_path / "out").glob("result-*"))))
    events = spark.read.parquet(str(tmp_path / "out/outputs/lineage"))
    imputed = result.filter("imputed").selectExpr(
        "source_table", "row_id", "'MISSING_VALUE'", "year"
    )
    assert_same_rows(events.select("source", "row_id", "kind", "new_number"), imputed)


def test_harmonize_table_status_reflects_quality_gate(spark, countries):
    rows = [
        ("USA", "23.3", 331, "2023", "77.2 years"),
        ("Germany", "4.2", 83, "Jan 2023", "81.0"),
    ]
    df = create_df(
        spark,
        "Country string, gdp string, Population bigint, Year string, Life_Expectancy string",
        rows,
    )
    assert_same_rows(
        harmonize_table(df, countries),
        [(*row, "completed") for row in EXPECTED_HARMONIZED_ROWS[1::2]],
    )
    assert harmonize_table(df.drop("gdp"), countries).first().run_status == "failed"


def test_imputation_fills_only_columns_present_in_source(spark, countries):
    rows = [("Brasil", "missing", 1.0), ("IN", "2020", None), ("Utopia", None, 3.0)]
    settings = {
        "year_imputation": "default",
        "default_year": 2023,
        "missing_imputation": "mean",
    }
    run = harmonize_single_source(
        spark, countries, "Country string, Year string, gdp double", rows, **settings
    )
    expected = [
        ("BRAZIL", "BR", 1.0, None, 2023),
        ("INDIA", "IN", 2.0, None, 2020),
        ("UTOPIA", None, 3.0, None, 2023),
    ]
    assert_same_rows(run.dataset().drop("iso_alpha3", "life_expectancy"), expected)


def test_label_column_is_inferred_from_values_when_no_header_matches(spark, countries):
    rows = [("x", 1, "France", 48.0), ("x", 1, "Japan", 49.0)]
    schema = "kind string, `no.` int, place string, `Male share` double"
    lenient = harmonize_single_source(spark, countries, schema, rows).dataset()
    strict = harmonize_single_source(
        spark, countries, schema, rows, strict_roles=True
    ).dataset()
    assert_same_rows(
        lenient.select("iso_alpha3", "life_expectancy"), [("FRA", 48.0), ("JPN", 49.0)]
    )
    assert_same_rows(
        strict.select("iso_alpha3", "life_expectancy"), [("FRA", None), ("JPN", None)]
    )


def test_builtin_aliases_do_not_shadow_canonical_names(countries):
    assert find_alias_collisions(countries).filter("own_name").isEmpty()


@pytest.mark.parametrize("wrapped", [True, False])
def test_load_entities_preserves_json_order(spark, tmp_path, wrapped):
    entries = {
        "Zeland": {"iso_alpha2": "ze", "aliases": ["The Land"]},
        "Aland": {"aliases": ["the land"]},
    }
    (tmp_path / "entities.json").write_text(
        json.dumps({"canonical": entries} if wrapped else entries)
    )
    lookup = build_lookup_table(load_entities(spark, str(tmp_path / "entities.json")))
    assert_same_rows(
        lookup.filter("label_key = 'the land'").select(KEY, *ISO_CODE_COLUMNS),
        [("ZELAND", "ZE", None)],
    )
