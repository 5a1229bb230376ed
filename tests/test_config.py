import pytest

from accordant.config import DEFAULTS, Config
from accordant.errors import ConfigError


def test_nested_overrides_are_merged_with_defaults():
    config = Config.from_json(
        '{"conflict_policy": "keep_first_row", "ranges": {"life_expectancy_min": 20}}'
    )
    assert config.conflict_policy == "keep_first_row"
    assert config.ranges.of("life_expectancy") == (20, 120)
    assert config.thresholds == DEFAULTS.thresholds


def test_year_imputation_requires_policy_and_default_year():
    assert Config(year_imputation="default").imputed_fields == ()
    assert Config(default_year=2023).imputed_fields == ()
    assert Config(year_imputation="default", default_year=2023).imputed_fields == (
        "year",
    )


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "[]",
        '{"colour": "red"}',
        '{"conflict_policy": "newest"}',
        '{"default_year": "2023"}',
        '{"missing_imputation": "constant"}',
        '{"ranges": {"height_max": 3}}',
        '{"thresholds": {"maximum_missing_percentage": null}}',
    ],
)
def test_invalid_settings_raise_config_error(text):
    with pytest.raises(ConfigError):
        Config.from_json(text)
