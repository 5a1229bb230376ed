"""Run configuration and its JSON parsing."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass
from typing import Any, NamedTuple

from accordant.errors import ConfigError
from accordant.schema import METRICS, YEAR

KEEP_FIRST_NON_NULL = "keep_first_non_null"
KEEP_FIRST_ROW = "keep_first_row"
CONFLICT_POLICIES = (KEEP_FIRST_NON_NULL, KEEP_FIRST_ROW)

YEAR_IMPUTATIONS = ("none", "default")
MEAN_IMPUTATIONS = ("mean", "column_mean")
METRIC_IMPUTATIONS = ("none", "constant", *MEAN_IMPUTATIONS)
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")


def require_one_of(setting: str, value: Any, allowed: tuple[str, ...]) -> None:
    """Raise ``ConfigError`` if ``value`` is not in ``allowed``."""
    if value not in allowed:
        raise ConfigError(
            f"Unknown {setting} {value!r}; choose one of {', '.join(allowed)}"
        )


def _require_number(
    setting: str, value: Any, allowed_types: tuple[type, ...] = (int, float)
) -> None:
    if type(value) not in allowed_types:
        raise ConfigError(
            f"{setting} must be of type {allowed_types[-1].__name__}, not {value!r}"
        )


class Bounds(NamedTuple):
    """An inclusive range; ``None`` means unbounded on that side."""

    low: float | None = None
    high: float | None = None

    def __str__(self) -> str:
        low = "-inf" if self.low is None else f"{self.low:g}"
        high = "inf" if self.high is None else f"{self.high:g}"
        return f"[{low}, {high}]"


@dataclass(frozen=True)
class Ranges:
    """Valid ranges of the numeric fields. Cleaning rejects out-of-range metrics; validation checks all four fields."""

    gdp_min: float | None = 0
    gdp_max: float | None = None
    population_min: float | None = 0
    population_max: float | None = None
    year_min: int | None = 1900
    year_max: int | None = 2100
    life_expectancy_min: float | None = 0
    life_expectancy_max: float | None = 120

    def __post_init__(self) -> None:
        for setting, value in vars(self).items():
            if value is not None:
                _require_number(setting, value)

    def of(self, field_name: str) -> Bounds:
        return Bounds(
            getattr(self, f"{field_name}_min"), getattr(self, f"{field_name}_max")
        )


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the validation checks, as percentages of a dataset's rows."""

    maximum_missing_percentage: float = 30
    maximum_duplicate_percentage: float = 5
    maximum_unresolved_country_percentage: float = 10

    def __post_init__(self) -> None:
        for setting, value in vars(self).items():
            _require_number(setting, value)


@dataclass(frozen=True)
class Config:
    """Settings for cleaning, merging and validating sources.

    Attributes:
        conflict_policy: ``keep_first_row`` uses only each source's first row for a key;
            ``keep_first_non_null`` also fills nulls in those rows from later ones.
        year_imputation: ``default`` fills missing years with ``default_year``, if set.
        missing_imputation: ``mean`` (or ``column_mean``) fills missing metrics with the per-source
            column mean; ``constant`` fills them with ``fill_value``.
        last_short_year: last year of the 100-year window used to parse two-digit years.
        loose_short_dates: also parse ``23/01/23`` and ``23-01-23``, in day-month-year order.
        strict_roles: require a header to match a known name exactly rather than by substring.
    """

    conflict_policy: str = KEEP_FIRST_NON_NULL
    year_imputation: str = "none"
    default_year: int | None = None
    missing_imputation: str = "none"
    fill_value: float | None = None
    last_short_year: int = 2076
    loose_short_dates: bool = False
    strict_roles: bool = False
    ranges: Ranges = Ranges()
    thresholds: Thresholds = Thresholds()
    log_level: str = "INFO"

    def __post_init__(self) -> None:
        require_one_of("conflict_policy", self.conflict_policy, CONFLICT_POLICIES)
        require_one_of("year_imputation", self.year_imputation, YEAR_IMPUTATIONS)
        require_one_of(
            "missing_imputation", self.missing_imputation, METRIC_IMPUTATIONS
        )
        require_one_of("log_level", self.log_level, LOG_LEVELS)
        _require_number("last_short_year", self.last_short_year, (int,))
        for flag in ("loose_short_dates", "strict_roles"):
            _require_number(flag, getattr(self, flag), (bool,))
        if self.default_year is not None:
            _require_number("default_year", self.default_year, (int,))
        if self.missing_imputation == "constant":
            _require_number("fill_value", self.fill_value)

    @property
    def imputed_fields(self) -> tuple[str, ...]:
        imputes_year = (
            self.year_imputation == "default" and self.default_year is not None
        )
        return ((YEAR,) if imputes_year else ()) + (
            METRICS if self.missing_imputation != "none" else ()
        )

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Any]) -> "Config":
        """Return the defaults with ``overrides`` applied, merging nested settings field by field."""
        return _build_settings(cls, overrides)

    @classmethod
    def from_json(cls, text: str) -> "Config":
        try:
            return cls.from_dict(json.loads(text))
        except json.JSONDecodeError as error:
            raise ConfigError(f"The config is not valid JSON: {error}") from error


def _build_settings(settings_cls: type, overrides: Any) -> Any:
    if not isinstance(overrides, Mapping):
        raise ConfigError(
            f"{settings_cls.__name__} must be a JSON object, not {overrides!r}"
        )
    types = {field.name: field.type for field in fields(settings_cls)}
    if unknown_keys := sorted(overrides.keys() - types.keys()):
        raise ConfigError(
            f"Unknown setting in {settings_cls.__name__}: {', '.join(unknown_keys)}"
        )
    nested = {
        name: _build_settings(types[name], value)
        for name, value in overrides.items()
        if is_dataclass(types[name])
    }
    return settings_cls(**{**overrides, **nested})


DEFAULTS = Config()
