"""Extract years from dates and free text, and UTC dates and quarters from timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accordant.config import DEFAULTS
from accordant.functions.columns import first_match

_EMBEDDED_YEAR = r"(?<!\d)(?:19|20)\d\d(?!\d)"

# Years from 1678 to 2261 are accepted when the entire string is yyyy, yyyy-MM-dd, yyyyMMdd or dd/MM/yyyy.
_CALENDAR_YEAR = r"(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_FULL_DATE = (
    rf"\A(?:{_CALENDAR_YEAR}(?:(-?)(\d\d)\2(\d\d))?|(\d\d)/(\d\d)/{_CALENDAR_YEAR})\z"
)
# dd.MM.yy
_SHORT_DATE = r"\A(\d\d)([{separators}])(\d\d)\2(\d\d)\z"
# A year from 1900 to 2100 formatted as a number, after removing thousands separators.
_NUMBER_YEAR = r"\A(?:19\d\d|20\d\d|2100)(?:\.0)?\z"

_SECONDS_PER_DAY = 86_400


def extract_year(
    text: Column, last_short_year: int = DEFAULTS.last_short_year, loose: bool = False
) -> Column:
    """Extract the year from text such as ``23/01/2023``, ``FY 2021/22`` or ``2,022``, or null if there is none.

    A standalone 19xx or 20xx year is tried first: this single pattern handles nearly all values and never
    conflicts with the stricter formats that follow. Dates with a two-digit year must be dot-separated
    unless ``loose`` is set, because the field order is ambiguous with slashes or dashes.
    """
    trimmed = F.trim(text)
    digits = F.replace(trimmed, F.lit(","))
    short_date_pattern = _SHORT_DATE.format(separators="./-" if loose else ".")
    short_year = _parse_date_year(trimmed, short_date_pattern, "20$4-$3-$1")
    return F.coalesce(
        first_match(text, _EMBEDDED_YEAR).cast("int"),
        F.when(
            trimmed.rlike(_FULL_DATE),
            _parse_date_year(trimmed, _FULL_DATE, "$1$7-$3$6-$4$5"),
        )
        .when(
            trimmed.rlike(short_date_pattern),
            last_short_year - F.pmod(last_short_year - short_year, F.lit(100)),
        )
        .when(digits.rlike(_NUMBER_YEAR), F.substring(digits, 1, 4).cast("int")),
    )


def _parse_date_year(text: Column, pattern: str, iso_replacement: str) -> Column:
    """Return the year of a date matching ``pattern``, or null if invalid. Month and day may both be absent."""
    iso_date = F.btrim(F.regexp_replace(text, pattern, iso_replacement), F.lit("-"))
    return F.year(iso_date.try_cast("date"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_quarter(instant: Column) -> Column:
    """Return the UTC calendar quarter of a timestamp, such as ``2025Q3``."""
    date = utc_date(instant)
    return F.concat(
        F.lpad(F.year(date).cast("string"), 4, "0"), F.lit("Q"), F.quarter(date)
    )
