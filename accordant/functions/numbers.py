"""Column expressions for parsing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accordant.config import Bounds
from accordant.functions.columns import first_match

# The number extracted from text during cleaning. The sign is captured only if there is a fractional part.
FIRST_NUMBER = r"[-+]?[0-9]*\.[0-9]+|[0-9]+"
# A plain numeric literal, and a number with commas as thousands separators.
PLAIN_NUMBER = r"[-+]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
GROUPED_NUMBER = r"[-+]?[0-9]{1,3}(?:,[0-9]{3})++(?:\.[0-9]++)?"

# Fixed-point output of C's %g: up to six significant digits and no redundant zeros.
_SHORT_WHOLE = r"0|[1-9][0-9]{0,5}"
_SHORT_MIXED = r"-?(?=[0-9.]{3,7}\z)[1-9][0-9]*\.[0-9]*[1-9]"
_SHORT_FRACTION = r"-?0\.0{0,3}[1-9](?:[0-9]{0,4}[1-9])?"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def first_number(text: Column) -> Column:
    """Extract the first number from text such as ``approx. 71.4 yrs``, or null if there is none."""
    return first_match(text, FIRST_NUMBER).cast("double")


def is_plain_number(text: Column) -> Column:
    """Return whether the text is a numeric literal with optional sign and exponent, ignoring surrounding spaces."""
    return _matches_fully(text, PLAIN_NUMBER)


def plain_number(text: Column) -> Column:
    """Parse a numeric literal, or return null. Stricter than a cast, which accepts ``1.5f`` and ``inf``."""
    return F.when(is_plain_number(text), text.try_cast("double"))


def full_number(text: Column) -> Column:
    """Parse a number like :func:`plain_number`, also accepting commas as thousands separators."""
    is_number = _matches_fully(text, f"{PLAIN_NUMBER}|{GROUPED_NUMBER}")
    return F.when(is_number, F.translate(text, ",", "").try_cast("double"))


def normalize_number(number: Column) -> Column:
    """Return the canonical string form of a numeric literal. The result still matches ``PLAIN_NUMBER``."""
    without_negative_zero = number.try_cast("double") + 0.0
    return F.replace(
        without_negative_zero.cast("string"), F.lit("Infinity"), F.lit("1E999")
    )


def is_within_bounds(number: Column, bounds: Bounds) -> Column:
    """Return whether the number is within ``bounds``, or null for null input."""
    low = float("-inf") if bounds.low is None else bounds.low
    return number >= low if bounds.high is None else number.between(low, bounds.high)


def is_tidy_number(text: Column) -> Column:
    """Return whether the trimmed text equals its :func:`first_number` formatted by :func:`general_format`."""
    return F.trim(text).rlike(
        rf"\A(?:{_SHORT_WHOLE}|{_SHORT_MIXED}|{_SHORT_FRACTION})\z"
    )


def general_format(number: Column) -> Column:
    """Format the number like C's ``%g``: ``74``, ``68.25``, ``1.5e-07``, ``inf``."""

    def format_number(value: Column, pattern: str) -> Column:
        return F.call_function("format_number", value, F.lit(pattern))

    # The JVM rounds integer-valued doubles half-up, but rounds integers half-even, as C does.
    as_long = number.try_cast("bigint")
    is_large_int = (F.abs(number) >= 1e6) & (as_long == number)
    scientific = F.when(is_large_int, format_number(as_long, "0.#####E00")).otherwise(
        format_number(number, "0.#####E00")
    )
    exponent = F.substring_index(scientific, "E", -1).try_cast("int")
    return (
        F.when(F.isnan(number), "nan")
        .when(number == float("inf"), "inf")
        .when(number == float("-inf"), "-inf")
        .when(exponent < -4, F.lower(scientific))
        .when(exponent >= 6, F.regexp_replace(scientific, "E", "e+"))
        .otherwise(format_number(scientific.try_cast("double"), "0.#########"))
    )
