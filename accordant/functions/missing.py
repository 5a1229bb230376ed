"""Normalize missing values to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Missing-value markers written by spreadsheets and exporters. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "n/a",
    "N/A",
    "NA",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "#NA",
    "<NA>",
    "-nan",
    "-NaN",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "#N/A N/A",
)


def is_missing_marker(text: Column) -> Column:
    """Return whether the text exactly matches one of the ``MISSING_MARKERS``."""
    return F.find_in_set(text, F.lit(",".join(MISSING_MARKERS))) > 0


def null_if_marker(text: Column) -> Column:
    return F.when(~is_missing_marker(text), text)


def null_if_nan(number: Column) -> Column:
    return F.nanvl(number, F.lit(None))


def null_unless_finite(number: Column) -> Column:
    """Replace NaN and infinite values, which JSON cannot represent, with null."""
    return F.when(F.abs(number) < float("inf"), number)


def null_if_missing(value: Column, data_type: DataType) -> Column:
    """Replace missing-value markers or NaN with null, depending on ``data_type``."""
    if isinstance(data_type, StringType):
        return null_if_marker(value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return null_if_nan(value)
    return value
