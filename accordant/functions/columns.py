"""Helpers for quoting column names, building SQL literals and matching regular expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_list(texts: Iterable[str]) -> str:
    return ", ".join(map(sql_text, texts))


def text_array(texts: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({sql_list(texts)}) AS ARRAY<STRING>)")


def first_match(text: Column, pattern: str) -> Column:
    """Return the first match of ``pattern``, or null. ``regexp_substr`` is equivalent but runs the regex twice."""
    return F.get(F.regexp_extract_all(text, F.lit(f"({pattern})(?s:.*)"), 1), 0)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.array_compact(names.cast("array<string>"))
