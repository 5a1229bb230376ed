"""Map columns to schema fields by header name.

An exact match on one of a field's aliases takes precedence over a substring match. Ties are broken by
alias priority, then by leftmost column. A table's header is known at planning time, but an upload's
only at execution time, so the rule is implemented for both a list of names and an array column.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from accordant.functions.columns import text_array
from accordant.schema import ROLE_HEADERS

# Match kinds. The values sort from best to worst.
EXACT = "exact"
LOOSE = "loose"


def find_role(header: Sequence[str], field: str, strict: bool = False) -> str | None:
    """Return the ``header`` column that matches ``field``, or None. ``strict`` disables substring matching."""
    pairs = [(alias, column) for alias in ROLE_HEADERS[field] for column in header]
    matches = [column for alias, column in pairs if alias == column.strip().lower()]
    if not strict:
        matches += [
            column
            for alias, column in pairs
            if alias.replace("_", " ") in column.lower().replace("_", " ")
        ]
    return matches[0] if matches else None


def match_roles(header: Column) -> Column:
    """Return a struct with ``match_kind`` and ``column_index`` for each field in ``ROLES``, or null if unmatched."""

    def find_best_match(aliases: Column) -> Column:
        def match_column(column: Column, index: Column) -> Column:
            is_substring = F.transform(
                aliases,
                lambda alias: F.contains(
                    _underscores_to_spaces(F.lower(column)),
                    _underscores_to_spaces(alias),
                ),
            )
            return F.coalesce(
                _build_match(
                    EXACT,
                    F.array_position(aliases, _normalize_header_name(column)),
                    index,
                ),
                _build_match(LOOSE, F.array_position(is_substring, True), index),
            )

        return F.array_min(F.transform(header, match_column))

    return F.transform(
        F.array(*map(text_array, ROLE_HEADERS.values())), find_best_match
    )


def exact_role(name: Column) -> Column:
    """Return the field with an alias equal to the normalized header name, or null."""
    normalized = _normalize_header_name(name)
    return F.coalesce(
        *[
            F.when(F.array_contains(text_array(aliases), normalized), field)
            for field, aliases in ROLE_HEADERS.items()
        ]
    )


def _build_match(kind: str, name_rank: Column, index: Column) -> Column:
    struct_fields = (
        F.lit(kind).alias("match_kind"),
        name_rank.alias("name_rank"),
        index.alias("column_index"),
    )
    return F.when(name_rank > 0, F.struct(*struct_fields))


def _underscores_to_spaces(name: Column) -> Column:
    return F.replace(name, F.lit("_"), F.lit(" "))


def _normalize_header_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"(?U)\A\s++|(?<!\s)\s++\z", "")
