"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favor readability over scalability, and the tests compare each job with the query of the same name.
Each file contains one ``SELECT`` that can read the data tables and reference the other files as views.
"""

import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_queries() -> dict[str, str]:
    sql_files = [
        entry for entry in files(__package__).iterdir() if entry.name.endswith(".sql")
    ]
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text("utf-8")
        for sql_file in sql_files
    }


def _iter_dependencies(name: str) -> Iterator[str]:
    for relation in dict.fromkeys(_RELATION_PATTERN.findall(_load_sql_queries()[name])):
        if relation in _load_sql_queries():
            yield from _iter_dependencies(relation)
            yield relation


def has_statement(name: str) -> bool:
    return name in _load_sql_queries()


def build_statement(name: str) -> str:
    """Build the named query with its dependencies as CTEs, so it requires only the data tables."""
    cte_names = dict.fromkeys([*_iter_dependencies(name), name])
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_queries()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
