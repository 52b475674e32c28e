"""DuckDB SQL reference implementations of the queries, used by tests to compute expected results.

Each statement lives in `<package>/sql/<name>.sql`, next to the code it specifies. It may reference
input tables and other statements by name, and may use the macros below to parse raw strings. A name
such as `early__dim_host` means `dim_host` run on the raw tables defined by `early__raw_*.sql`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"(\b(?:FROM|JOIN)\s+)(\w+)")

_NUMBER = (
    r"CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"
    " THEN try_cast(trim({text}, ' ') AS {type}) END"
)
_DAY = (
    "CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    " THEN try_cast({text} AS DATE) END"
)
_MACROS = {
    "as_whole": f"try_cast({_NUMBER.format(text='@', type='DECIMAL(38, 0)')} AS BIGINT)",
    "as_money": _NUMBER.format(text="translate(@, '$,', '')", type="DECIMAL(10, 2)"),
    "as_rating": _NUMBER.format(text="@", type="DECIMAL(3, 2)"),
    "as_degrees": _NUMBER.format(text="@", type="DECIMAL(9, 6)"),
    "as_percent": _NUMBER.format(text="translate(@, '%', '')", type="DECIMAL(34, 0)"),
    "as_day": _DAY.format(text="@"),
    "as_snapshot": _DAY.format(
        text="regexp_extract(@, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1)"
    ),
}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_statement(name: str) -> str | None:
    """Return the SQL for a name, or None for an input table or a statement-local name such as a CTE."""
    variant, _, base_name = name.partition("__")
    if name in _load_sql_files() or base_name not in _load_sql_files():
        return _load_sql_files().get(name)

    def rewrite_relation(match: re.Match) -> str:
        prefixed = f"{variant}__{match[2]}"
        return (
            match[1] + prefixed
            if match[2] in _load_sql_files() or prefixed in _load_sql_files()
            else match[0]
        )

    return _RELATION.sub(rewrite_relation, _load_sql_files()[base_name])


def _collect_dependencies(
    statement: str, dependencies: dict[str, str]
) -> dict[str, str]:
    """Add a statement's transitive dependencies to `dependencies` in topological order."""
    for _, name in _RELATION.findall(statement):
        if name not in dependencies and (sql := _resolve_statement(name)):
            _collect_dependencies(sql, dependencies)
            dependencies[name] = sql
    return dependencies


def inline_dependencies(statement: str) -> str:
    """Inline dependencies as CTEs and expand macros, so the statement depends only on the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _collect_dependencies(statement, {}).items()
    )
    query = f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
    macro_pattern = rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern,
        lambda match: f"({_MACROS[match[1]].replace('@', match[2])})",
        query,
    )


def has_sql_spec(name: str) -> bool:
    return name in _load_sql_files()


def sql_spec(name: str) -> str:
    """Return the self-contained SQL for the named result."""
    return inline_dependencies(_load_sql_files()[name])
