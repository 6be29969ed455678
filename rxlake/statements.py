"""DuckDB reference queries that define each job's expected output independently of Spark. Tests compare the two.

Each query is a `.sql` file next to its job. It can select from the source tables and from other queries by name,
and can apply the macros in `MACROS` to a column, e.g. `@strip(code)`.
"""

import re
from functools import cache
from pathlib import Path

_STRIP = r"regexp_replace($, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g')"
_NUMERAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_NUMBER = f"(CASE WHEN regexp_full_match({_STRIP}, {_NUMERAL}) THEN try_cast({_STRIP} AS DECIMAL(28, 6)) END)"

MACROS = {
    "strip": _STRIP,
    "filled": f"nullif({_STRIP}, '')",
    "number": _NUMBER,
    "amount": f"coalesce({_NUMBER}, 0)",
    "month": f"(CASE WHEN regexp_full_match({_STRIP}, '20[0-9][0-9](0[1-9]|1[0-2])') THEN {_STRIP} END)",
    "first_day": "CAST(try_strptime($ || '01', '%Y%m%d') AS DATE)",
    "code": rf"nullif(nullif(nullif(regexp_replace({_STRIP}, '\.0\z', ''), ''), 'nan'), 'None')",
    "padded": "(repeat('0', greatest(15 - length($), 0)) || $)",
}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    references = [
        ref
        for ref in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        if ref in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            dependency
            for ref in references
            for dependency in (*_resolve_dependencies(ref), ref)
        )
    )


def build_statement(name: str) -> str:
    """Build the named query with dependencies as CTEs and macros expanded, so it needs only the source tables."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]}\n)"
        for cte in (*_resolve_dependencies(name), name)
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return re.sub(
        r"@(\w+)\(([\w.]+)\)",
        lambda match: MACROS[match[1]].replace("$", match[2]),
        query,
    )
