"""Reference definitions of the job outputs in DuckDB SQL.

Each package keeps its definitions in a ``sql`` directory. They favor clarity over scalability, and serve as
documentation and as an independent check of the Spark code. A definition references the input tables by name and
declares dependencies on other definitions in a ``-- uses: a, b`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_definitions())


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(
        r"^-- uses: (.+)$", _load_sql_definitions()[name], re.MULTILINE
    )
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct in direct_deps
            for dep in (*_resolve_dependencies(direct), direct)
        )
    )


def build_sql_statement(name: str) -> str:
    """Build a single query over the input tables, with the definition and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_definitions()[cte]}\n)"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
