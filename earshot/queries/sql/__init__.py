"""Reference implementations of the queries in DuckDB SQL, used to verify results independently.

Each file contains one SELECT over views named after the input tables and can declare dependencies
on other files with a ``-- uses:`` directive. ``-- rerun: NAME = FILE with OTHER as TABLE`` defines
NAME as the result of FILE with the input TABLE replaced by the result of OTHER. DuckDB converts
case per character and accepts trailing commas and NaN in JSON, so unit tests cover those inputs
instead.
"""

from __future__ import annotations

import re
from importlib.resources import files

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
RERUN_DIRECTIVE_PATTERN = re.compile(
    r"^-- rerun: (\w+) = (\w+) with (\w+) as (\w+)$", re.MULTILINE
)


def names() -> list[str]:
    """Return the sorted names of all SQL files, without extensions."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained statement for a SQL file, inlining its dependencies as CTEs."""
    ctes = _resolve_dependencies(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes.update(_resolve_dependencies(dependency))
    for cte_name, query_name, replacement, table in RERUN_DIRECTIVE_PATTERN.findall(
        sql
    ):
        ctes[cte_name] = (
            f"WITH {table} AS ({statement(replacement)}) SELECT * FROM ({statement(query_name)})"
        )
    return {**ctes, name: sql}
