"""Reference DuckDB SQL for independently validating the results of the corpus queries.

Each file contains one SELECT over views named after the input tables. It returns the columns that
plain SQL can express, under the same names. Model- or algorithm-dependent columns are tested
separately.
"""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    """Load the SQL statement from ``<name>.sql``."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
