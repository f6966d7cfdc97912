"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file computes query NAME over the landed tables registered
as views under their own names.  The test suite compares the Spark query with
it; the SQL is a statement of the result, not how the query runs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
