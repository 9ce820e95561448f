"""Query plans over the incident tables.

Each module holds DataFrame functions (tables in, DataFrame out) and
``run_*`` entry points that take a SparkSession and a folder of stored
tables. Where a query's result can be stated in plain SQL, the statement
lives in ``sql/<query>.sql`` and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str | None:
    """The SQL statement (DuckDB dialect) stating what query ``name`` returns, if any."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def sql_statement_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
