"""Plain SQL statements of what several analyses return.

Each file states one analysis over tables registered as views under their own
names (``incidents_raw``, ``states``, the four victim tables).  The SQL is an
independent restatement used to check the DataFrame plans on another engine;
it is written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of analysis ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Analyses that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
