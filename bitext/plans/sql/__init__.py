"""DuckDB statements of what some jobs return, one file per job, over views
named after the input tables.  Tests compare the Spark jobs with them."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
