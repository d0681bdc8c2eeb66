"""Reference SQL for the reports, used to check them against another engine.

Each ``<report>.sql`` file beside this module states what the report of the
same name returns, over views named after the shop's tables. Tests run it in
DuckDB and compare the result with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have reference SQL."""
    folder = resources.files(__package__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
