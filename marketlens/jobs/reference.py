"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` beside the job modules states in plain SQL (DuckDB
dialect, tables as views under their names) what a job returns for the
default run settings.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("marketlens.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    folder = resources.files("marketlens.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
