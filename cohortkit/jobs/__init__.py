"""Runnable jobs: each takes ``(spark, root)``, reads the source tables under
``root`` and returns the result DataFrame.  ``check_sql(name)`` returns the
DuckDB statement that states the same result over the same tables, used by the
tests as an independent check."""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
