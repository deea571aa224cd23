"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<report>.sql`` file states what the report returns, over views named
after the raw input tables. Tests run it in DuckDB and compare the result
with the Spark report.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
