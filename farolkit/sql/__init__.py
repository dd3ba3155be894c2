"""DuckDB SQL that states, independently of the Spark code, what some jobs return.

Each file is named after the job it describes and reads the bank tables as views of the
same names.  Tests run both and compare."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
