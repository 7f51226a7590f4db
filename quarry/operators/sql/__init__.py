"""Plain SQL statements of what some queries return, over tables registered
as views under their own names. They serve as independent checks of the
DataFrame jobs (the test suite runs them in DuckDB against the same data)."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
