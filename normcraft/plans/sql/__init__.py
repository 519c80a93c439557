"""Reference SQL (DuckDB dialect) stating what some jobs return, over the landed
tables registered as views under their own names. Tests compare each job with it."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
