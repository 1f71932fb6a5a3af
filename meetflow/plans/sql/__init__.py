"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file computes, over the tables registered as views under
their own names, the rows the Spark query of the same name returns. The tests
run both and compare. The SQL is written for clarity, not speed: it expands
every row into its windows and ranks with window functions.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
