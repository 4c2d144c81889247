"""Expected SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``NAME.sql`` file computes the result of the job of the same name over
views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Map of job name to its expected SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
