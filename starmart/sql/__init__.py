"""Reference SQL (DuckDB dialect) for queries whose result SQL can state directly.

Each ``<query>.sql`` file computes, from the raw tables registered as views
under their own names, what the query of the same name returns. The tests run
both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
