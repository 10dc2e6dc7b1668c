"""Reference SQL (DuckDB dialect) of the queries whose result plain SQL can state.

Each file ``<query>.sql`` beside this module computes that query's rows over
views named after the tables; tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
