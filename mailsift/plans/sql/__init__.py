"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file is DuckDB SQL over the input tables registered as
views under their table names; tests compare the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
