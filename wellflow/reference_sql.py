"""DuckDB reference SQL kept beside the jobs, used to test them.

Each ``*.sql`` file in ``wellflow/plans/sql`` states one query's result over
the raw tables (registered as views under their table names).
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    out = {}
    root = resources.files("wellflow.plans") / "sql"
    if not root.is_dir():
        return out
    for f in sorted(root.iterdir()):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
