"""Reference SQL for the jobs whose result plain SQL can state, for cross-checking with DuckDB.

Each query is a ``.sql`` file in ``plans/sql`` named after the job it checks. The SQL reads
views named after the tables (``player_snapshots``, ``roster_updates``, ``clubs``,
``countries``) and uses the jobs' default arguments.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    folder = resources.files("roster_analytics.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
