"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<name>.sql`` file in ``quire/plans/sql`` computes the result of the job of that name over the
input tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    folder = resources.files("quire.plans") / "sql"
    if not folder.is_dir():
        return {}
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".sql")}
