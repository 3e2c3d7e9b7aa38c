"""Reference SQL kept beside the operators, for checking results in DuckDB.

Each ``<name>.sql`` file states in plain SQL what the Spark job of the same
name returns, over views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` from any subpackage of learnrisk."""
    matches = sorted(_ROOT.glob(f"*/{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.glob("*/*.sql"))
