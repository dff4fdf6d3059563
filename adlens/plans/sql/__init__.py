"""Reference SQL for the named jobs, one file per job.

Each file states in plain SQL (DuckDB dialect, over views named after the
tables) what its job returns.  The test suite runs them against the Spark
jobs on the delivered tables.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")
