"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each file is named after the job it restates and reads views named after the
tables.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
