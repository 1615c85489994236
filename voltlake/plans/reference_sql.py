"""Reference SQL (DuckDB dialect) for results that plain SQL can state.

Each ``<query>.sql`` file beside this module computes one published result
over the raw tables registered as views under their own names. Tests run it
in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
