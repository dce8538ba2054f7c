"""Reference SQL of the queries that SQL can state, for testing.

Each query's SQL lives in a ``.sql`` file beside its code, named for what it
computes; DuckDB runs it over the landed tables registered as views under
their names.  ``oracle_queries`` gathers them by query name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SQL_FOLDERS = (_HERE / "functions", _HERE / "plans", _HERE / "operators")


def oracle_queries() -> dict[str, str]:
    out = {}
    for folder in _SQL_FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
