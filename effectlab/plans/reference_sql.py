"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each file in ``sql/`` is named for its query and reads the raw tables as views of the same names.
The test suite runs it on DuckDB and compares with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

REFERENCE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
