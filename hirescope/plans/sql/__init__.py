"""SQL statements of what some queries return, over the raw tables as views of their names.

Each ``.sql`` file here is named for the result it computes.  They are
written for DuckDB and serve as independent statements of the expected
results in tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
