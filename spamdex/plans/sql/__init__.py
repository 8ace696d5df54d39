"""DuckDB reference SQL of the jobs whose results can be stated exactly.

Each ``<name>.sql`` computes, over the tables registered as views under
their own names, the rows the job of the same name returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
