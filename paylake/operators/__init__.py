"""DataFrame -> DataFrame operators, grouped by the data they work on.

Queries whose result plain SQL can state also ship that SQL (DuckDB
dialect) as ``<query>.sql`` beside these modules, over the source tables
registered as views under their own names; tests compare the DataFrame
operators with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file beside the operators."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
