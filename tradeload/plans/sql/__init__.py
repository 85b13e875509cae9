"""DuckDB SQL stating what some reports return, used to test them.

Each ``<report>.sql`` file is one query over views named like the tables
(``export_lines``, ``import_lines``, ``stored_exports`` ...).  The shared
typed-facts view is written once in ``facts.sql.inc`` and prepended.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def facts_cte() -> str:
    return (_HERE / "facts.sql.inc").read_text()


def oracle_queries() -> dict[str, str]:
    """Report name to complete SQL text."""
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        text = path.read_text()
        out[path.stem] = text.replace("/*FACTS*/", facts_cte())
    return out
