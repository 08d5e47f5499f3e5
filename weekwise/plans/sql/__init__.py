"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Each ``<query>.sql`` file beside this module is an independent statement of a
query's result over the raw tables, used to test the Spark implementation. A
file may name another file as ``{{name}}`` (for example ``{{dim_calendar}}``,
the default reporting calendar); it is inlined as a derived table.
``{{name:a=b}}`` inlines ``name`` with every ``{{a}}`` inside it, at any depth,
read as ``{{b}}``, so a variant of a query can swap one building block.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)(?::([\w=,]+))?\}\}")


def reference_sql(name: str, swaps: dict[str, str] | None = None) -> str:
    """The reference SQL of a query, with every ``{{name}}`` inlined."""
    swaps = dict(swaps or {})
    text = (_HERE / f"{swaps.get(name, name)}.sql").read_text()

    def inline(m: re.Match) -> str:
        inner = dict(swaps)
        for pair in filter(None, (m.group(2) or "").split(",")):
            old, new = pair.split("=")
            inner[old] = new
        return f"(\n{reference_sql(m.group(1), inner)}\n)"

    return _INCLUDE.sub(inline, text)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "dim_calendar")
