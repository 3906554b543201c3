"""Reference SQL (DuckDB dialect) stating what the jobs return, used as test oracles.

Each ``<job>.sql`` file beside this module is one query over the raw tables
(registered as views under their table names). A first line
``-- uses: a, b`` names shared derived relations from ``views.sql``; they are
prepended as common table expressions in dependency order.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent
USES = re.compile(r"^--\s*uses:\s*(.*)$", re.M)
VIEW_HEADER = re.compile(r"^--\s*view:\s*(\w+)\s*$", re.M)


def _uses(text: str) -> list[str]:
    m = USES.search(text)
    return [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []


@lru_cache(maxsize=1)
def views() -> dict[str, str]:
    """Shared relations of ``views.sql``: name -> SQL text (with its own uses line)."""
    text = (HERE / "views.sql").read_text()
    parts = VIEW_HEADER.split(text)
    return {parts[i]: parts[i + 1].strip() for i in range(1, len(parts), 2)}


def _order(names: list[str], seen: list[str]) -> list[str]:
    for n in names:
        if n in seen:
            continue
        _order(_uses(views()[n]), seen)
        seen.append(n)
    return seen


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.strip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The full SQL text of one job's reference query."""
    body = (HERE / f"{name}.sql").read_text()
    order = _order(_uses(body), [])
    body = _strip_comments(body).rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{v} AS (\n{_strip_comments(views()[v])}\n)" for v in order)
    if body.lower().startswith("with "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def registered_sql() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "views")
