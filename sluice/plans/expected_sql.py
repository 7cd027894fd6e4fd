"""Expected-result SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<name>.sql`` file is one SELECT.  A first-line comment
``-- uses: a, b`` names the intermediate results it reads; ``expected_sql``
prepends them (and what they use) as common table expressions, so every
statement runs on its own over views named after the source tables.  ``{name}``
inside a statement stands for the whole statement of that name, which then reads
the tables as they are defined around it.  The tests compare the Spark queries
with these statements.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@lru_cache(maxsize=None)
def _body(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- uses:"):
            uses = tuple(u.strip() for u in stripped[len("-- uses:"):].split(",") if u.strip())
        elif not stripped.startswith("--"):
            lines.append(line)
    body = "\n".join(lines).strip().rstrip(";")
    return uses, re.sub(r"\{([a-z_]+)\}", lambda other: expected_sql(other[1]), body)


def _dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in _body(name)[0]:
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def expected_sql(name: str) -> str:
    """One self-contained statement for ``name``."""
    deps = _dependencies(name, [])
    body = _body(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
