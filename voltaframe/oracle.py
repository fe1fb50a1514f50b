"""Reference SQL (DuckDB dialect) stating what the queries return.

Each ``*.sql`` file beside the plan modules holds one query's expected
result over the input tables registered as views under their own names.
Files may name other files' results as ``{{name}}``; those are inlined as
common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_REF = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    """The file's SQL without its leading comment lines."""
    lines = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def _deps(name: str, seen: list[str]) -> None:
    for dep in _REF.findall(_raw(name)):
        if dep not in seen:
            _deps(dep, seen)
            seen.append(dep)


def expand(name: str) -> str:
    """The query's SQL with every ``{{dep}}`` resolved as a CTE."""
    deps: list[str] = []
    _deps(name, deps)
    body = _REF.sub(lambda m: m.group(1), _raw(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_REF.sub(lambda m: m.group(1), _raw(d))}\n)" for d in deps)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Expanded SQL for every query that has a reference file (helper files start with '_')."""
    if not SQL_DIR.exists():
        return {}
    return {p.stem: expand(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
