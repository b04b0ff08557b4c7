"""Reference SQL of the queries, in DuckDB's dialect, used to test the Spark jobs.

Each ``sql/<query>.sql`` file states one query's result independently of the
Spark code (with ``QUALIFY``, ``ASOF JOIN`` and integer-exact rounding).  A
first line ``-- uses: a, b`` names the other queries it reads; they are
inlined as common table expressions, so every composed statement reads only
the input tables, registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:") :].split(",") if u.strip()]
    return uses, text


def _ordered_dependencies(name: str, seen: list[str]) -> None:
    uses, _ = _body(name)
    for dep in uses:
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)


def oracle_sql_for(name: str) -> str:
    """The self-contained DuckDB statement of one query."""
    deps: list[str] = []
    _ordered_dependencies(name, deps)
    _, body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]})" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def oracle_queries() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    return {p.stem: oracle_sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
