"""Expected-result SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file runs over views named after the raw tables
(``order_feed``, ``customer_master``, ``product_catalog``).  A first line
``-- uses: lines fact`` asks for the shared CTEs in ``_lines.sql`` and
``_fact.sql`` to be put in front.  Tests run these in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def cte(name: str) -> str:
    """The text of a shared CTE (``lines`` or ``fact``), without ``WITH``."""
    return _read(f"_{name}").strip()


def expected_sql(name: str) -> str:
    """The complete SQL text for a query, with the shared CTEs it uses."""
    body = _read(name)
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- uses:"):
        return body
    parts = first[len("-- uses:") :].split()
    ctes = []
    if "lines" in parts or "fact" in parts:
        ctes.append(_read("_lines").strip())
    if "fact" in parts:
        ctes.append(_read("_fact").strip())
    rest = "\n".join(body.splitlines()[1:]).strip()
    if rest.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + rest[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + rest


def expected_queries() -> dict[str, str]:
    """Every query that has expected-result SQL, by name."""
    return {p.stem: expected_sql(p.stem) for p in sorted(_DIR.glob("*.sql")) if not p.stem.startswith("_")}
