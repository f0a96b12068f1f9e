"""Helpers to compose the SQL statements kept beside each query.

Each query that has one keeps a DuckDB SQL text stating what it returns,
over the raw tables registered as views under their own names; tests run it
in DuckDB and compare.  Shared steps are named SELECTs joined into one WITH
clause here.
"""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body``; later CTEs may use earlier ones."""
    seen: dict[str, str] = {}
    for name, sql in ctes:
        seen.setdefault(name, sql)
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in seen.items())
    return f"WITH {parts}\n{body}"
