"""Helpers to build DuckDB reference SQL from named statements.

Reference statements are written against the raw tables registered as views
under their own names; these helpers wrap shared statements as CTEs.
"""

from __future__ import annotations


def with_ctes(ctes: dict[str, str], body: str) -> str:
    """Prefix ``body`` with the named CTEs; a body with its own WITH list joins it."""
    parts = [f"{name} AS (\n{sql.strip()}\n)" for name, sql in ctes.items()]
    body = body.strip()
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(parts) + ",\n" + body[4:].lstrip() + "\n"
    return "WITH " + ",\n".join(parts) + "\n" + body + "\n"
