"""Composition of reference SQL statements into one query with CTEs."""

from __future__ import annotations


def with_ctes(ctes: dict[str, str], body: str) -> str:
    """``WITH name AS (sql), ... body``, keeping the given order."""
    parts = [f"{name} AS ({sql.strip()})" for name, sql in ctes.items()]
    return "WITH " + ",\n".join(parts) + "\n" + body.strip()
