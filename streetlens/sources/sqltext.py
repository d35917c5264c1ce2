"""Composing SQL text from named common table expressions."""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body``."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{body}"
