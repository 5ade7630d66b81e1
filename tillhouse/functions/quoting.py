"""Quoting for SQL expressions.

Expressions applied to many columns are written as SQL strings, which need a single Py4J call
where the equivalent tree of ``Column`` objects needs hundreds.
"""

from __future__ import annotations


def identifier(name: str) -> str:
    """Quote a column name that may contain spaces, dots or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
