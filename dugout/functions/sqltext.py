"""SQL text for expressions that are quicker to build as one string."""

from __future__ import annotations


def sql_string(value: str) -> str:
    """A SQL string literal for an expression given as text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
