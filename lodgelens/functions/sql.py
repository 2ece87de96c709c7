"""Helpers for building SQL identifiers, literals and predicates."""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date


def identifier(name: str) -> str:
    """Quote a column, table or database name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | None) -> str:
    """Format a value as a SQL literal. Floats are typed as double instead of the default decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark applies variable substitution to ${...} even inside string literals.
        escaped = value.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def matches_any(columns: Sequence[str], combinations: Iterable[Sequence]) -> str:
    """Build a predicate that matches the columns against any of the value combinations."""
    predicates = [
        " AND ".join(
            f"{column} = {literal(value)}" for column, value in zip(columns, values)
        )
        for values in combinations
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def short_digest(text: str) -> str:
    """Return a 12-character hash of the text for use in column, table or database names."""
    return hashlib.sha256(text.encode()).hexdigest()[:12]
