"""Format Python constants as Spark SQL literals."""

from collections.abc import Iterable
from datetime import date

Constant = str | int | float | date


def to_sql_literal(value: Constant) -> str:
    """Format a string, integer, float or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        # Escape ${...} because Spark applies variable substitution even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return f"double('{value!r}')" if isinstance(value, float) else str(value)


def to_sql_literal_list(values: Iterable[Constant]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(to_sql_literal(value) for value in values)
