"""Helpers for building large expressions as SQL strings.

Every ``Column`` operation makes several JVM calls, so an aggregation with a few dozen metrics takes longer to build
than to run on a small study. A SQL string is parsed in one call. These strings only ever contain the library's own
column names and constants: values from the data or from a caller's cohort are passed as ``Column`` literals.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# SQL expressions keyed by output column name.
NamedExpressions = Mapping[str, str]


def to_aliased_columns(**figures: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns."""
    return [expr(f"{sql} AS `{name}`") for name, sql in figures.items()]


def struct_of(figures: NamedExpressions) -> str:
    """Build the SQL for a struct with the given fields."""
    fields = ", ".join(f"'{name}', {sql}" for name, sql in figures.items())
    return f"named_struct({fields})"


def array_of(expressions: Iterable[str]) -> str:
    """Build the SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def double(value: float) -> str:
    """Format a value as an exact SQL DOUBLE literal. A plain ``1.5`` would be parsed as DECIMAL."""
    return f"({float(value)!r}D)"
