"""Expressions for matching, recoding and ordering categorical strings. Comparisons are exact."""

import string
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    create_map,
    element_at,
    lit,
    nullif,
    translate,
    trim,
    try_element_at,
)


def matches_all(criteria: Mapping[str, object]) -> Column:
    """Build a predicate requiring all criteria: equality for scalars, ``IN`` for collections. ``None`` is ignored."""
    predicates = [
        (
            is_in(column, expected)
            if isinstance(expected, (list, tuple, set))
            else col(column) == expected
        )
        for column, expected in criteria.items()
        if expected is not None
    ]
    return reduce(and_, predicates) if predicates else lit(True)


def is_in(column: str, values: Collection) -> Column:
    """Build a SQL ``IN`` predicate. A null value satisfies neither the predicate nor its negation."""
    return col(column).isin([value for value in values if value is not None])


def recode(column: str, labels: Mapping[str, str], keep_others: bool = False) -> Column:
    """Map codes to labels. Unmapped codes become null, or are preserved if ``keep_others`` is set."""
    label_map = create_map(*(lit(text) for pair in labels.items() for text in pair))
    label = try_element_at(label_map, column)
    return coalesce(label, column) if keep_others else label


def category_position(column: str, categories: Sequence[str]) -> Column:
    """Return the 1-based position of a value in ``categories``, or null if it is not listed."""
    position = array_position(lit(list(categories)), col(column))
    return nullif(position, lit(0)).cast("int")


def category_at(position_col: str, categories: Sequence[str]) -> Column:
    """Return the category at a 1-based position; the inverse of :func:`category_position`."""
    return element_at(lit(list(categories)), col(position_col))


def normalize_spelling(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
