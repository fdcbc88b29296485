"""Expressions for parsing raw string fields from exports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Strings treated as missing, matching the default NA values of pandas' CSV reader.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0*)? *\z"


def is_present(column: str) -> str:
    """Build a SQL predicate that is true if the value is neither null nor a missing-value marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"{column} NOT IN ({markers})"


def null_if_missing(column: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return expr(f"IF({is_present(column)}, {column}, NULL)")


def parse_integer(column: str) -> Column:
    """Parse a string as BIGINT: `` 12``, ``+12`` and ``12.0`` yield 12. Fractions yield null and are never rounded."""
    return expr(
        f"IF({column} RLIKE r'{_INTEGER_PATTERN}', try_cast(substring_index({column}, '.', 1) AS BIGINT), NULL)"
    )
