"""Totals, ratios and percentages of cell counts. Arguments are column names."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from cytotally.schema import POPULATIONS

# Operands up to this size can be multiplied by 20,000 without overflowing a 64-bit integer.
_MAX_SAFE_OPERAND = 10**14


def row_total(count_cols: Sequence[str] = POPULATIONS) -> Column:
    """Return the row-wise sum of the count columns."""
    return expr(" + ".join(count_cols))


def percent_of_total(count_col: str, total_col: str) -> Column:
    """Return ``100 * count_col / total_col`` as an unrounded double, or null if the total is zero.

    Multiplying first means the result is rounded only once, so equal fractions produce equal doubles.
    """
    return expr(f"try_divide(100.0D * {count_col}, {total_col})")


def _eval_without_overflow(
    formula: Callable[[str, str], str], numerator: str, denominator: str
) -> Column:
    """Evaluate ``formula`` on the operands' absolute values, using DECIMAL only where BIGINT could overflow."""
    operands = (numerator, denominator)
    in_safe_range = " AND ".join(
        f"{operand} BETWEEN -{_MAX_SAFE_OPERAND} AND {_MAX_SAFE_OPERAND}"
        for operand in operands
    )
    bigint_sql = formula(*(f"abs(CAST({operand} AS BIGINT))" for operand in operands))
    decimal_sql = formula(
        *(f"abs(CAST({operand} AS DECIMAL(32, 0)))" for operand in operands)
    )
    return expr(
        f"CASE WHEN {denominator} = 0 THEN NULL WHEN {in_safe_range} THEN {bigint_sql} ELSE {decimal_sql} END"
    )


def is_negative_ratio(numerator: str, denominator: str) -> Column:
    """Return whether ``numerator / denominator`` is negative."""
    return expr(f"sign({numerator}) * sign({denominator}) < 0")


def ratio_hundredths(numerator: str, denominator: str, percent: bool = False) -> Column:
    """Return the absolute ratio of two integers in hundredths, rounded half up without floating-point error."""
    scale = 10_000 if percent else 100
    return _eval_without_overflow(
        lambda num, den: f"({2 * scale} * {num} + {den}) div (2 * {den})",
        numerator,
        denominator,
    )


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two integers to two decimal places, rounded half away from zero."""
    sign = when(is_negative_ratio(numerator, denominator), -1).otherwise(1)
    return sign * ratio_hundredths(numerator, denominator) / 100.0


def floor_percent(count_col: str, total_col: str) -> Column:
    """Return the floor of the exact percentage, clamped to 0..99."""
    capped_percent = _eval_without_overflow(
        lambda num, den: f"least(100 * least({num}, {den}) div {den}, 99)",
        count_col,
        total_col,
    )
    return (
        when(is_negative_ratio(count_col, total_col), 0)
        .otherwise(capped_percent)
        .cast("int")
    )
