"""Tail probabilities computed with the Commons Math library bundled with Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_P_VALUE = 1e-300


def _special_function_sql(class_name: str, method: str, *arguments: str) -> str:
    double_args = ", ".join(f"CAST({argument} AS DOUBLE)" for argument in arguments)
    return f"CAST(reflect('org.apache.commons.math3.special.{class_name}', '{method}', {double_args}) AS DOUBLE)"


def _p_value(is_defined: str, tail_probability: str) -> Column:
    return expr(
        f"CASE WHEN {is_defined} THEN IF({tail_probability} < {MIN_P_VALUE}, 0.0D, {tail_probability}) END"
    )


def normal_p_value(z: str) -> Column:
    """Return the two-sided p-value for a z-score."""
    return _p_value(
        f"{z} IS NOT NULL",
        _special_function_sql("Erf", "erfc", f"abs({z}) / sqrt(2.0D)"),
    )


def student_p_value(t: str, dof: str) -> Column:
    """Return the two-sided p-value for Student's ``t`` with ``dof`` degrees of freedom.

    The complementary form is used near zero, since ``dof / (dof + t * t)`` would round to 1 for large ``dof``.
    """
    t_squared = f"{t} * {t}"
    tail_probability = _special_function_sql(
        "Beta", "regularizedBeta", f"{dof} / ({dof} + {t_squared})", f"{dof} / 2", "0.5"
    )
    complement = _special_function_sql(
        "Beta",
        "regularizedBeta",
        f"{t_squared} / ({dof} + {t_squared})",
        "0.5",
        f"{dof} / 2",
    )
    return _p_value(
        f"{t} IS NOT NULL AND {dof} > 0",
        f"IF(abs({t}) < 1, 1 - {complement}, {tail_probability})",
    )
