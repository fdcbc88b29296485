"""Estimate treatment benefit over control by comparing response rates between arms at each marker level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.functions.sql import to_aliased_columns
from cytotally.operators.ordering import running_sum
from cytotally.operators.reshape import unpivot_measures
from cytotally.workspace import checkpoint_and_measure

_ARMS = {"drug": "on_drug", "control": "NOT on_drug"}


def benefit_by_quartile(subjects: DataFrame) -> DataFrame:
    """Compute both arms' response rates, their difference and its standard error, per population and quartile.

    ``subjects`` has the population percentages, ``on_drug`` and a ``response`` of ``yes`` or ``no``. Quartiles are based
    on the number of subjects across both arms with a lower percentage, so ties fall in the same quartile.
    """
    measured = checkpoint_and_measure(subjects)
    count_exprs = {
        f"{arm}_n": f"count_if({predicate})" for arm, predicate in _ARMS.items()
    }
    count_exprs |= {
        f"{arm}_yes": f"count_if({predicate} AND response = 'yes')"
        for arm, predicate in _ARMS.items()
    }
    value_counts = (
        unpivot_measures(measured.rows, ["on_drug", "response"], "percentage")
        .groupBy("population", "percentage")
        .agg(*to_aliased_columns(n="count(*)", **count_exprs))
    )
    agg_exprs = {
        "percentage_low": "min(percentage)",
        "percentage_high": "max(percentage)",
    }
    agg_exprs |= {f"{arm}_n": f"sum({arm}_n)" for arm in _ARMS}
    agg_exprs |= {
        f"{arm}_rate": f"try_divide(sum({arm}_yes), sum({arm}_n))" for arm in _ARMS
    }
    variance = " + ".join(
        f"try_divide({arm}_rate * (1 - {arm}_rate), {arm}_n)" for arm in _ARMS
    )
    return (
        running_sum(value_counts, ["population"], ["percentage"], so_far="n")
        .groupBy(
            "population",
            expr(f"INT(1 + 4 * (so_far - n) DIV {measured.row_count or 1}) AS quarter"),
        )
        .agg(*to_aliased_columns(**agg_exprs))
        .selectExpr(
            "*",
            "drug_rate - control_rate AS benefit",
            f"sqrt({variance}) AS standard_error",
        )
    )
