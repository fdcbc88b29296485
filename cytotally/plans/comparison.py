"""Compare responders and non-responders: means, standard deviations and the largest mean difference.

Throughout this module, ``percentages`` has one row per sample with a ``response`` code and a percentage per population.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cytotally.functions.categories import category_position, recode
from cytotally.functions.formatting import two_decimals
from cytotally.functions.sql import NamedExpressions
from cytotally.operators.dedup import keep_first
from cytotally.operators.reshape import aggregate_populations, unpivot_measures
from cytotally.schema import POPULATIONS, RESPONSE_LABELS

RESPONSE_GROUPS = {"responder": "yes", "non_responder": "no"}

# Maps each comparison statistic to its display name.
DISPLAY_NAMES = {
    "responder_mean": "responder mean",
    "responder_std": "responder std",
    "non_responder_mean": "non-responder mean",
    "non_responder_std": "non-responder std",
    "mean_difference": "mean difference",
}
COMPARISON_COLUMNS = ("population", *DISPLAY_NAMES)

# Mean differences equal to this many decimal places vary only by summation order and are treated as ties.
_TIE_DECIMALS = 10


def population_position() -> Column:
    """Return the position of a row's ``population`` in ``POPULATIONS``."""
    return category_position("population", POPULATIONS)


def per_response_group(**aggregates: str) -> dict[str, str]:
    """Return a responder and a non-responder version of each SQL aggregate, named ``<group>_<name>``."""
    return {
        f"{group}_{name}": f"{aggregate} FILTER (WHERE response = '{code}')"
        for group, code in RESPONSE_GROUPS.items()
        for name, aggregate in aggregates.items()
    }


def with_mean_difference(group_stats: DataFrame) -> DataFrame:
    """Add ``mean_difference``, the responder mean minus the non-responder mean."""
    return group_stats.selectExpr(
        "*", "responder_mean - non_responder_mean AS mean_difference"
    )


def with_response_labels(df: DataFrame) -> DataFrame:
    """Replace ``response`` codes with their labels. Codes other than yes and no become null."""
    return df.withColumn("response", recode("response", RESPONSE_LABELS))


def labelled_frequencies(percentages: DataFrame) -> DataFrame:
    """Return one row per sample and population with its response label, ordered by population name."""
    long_df = unpivot_measures(
        with_response_labels(percentages),
        ["treatment_id", "sample", "response"],
        "percentage",
    )
    # Include the ID in the partition key; partitioning by population alone would limit parallelism to five tasks.
    return (
        long_df.repartitionByRange("population", "treatment_id")
        .drop("treatment_id")
        .sortWithinPartitions("population")
    )


def describe_groups(percentages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean`` and the sample standard deviation ``std`` per group and population."""
    return aggregate_populations(
        percentages,
        by,
        lambda name: {
            "n": f"count({name})",
            "mean": f"avg({name})",
            "std": f"stddev_samp({name})",
        },
    )


def compare_responses(percentages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each response group's count, mean and sample standard deviation per population, plus ``mean_difference``.

    Rows are weighted equally. Without ``by`` there is always one row per population; undefined statistics are null.
    """

    def build_exprs(name: str) -> NamedExpressions:
        return per_response_group(n=f"count({name})") | per_response_group(
            mean=f"avg({name})", std=f"stddev_samp({name})"
        )

    return with_mean_difference(aggregate_populations(percentages, by, build_exprs))


def comparison_table(percentages: DataFrame) -> DataFrame:
    """Return the comparison with one row per population, in ``POPULATIONS`` order."""
    return (
        compare_responses(percentages)
        .select(*COMPARISON_COLUMNS)
        .orderBy(population_position())
    )


def largest_gap(comparison: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's row with the largest absolute ``mean_difference``, breaking ties by ``POPULATIONS`` order."""
    ranked = comparison.filter("mean_difference IS NOT NULL").withColumns(
        {
            "_size": expr(f"-round(abs(mean_difference), {_TIE_DECIMALS})"),
            "_position": population_position(),
        }
    )
    return keep_first(ranked, by, ["_size", "_position"]).drop("_size", "_position")


def format_comparison(comparison: DataFrame) -> DataFrame:
    """Format the statistics as two-decimal strings with a signed difference, aliased to their display names."""
    formatted_cols = [
        two_decimals(name, name == "mean_difference").alias(title)
        for name, title in DISPLAY_NAMES.items()
    ]
    return comparison.select("population", *formatted_cols)
