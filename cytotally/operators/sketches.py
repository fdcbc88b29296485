"""Two-stage aggregation for sketches.

Sketches are much larger than scalar aggregates. Merging a large group's sketches from every scan task would overload a
single reducer, so sketches from adjacent partitions are merged first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, spark_partition_id

_TASKS_PER_PART = 256


def build_partial_sketches(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute partial ``aggregates`` per group for the caller to merge. Small inputs produce one row per group."""
    bucketed = df.withColumn("_part", floor(spark_partition_id() / _TASKS_PER_PART))
    return bucketed.groupBy(*by, "_part").agg(*aggregates).drop("_part")
