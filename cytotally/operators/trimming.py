"""Iteratively remove box-plot (IQR) outliers until none remain.

Running each iteration on the rows would take dozens of scans, so all iterations are simulated on a histogram instead.
Spark then refines only the buckets that contain a quartile or a fence, and the simulation is repeated.
The result is exact once it depends only on single-valued buckets.
"""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.functions.sql import double, to_aliased_columns
from cytotally.operators.boxplot import FENCE_FACTOR
from cytotally.operators.joins import join_lookups
from cytotally.operators.quantiles import PERCENT_SPAN
from cytotally.workspace import create_local_table

BUCKETS = 1024


class _Bucket(NamedTuple):
    """A bucket of ``size`` values from ``low`` to ``high``. ``band`` is its enclosing bucket in the initial histogram."""

    low: float
    high: float
    size: int
    band: int


class _TrimmingState:
    """The trimming result for one group, estimated from its histogram.

    Values within a bucket are assumed to be evenly spaced. ``unsure`` holds the buckets that need refining because the
    result depends on that assumption.
    """

    def __init__(self, buckets: set[_Bucket]):
        self._buckets = sorted(buckets)
        self._highs = np.array([bucket.high for bucket in self._buckets])
        self._below = np.cumsum([0, *(bucket.size for bucket in self._buckets)])
        self.unsure: set[_Bucket] = set()
        self.keep_from = -math.inf
        self.keep_to = math.inf
        self.steps = 0

        # The retained values always have consecutive ranks.
        first, last = 1, int(self._below[-1])
        while first <= last:
            q1, q3 = (
                self._value_between(first + (last - first) * p) for p in (0.25, 0.75)
            )
            self.keep_from = max(self.keep_from, q1 - FENCE_FACTOR * (q3 - q1))
            self.keep_to = min(self.keep_to, q3 + FENCE_FACTOR * (q3 - q1))
            rank_range = (
                self._count_below(self.keep_from) + 1,
                self._count_below(math.nextafter(self.keep_to, math.inf)),
            )
            if rank_range == (first, last):
                break
            first, last = rank_range
            self.steps += 1

    def _value_at(self, rank: int) -> float:
        index = int(np.searchsorted(self._below, rank)) - 1
        bucket = self._buckets[index]
        if bucket.low == bucket.high:
            return bucket.low
        self.unsure.add(bucket)
        return bucket.low + (bucket.high - bucket.low) * (
            rank - int(self._below[index]) - 1
        ) / (bucket.size - 1)

    def _value_between(self, rank: float) -> float:
        lower = self._value_at(math.floor(rank))
        upper = self._value_at(math.ceil(rank))
        return lower + (upper - lower) * (rank % 1)

    def _count_below(self, limit: float) -> int:
        index = int(np.searchsorted(self._highs, limit))
        preceding_count = int(self._below[index])
        if index == len(self._buckets) or limit <= self._buckets[index].low:
            return preceding_count
        bucket = self._buckets[index]
        # The fence is still an estimate and may move into an adjacent bucket.
        self.unsure.update(
            nearby
            for nearby in self._buckets[max(index - 1, 0) : index + 2]
            if nearby.low < nearby.high
        )
        return preceding_count + math.ceil(
            (bucket.size - 1) * (limit - bucket.low) / (bucket.high - bucket.low)
        )


def _count_buckets(values: DataFrame, *bucket_exprs: str) -> list[tuple[int, _Bucket]]:
    """Collect each group's non-empty buckets, subdividing bands by the given SQL expressions."""
    counts = values.groupBy("group", "band", *map(expr, bucket_exprs)).agg(
        *to_aliased_columns(least="min(value)", most="max(value)", found="count(*)")
    )
    table = counts.select("group", "least", "most", "found", "band").toArrow()
    return [
        (group, _Bucket(*bucket)) for group, *bucket in zip(*table.to_pydict().values())
    ]


def trimming_limits(
    values: DataFrame, span: tuple[float, float] = PERCENT_SPAN, buckets: int = BUCKETS
) -> DataFrame:
    """Return each group's bounds (``keep_from``, ``keep_to``) and the count of iterations that removed values (``steps``).

    ``values`` has an integer ``group`` and a double ``value``. The number of groups must be small and fixed, such as
    populations by response; each group may have any number of rows.
    """
    spark = values.sparkSession
    bucketed = values.withColumn(
        "band",
        expr(f"width_bucket(value, {double(span[0])}, {double(span[1])}, {buckets})"),
    )
    histograms: dict[int, set[_Bucket]] = defaultdict(set)
    new_buckets = _count_buckets(bucketed)
    while True:
        for group, bucket in new_buckets:
            histograms[group].add(bucket)
        states = {
            group: _TrimmingState(histogram) for group, histogram in histograms.items()
        }
        unresolved = [
            (group, *bucket)
            for group, state in states.items()
            for bucket in state.unsure
        ]
        if not unresolved:
            limits = [
                (group, state.keep_from, state.keep_to, state.steps)
                for group, state in states.items()
            ]
            return create_local_table(
                spark, limits, "group int, keep_from double, keep_to double, steps int"
            )

        for group, state in states.items():
            histograms[group] -= state.unsure
        to_refine = create_local_table(
            spark,
            unresolved,
            "group int, low double, high double, size bigint, band bigint",
        )
        candidates = join_lookups(bucketed, to_refine, on=["group", "band"]).filter(
            "value BETWEEN low AND high"
        )
        bucket_sql = (
            f"IF(size > {buckets}, width_bucket(value, low, high, {buckets}), value)"
        )
        new_buckets = _count_buckets(candidates, "low", bucket_sql)
