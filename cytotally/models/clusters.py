"""K-means clustering of subjects' mean percentages.

Several k-means++ starts (Arthur and Vassilvitskii, 2007) are initialised and updated together, sharing each pass over
the profiles. The best one then runs until no assignment changes. Unlike MLlib's seeded initialisation, this does not
depend on partitioning, so results are reproducible. Centres are arrays of shape (start, cluster, population).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, xxhash64

from cytotally.functions.sql import array_of, double
from cytotally.models.randomness import random_uniforms
from cytotally.schema import POPULATIONS
from cytotally.session import register_pickle_by_value
from cytotally.workspace import checkpoint, create_local_table

register_pickle_by_value(__name__)

CENTRES_SCHEMA = ", ".join(
    ["cluster int", "subjects bigint", *(f"{name} double" for name in POPULATIONS)]
)
_NUM_STARTS = 16
# Select the best start once no start's cost improves by more than this fraction in a pass.
_MIN_RELATIVE_IMPROVEMENT = 0.005
# Squared distances below this are treated as floating-point rounding error.
_SQUARED_DISTANCE_TOLERANCE = 1e-18
_MAX_PASSES = 10_000


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch[name].to_numpy() for name in POPULATIONS])


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (start, cluster, point)."""
    return sum(
        np.square(values - centres[:, :, dim, None])
        for dim, values in enumerate(points)
    )


def _add_centre(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Add a centre to each start, sampled with probability proportional to squared distance from the nearest centre.

    For the weighted sampling, each subject's weight is divided by an Exp(1) variate and the highest priority is
    selected. The centres are returned unchanged if every profile already coincides with one.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_starts, num_centres, _ = centres.shape
        for batch in batches:
            points = _points(batch)
            weights = (
                _squared_distances(points, centres).min(axis=1)
                if num_centres
                else np.ones((num_starts, len(batch)))
            )
            exponentials = -np.log(
                random_uniforms(batch["lot"].to_numpy() ^ num_centres, num_starts)
            ).T
            priorities = (
                np.where(weights > _SQUARED_DISTANCE_TOLERANCE, weights, 0)
                / exponentials
            )
            selected = points.T[priorities.argmax(axis=1)].tolist()
            yield pa.record_batch(
                {
                    "start": np.arange(num_starts),
                    "speed": priorities.max(axis=1),
                    "profile": selected,
                }
            )

    candidates = profiles.mapInArrow(
        sample_candidates, "start bigint, speed double, profile array<double>"
    )
    sampled = dict(
        candidates.filter("speed > 0")
        .groupBy("start")
        .agg(max_by("profile", "speed"))
        .collect()
    )
    return (
        np.array([[*centres[start], sampled[start]] for start in sorted(sampled)])
        if sampled
        else centres
    )


class _LloydResult(NamedTuple):
    """Result of one Lloyd iteration: size and mean per cluster, and cost and reassignment count per start."""

    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray
    moves: np.ndarray


def _lloyd_pass(
    profiles: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> _LloydResult:
    """Run one Lloyd iteration for all starts. ``moves`` counts the subjects reassigned relative to ``prev_centres``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            points = _points(batch)
            distances = _squared_distances(points, centres)
            nearest = distances.argmin(axis=1)
            prev_nearest = _squared_distances(points, prev_centres).argmin(axis=1)
            for start, clusters in enumerate(nearest):
                terms = (
                    None,
                    distances[start].min(axis=0),
                    clusters != prev_nearest[start],
                    *points,
                )
                sums[start] += np.stack(
                    [np.bincount(clusters, term, shape[1]) for term in terms], axis=1
                )
        yield pa.record_batch({"sums": [sums.ravel()]})

    shape = (*centres.shape[:2], 3 + len(POPULATIONS))
    partial_sums = (
        profiles.select(*POPULATIONS)
        .mapInArrow(aggregate_partition, "sums array<double>")
        .toArrow()
    )
    sums = (
        partial_sums["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, *shape)
        .sum(axis=0)
    )
    means = np.divide(
        sums[..., 3:], sums[..., :1], out=centres.copy(), where=sums[..., :1] > 0
    )
    return _LloydResult(
        sums[..., 0].astype(int),
        means,
        sums[..., 1].sum(axis=1),
        sums[..., 2].sum(axis=1),
    )


def _select_best_start(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    prev_costs = np.inf
    while True:
        result = _lloyd_pass(profiles, centres, centres)
        if (
            result.costs
            >= (1 - _MIN_RELATIVE_IMPROVEMENT) * prev_costs
            - _SQUARED_DISTANCE_TOLERANCE
        ).all():
            return result.means[[result.costs.argmin()]]
        centres, prev_costs = result.means, result.costs


def _converge(
    profiles: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence for a single start, and return its centres and cluster sizes."""
    prev_centres = None
    for _ in range(_MAX_PASSES):
        result = _lloyd_pass(
            profiles, centres, centres if prev_centres is None else prev_centres
        )
        if not result.sizes.all():
            prev_centres = None
            centres = _add_centre(
                profiles, np.delete(result.means, result.sizes.argmin(), axis=1)
            )
        elif prev_centres is None or result.moves.any():
            prev_centres, centres = centres, result.means
        else:
            return centres[0], result.sizes[0]
    raise ArithmeticError(f"The clusters did not settle in {_MAX_PASSES} passes.")


def _nearest_cluster(centres: np.ndarray) -> Column:
    def squared_distance(centre: np.ndarray) -> str:
        offsets = [
            f"({name} - {double(value)})" for name, value in zip(POPULATIONS, centre)
        ]
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    distances = array_of(map(squared_distance, centres))
    return expr(f"INT(array_position({distances}, array_min({distances})) - 1)")


def cluster_profiles(
    profiles: DataFrame, k: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Fit k-means and return the profiles with their assigned ``cluster``, and the table of cluster centres.

    Clusters are numbered from 0 in descending order of size, with ties broken by lowest ``subject_id``. There are fewer
    than ``k`` clusters only if there are fewer than ``k`` distinct profiles.
    """
    spark = profiles.sparkSession
    profiles = checkpoint(profiles)
    features = profiles.select(
        *POPULATIONS, xxhash64("subject_id", lit(seed)).alias("lot")
    )
    initial_centres = np.empty((_NUM_STARTS, 0, len(POPULATIONS)))
    for _ in range(k):
        initial_centres = _add_centre(features, initial_centres)
    if not initial_centres.size:
        return profiles.withColumn("cluster", lit(0)), create_local_table(
            spark, [], CENTRES_SCHEMA
        )
    centres, sizes = _converge(features, _select_best_start(features, initial_centres))

    assigned = profiles.withColumn("cluster", _nearest_cluster(centres))
    has_ties = len(set(sizes)) < len(sizes)
    min_subject_ids = (
        dict(assigned.groupBy("cluster").agg(F.min("subject_id")).collect())
        if has_ties
        else {}
    )
    cluster_order = sorted(
        range(len(sizes)),
        key=lambda cluster: (-sizes[cluster], min_subject_ids.get(cluster)),
    )
    rows = [
        (new_id, sizes[cluster], *centres[cluster])
        for new_id, cluster in enumerate(cluster_order)
    ]
    new_ids = lit(np.argsort(cluster_order).tolist())
    return assigned.withColumn("cluster", new_ids[col("cluster")]), create_local_table(
        spark, rows, CENTRES_SCHEMA
    )


def assign_clusters(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each new profile the ``cluster`` of the nearest saved centre, or null if there are no centres."""
    vectors = np.array(
        [[row[name] for name in POPULATIONS] for row in sorted(centres.collect())]
    )
    return profiles.withColumn(
        "cluster", _nearest_cluster(vectors) if len(vectors) else lit(None).cast("int")
    )
