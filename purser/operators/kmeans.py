"""K-means clustering for low-dimensional, standardised points.

Finding a good optimum takes many restarts, and with MLlib each would scan the data dozens of times.
Here all restarts share each pass over the distinct points, for both k-means++ initialisation and
Lloyd iterations. After the first few passes, the highest-cost restart is pruned on every pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    explode,
    lit,
    log,
    min_by,
)

from purser.functions.statistics import hashed_uniform
from purser.operators.numeric import sum_over_blocks
from purser.operators.reshape import nested_literal
from purser.sources.scratch import checkpoint

NUM_RESTARTS = 16
MAX_PASSES = 300
_PASSES_BEFORE_PRUNING = 4

# A restart has converged when updating its centres would reduce the sum of squared distances by
# less than this fraction.
TOLERANCE = 1e-4

Centres = list[list[float]]


class _RestartResult(NamedTuple):
    """The result of one Lloyd iteration for a single restart. Better results sort first."""

    unused_centres: int
    cost: float
    is_settled: bool
    centres: Centres
    moved: Centres


def kmeans(df: DataFrame, columns: Sequence[str], k: int, seed: int = 0) -> Column:
    """Fit k clusters and return an expression for each row's 1-based cluster ID.

    All k clusters are used if there are k distinct points. Raises RuntimeError if the fit does not
    converge.
    """
    points = checkpoint(df.groupBy(*columns).agg(count("*").alias("_weight")))
    restarts = _starts(points, columns, k, seed)
    if not restarts:
        return lit(1)
    for iteration in range(1, MAX_PASSES + 1):
        runs = sorted(_run_lloyd_iteration(points, columns, restarts))
        if all(run.is_settled for run in runs):
            distances = _squared_distances(columns, [runs[0].centres], lit(0))
            return array_position(distances, array_min(distances)).cast("int")
        restarts = [
            run.moved
            for run in runs[: max(NUM_RESTARTS + _PASSES_BEFORE_PRUNING - iteration, 1)]
        ]
    raise RuntimeError(f"k-means did not converge in {MAX_PASSES} passes")


def _starts(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> list[Centres]:
    """Sample up to k initial centres per restart, proportional to weight times squared distance."""
    restart, restarts = col("_restart"), [[] for _ in range(NUM_RESTARTS)]
    replicated = points.withColumn("_restart", explode(lit(list(range(NUM_RESTARTS)))))
    for draw in range(k):
        weight = col("_weight")
        if draw:
            weight *= array_min(_squared_distances(columns, restarts, restart))
        # Weighted sampling: an exponential key is the minimum with probability proportional to
        # its rate.
        sample_key = (
            -log(hashed_uniform(lit(seed), lit(draw), restart, *columns)) / weight
        )
        by_restart = replicated.filter(weight > 0).groupBy(restart)
        sampled = dict(by_restart.agg(min_by(array(*columns), sample_key)).collect())
        if len(sampled) < NUM_RESTARTS:
            break
        restarts = [
            [*centres, sampled[index]] for index, centres in enumerate(restarts)
        ]
    return restarts if restarts[0] else []


def _run_lloyd_iteration(
    points: DataFrame, columns: Sequence[str], restarts: list[Centres]
) -> list[_RestartResult]:
    all_centres = np.array(restarts)
    k = all_centres.shape[1]

    def summarise(block: np.ndarray) -> np.ndarray:
        """Compute weighted counts, costs and coordinate sums per restart and cluster."""
        weights = block[:, 0]
        coords = np.ascontiguousarray(block[:, 1:].T)
        sums = []
        for centres in all_centres:
            distances = np.square(coords - centres[..., None]).sum(axis=1)
            nearest, terms = distances.argmin(axis=0), (
                1,
                distances.min(axis=0),
                *coords,
            )
            sums.append([np.bincount(nearest, weights * term, k) for term in terms])
        return np.array(sums)

    def update_centres(centres: np.ndarray, sums: np.ndarray) -> _RestartResult:
        sizes, cost = sums[0, :, None], sums[1].sum()
        updated = np.divide(sums[2:].T, sizes, out=centres.copy(), where=sizes > 0)
        converged = (
            not cost or (sizes * np.square(updated - centres)).sum() <= TOLERANCE * cost
        )
        return _RestartResult(
            (sizes == 0).sum(), cost, converged, centres.tolist(), updated.tolist()
        )

    sums = sum_over_blocks(points, ["_weight", *columns], summarise)
    return list(map(update_centres, all_centres, sums.reshape(len(restarts), -1, k)))


def _squared_distances(
    columns: Sequence[str], restarts: list[Centres], restart: Column
) -> Column:
    """Return an array column of each row's squared distances to the centres of one restart."""
    k, dimensions = np.shape(restarts)[1:]
    flat_centres = nested_literal(np.ravel(restarts).tolist(), "array<double>")

    def squared_distance_to(centre_index: int) -> Column:
        offset = (restart * k + centre_index) * dimensions
        deltas = [
            col(name) - flat_centres[offset + axis] for axis, name in enumerate(columns)
        ]
        return sum(delta * delta for delta in deltas)

    return array(*map(squared_distance_to, range(k)))
