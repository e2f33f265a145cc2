"""Lloyd's k-means from initial cluster assignments, which MLlib's DataFrame API does not accept."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

CONVERGENCE_TOLERANCE = 1e-9


def refine_clusters(
    points: DataFrame, features: Sequence[str], cluster_col: str
) -> DataFrame:
    """Reassign each point's `cluster_col` to the nearest centroid until the centroids converge.

    No iteration increases the within-cluster sum of squares, so the result is no worse than the
    initial assignment in `points`. Each iteration aggregates `points` once, so it should be cheap
    to read, and collects one row per cluster.
    """
    assigned, previous = points, None
    while True:
        means = np.array(sorted(assigned.groupBy(cluster_col).avg(*features).collect()))
        converged = np.shape(previous) == means.shape and np.allclose(
            previous, means, 0, CONVERGENCE_TOLERANCE
        )
        if converged or not means.size:
            return assigned
        distances = ", ".join(_cluster_distance_sql(features, *mean) for mean in means)
        nearest_cluster = expr(f"array_min(array({distances})).cluster")
        assigned = points.withColumn(cluster_col, nearest_cluster)
        previous = means


def _cluster_distance_sql(
    features: Sequence[str], cluster_id: float, *centroid: float
) -> str:
    squares = " + ".join(
        f"pow({name} - {mean:.17e}D, 2)" for name, mean in zip(features, centroid)
    )
    return f"struct({squares} AS distance, {int(cluster_id)}L AS cluster)"
