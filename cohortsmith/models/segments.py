"""Cluster experts with similar profiles into coaching groups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import CohortError
from cohortsmith.sinks.scratch import materialize

Centre = Sequence[float]

# Number of valid k-means runs to compare, and the maximum number of attempts to get them.
_STARTS, _TRIES = 3, 20


def segment_experts(
    profiles_df: DataFrame,
    features: Sequence[str],
    centres_path: str,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based k-means `segment` to each profile, dropping those with missing `features`.

    With `k` or fewer distinct points, each gets its own segment. The feature means and size of
    each segment are written to `centres_path`.
    """
    points_df = materialize(profiles_df.dropna(subset=list(features)))
    centres = sorted(map(tuple, points_df.select(*features).distinct().take(k + 1)))
    if len(centres) > k:
        centres = _k_means(points_df, features, k, seed)
    segmented_df = points_df.withColumn(
        "segment", _nearest_centre_index(centres, features)
    )
    means = [F.avg(feature).alias(feature) for feature in features]
    summary_df = segmented_df.groupBy("segment").agg(
        *means, F.count("*").alias("experts")
    )
    summary_df.write.parquet(centres_path)
    return segmented_df


def _k_means(
    points_df: DataFrame, features: Sequence[str], k: int, seed: int
) -> list[Centre]:
    """Return the sorted centres of the lowest-cost run, skipping runs with an empty cluster."""
    vectors_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(points_df)
    models = (
        KMeans(k=k, seed=seed + n, maxIter=200, tol=1e-3).fit(vectors_df)
        for n in range(_TRIES)
    )
    valid_models = list(
        islice(
            (m for m in models if sum(map(bool, m.summary.clusterSizes)) == k), _STARTS
        )
    )
    if not valid_models:
        raise CohortError(f"none of {_TRIES} starts gave {k} segments")
    best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _nearest_centre_index(centres: Sequence[Centre], features: Sequence[str]) -> Column:
    distances = F.array(
        *(
            sum((F.col(f) - value) ** 2 for f, value in zip(features, centre))
            for centre in centres
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
