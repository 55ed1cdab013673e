"""Segment entities by frequency, lifetime value and tenure using k-means."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("total_transactions", "entity_lifetime_value", "entity_tenure_days")
NUM_SEGMENTS = 5

_SEED = 1
_EPSILON = 1e-9


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters for the log features, and centroids in ascending lifetime value order."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def assign(self, lifetime_values: DataFrame) -> DataFrame:
        """Add ``segment``, the nearest centroid's 1-based index. Also works for unseen entities."""
        with_features = lifetime_values.withColumn("_point", self.point())
        return with_features.withColumn(
            "segment", self.nearest("_point")["segment"]
        ).drop("_point")

    def point(self) -> Column:
        """Return the standardized features as an array. Zero-variance features are set to 0."""
        scaled = [
            (_log_transform(name) - mean) / stddev if stddev > _EPSILON else F.lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]
        return F.array(*scaled)

    def nearest(self, features_col: str) -> Column:
        """Return a struct of the nearest centroid's squared ``distance`` and ``segment``."""
        candidates = []
        for segment, centroid in enumerate(self.centres, start=1):
            squared_diffs = [
                f"pow({features_col}[{axis}] - ({coord!r}D), 2)"
                for axis, coord in enumerate(centroid)
            ]
            candidates.append(
                f"struct({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"
            )
        return F.expr(f"array_min(array({', '.join(candidates)}))")


def fit_segments(
    lifetime_values: DataFrame, num_segments: int = NUM_SEGMENTS
) -> SegmentModel:
    """Fit the segmentation model on materialized lifetime values.

    Produces ``num_segments`` non-empty clusters unless there are fewer distinct points.
    """
    log_features = [_log_transform(name) for name in FEATURES]
    count, means, stddevs = lifetime_values.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    origin = [0.0] * len(FEATURES)
    if not count:
        return SegmentModel(origin, origin, [origin])

    model = SegmentModel(means, stddevs, [])
    points = lifetime_values.select(
        model.point().alias("features"), "entity_lifetime_value"
    )
    vectors = points.select(array_to_vector(F.col("features")).alias("features"))
    kmeans_model = KMeans(k=num_segments, seed=_SEED, maxIter=100, tol=1e-3).fit(
        vectors
    )
    centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
    while True:
        used_centroids, outlier = _inspect_centres(
            points, replace(model, centres=centroids)
        )
        if len(used_centroids) == num_segments or outlier is None:
            return replace(model, centres=used_centroids)
        centroids = [*used_centroids, outlier]


def _inspect_centres(
    points: DataFrame, model: SegmentModel
) -> tuple[list[list[float]], list[float] | None]:
    """Return non-empty clusters' centroids, sorted by mean lifetime value, and an outlier, if any.

    The outlier is the point farthest from its centroid. K-means can leave a cluster empty, and
    that point is the best seed for a replacement.
    """
    clusters = (
        points.withColumn("nearest", model.nearest("features"))
        .groupBy("nearest.segment")
        .agg(
            F.expr("avg(entity_lifetime_value) AS value"),
            F.expr("max(nearest.distance) AS reach"),
            F.expr("max_by(features, nearest.distance) AS farthest"),
        )
        .collect()
    )
    used_centroids = [
        model.centres[cluster.segment - 1]
        for cluster in sorted(clusters, key=lambda c: c.value)
    ]
    widest = max(clusters, key=lambda cluster: cluster.reach)
    return used_centroids, widest.farthest if widest.reach > _EPSILON**2 else None


def _log_transform(col_name: str) -> Column:
    return F.expr(f"log1p(greatest({col_name}, 0))")
