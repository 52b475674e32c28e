"""Market segments: k-means over price, size, minimum stay and availability."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.dedup import latest_snapshot
from staylake.sources.scratch import materialize
from staylake.sources.warehouse import Table, Warehouse

SEGMENT_CENTRES = Table("learning", "segment_centres")

_FEATURES = {
    "log_price": "ln(price)",
    "log_accommodates": "ln(accommodates)",
    "log_minimum_nights": "ln(minimum_nights)",
    "availability_365": "double(availability_365)",
}


def _with_segment(features: DataFrame, num_segments: int) -> DataFrame:
    stats = features.selectExpr(
        *(f"(avg({name}), stddev_pop({name})) AS {name}" for name in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return features.withColumn("segment", F.lit(0))
    standardized = {
        f"_{name}": (F.col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if stddev
    }
    assembler = VectorAssembler(inputCols=list(standardized), outputCol="features")
    vectors = assembler.transform(features.withColumns(standardized))
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=1
    )
    return kmeans.fit(vectors).transform(vectors).select(*features.columns, "segment")


def segment_listings(
    warehouse: Warehouse, listing_snapshots: DataFrame, num_segments: int = 8
) -> DataFrame:
    """Assign a `segment` to each valid listing in the latest snapshot, and store the centroids.

    Distances are computed on standardized features; the centroids are stored unstandardized.
    """
    features = materialize(
        latest_snapshot(listing_snapshots)
        .filter(
            "price > 0 AND accommodates > 0 AND minimum_nights > 0 AND availability_365 IS NOT NULL"
        )
        .selectExpr(
            "listing_id", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
        )
    )
    clustered = _with_segment(features, num_segments)
    centroids = clustered.groupBy("segment").agg(
        F.count("*").alias("segment_size"),
        *(F.avg(name).alias(name) for name in _FEATURES),
    )
    # One row per segment, so this is safe to broadcast.
    segment_sizes = F.broadcast(warehouse.store(SEGMENT_CENTRES, centroids))
    return clustered.join(segment_sizes, "segment").select(
        "listing_id", "segment", "segment_size"
    )
