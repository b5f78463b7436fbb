"""Segment customers by order frequency, order size and service level."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, get, lit

from lotline.layers.lake import open_star
from lotline.measures.definitions import measures
from lotline.sources.scratch import stage
from lotline.sources.storage import save_result

N_SEGMENTS = 5

# Log-transform order counts and sizes so the single wholesaler does not form its own cluster.
_CLUSTER_FEATURES = ("ln(n_order_lines)", "ln(mean_qty)", "otif_pct")


def customer_profiles(lines: DataFrame) -> DataFrame:
    """Compute each customer's order line count, mean order quantity and OTIF."""
    return lines.groupBy("customer_id").agg(
        *measures("n_order_lines"),
        avg("qty_ordered").alias("mean_qty"),
        *measures("otif_pct"),
    )


def assign_segments(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Run k-means on standardised features. Segments are numbered by ascending order frequency."""
    profiles = stage(profiles)
    scaler_params = profiles.selectExpr(
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), 1 / stddev_pop({x}), 0))"
            for x in _CLUSTER_FEATURES
        )
    ).first()
    if any(mean is None for mean, _ in scaler_params):
        return profiles.withColumn("segment", lit(0))
    scaled_cols = [
        (expr(x) - mean) * scale
        for x, (mean, scale) in zip(_CLUSTER_FEATURES, scaler_params, strict=True)
    ]
    features = profiles.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(k=n_segments, seed=seed, maxIter=60, tol=0.005).fit(features)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features).select(
        *profiles.columns, get(segment_ids, col("prediction")).alias("segment")
    )


def segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's customer count and centroid, in the original feature units."""
    return segmented.groupBy("segment").agg(
        count("*").alias("n_customers"),
        expr("exp(avg(ln(n_order_lines))) AS typical_order_lines"),
        expr("exp(avg(ln(mean_qty))) AS typical_qty"),
        expr("avg(otif_pct) AS mean_otif_pct"),
    )


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    n_segments: int = N_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by order frequency, order size and OTIF, and save each segment's size and centroid."""
    segmented = assign_segments(
        customer_profiles(open_star(spark, source_dir).lines), n_segments, seed
    )
    save_result(segment_centroids(segmented), "segment_centres", output_dir)
    return segmented
