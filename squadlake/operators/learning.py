"""Model training on member rows with Spark ML: k-means profiles, value regression, role
classification. Training and scoring run in the JVM on partitioned data; only model parameters
(k centers, trees) live on the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.session import store


def _nearest(points: DataFrame, xs: Sequence[str], centers: list[list[float]]) -> Column:
    """Index of the nearest center by squared distance; ties go to the lower index."""
    best = None
    best_d = None
    for i, c in enumerate(centers):
        d = sum((F.col(x) - F.lit(float(v))) ** 2 for x, v in zip(xs, c))
        if best is None:
            best, best_d = F.lit(i), d
        else:
            best = F.when(d < best_d, F.lit(i)).otherwise(best)
            best_d = F.least(best_d, d)
    return best


def kmeans_profiles(
    points: DataFrame, xs: Sequence[str], k: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster points with Spark ML k-means, then run Lloyd steps until the centers are the exact
    means of their points (converged). Returns one row per cluster: cluster, n_rows, the center
    coordinates (``center_<x>``) and sse. Equal points are handled once, with their number as weight."""
    slim = store(points.groupBy(*xs).agg(F.count("*").cast("double").alias("_w")), "weighted-points")
    mean = lambda x: F.sum(F.col(x) * F.col("_w")) / F.sum("_w")
    assembled = VectorAssembler(inputCols=list(xs), outputCol="_features").transform(slim)
    model = KMeans(k=k, seed=seed, featuresCol="_features", weightCol="_w", maxIter=40, tol=1e-6).fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = slim.withColumn("cluster", _nearest(slim, xs, centers))
        means = assigned.groupBy("cluster").agg(*[mean(x).alias(x) for x in xs]).collect()
        updated = [list(c) for c in centers]
        for row in means:
            updated[row["cluster"]] = [float(row[x]) for x in xs]
        shift = max(abs(a - b) for c0, c1 in zip(centers, updated) for a, b in zip(c0, c1))
        centers = updated
        if shift <= 1e-7:
            break
    assigned = slim.withColumn("cluster", _nearest(slim, xs, centers))
    center_cols = {x: F.array(*[F.lit(c[i]) for c in centers])[F.col("cluster")] for i, x in enumerate(xs)}
    sq = sum((F.col(x) - center_cols[x]) ** 2 for x in xs)
    out = assigned.groupBy("cluster").agg(
        F.sum("_w").cast("long").alias("n_rows"),
        *[mean(x).alias(f"center_{x}") for x in xs],
        F.sum(sq * F.col("_w")).alias("sse"),
    )
    return out.withColumn("cluster", F.col("cluster").cast("int"))


def index_labels(df: DataFrame, label: str, out: str = "_label") -> tuple[DataFrame, list[str]]:
    """Index a string label column; returns the indexed frame and the labels by index."""
    model = StringIndexer(inputCol=label, outputCol=out, stringOrderType="alphabetAsc").fit(df)
    return model.transform(df), list(model.labels)


def assemble(df: DataFrame, features: Sequence[str], out: str = "_features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


__all__ = ["kmeans_profiles", "index_labels", "assemble", "Pipeline"]
