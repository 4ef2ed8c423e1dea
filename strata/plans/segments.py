"""Customer segments: k-means over recency, frequency and spend.

Features are recency in days, ln(1 + orders) and ln(1 + revenue), each
standardised with its mean and population standard deviation.  Spark ML's
k-means (k-means|| start, seeded) finds the centroids; then exact Lloyd
steps run as DataFrame aggregations until no customer changes segment, so
the result satisfies the k-means laws exactly: every centroid is the mean of
its members, every customer sits with its nearest centroid (ties to the
lower segment), and no segment is empty (an emptied segment is re-seeded
with the customer farthest from its centroid).  Segments are numbered by
ascending centroid spend.  Only the k centroids (k x 3 numbers) visit the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.plans.analytics import rfm_base
from strata.operators.joins import ensure_adaptive
from strata.session import checkpoint_dir

DEFAULT_K = 5
FEATURES = ("f_recency", "f_frequency", "f_spend")
MAX_REFINEMENTS = 100
SEED = 7


def standardised_features(rfm: DataFrame) -> DataFrame:
    raw = rfm.select(
        "customer_key",
        F.col("recency_days").cast("double").alias("x0"),
        F.log1p(F.col("frequency").cast("double")).alias("x1"),
        F.log1p(F.col("monetary")).alias("x2"),
    )
    stats = raw.agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(3)], *[F.stddev_pop(f"x{i}").alias(f"s{i}") for i in range(3)]).first()
    cols = []
    for i, name in enumerate(FEATURES):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        scaled = (F.col(f"x{i}") - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
        cols.append(scaled.alias(name))
    return raw.select("customer_key", *cols)


def _sq_distance(center: list[float]) -> Column:
    return sum(((F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, center)), F.lit(0.0))


def _assign(features: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centroid per row (ties to the lower index), with its distance."""
    best = F.struct(_sq_distance(centers[0]).alias("d"), F.lit(0).alias("i"))
    for i, c in enumerate(centers[1:], start=1):
        cand = F.struct(_sq_distance(c).alias("d"), F.lit(i).alias("i"))
        best = F.when(cand.getField("d") < best.getField("d"), cand).otherwise(best)
    return features.withColumn("_best", best).select(
        "*", F.col("_best").getField("i").alias("segment"), F.sqrt(F.col("_best").getField("d")).alias("distance")
    ).drop("_best")


def kmeans_segments(rfm: DataFrame, k: int = DEFAULT_K, seed: int = SEED) -> DataFrame:
    """Segment and distance to its centroid for each customer; ``rfm`` is computed once."""
    checkpoint_dir(rfm.sparkSession)
    rfm = rfm.cache()
    features = standardised_features(rfm).cache()
    try:
        n = features.count()
        if n == 0:
            return features.select("customer_key", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
        k = min(k, n)
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
        model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vectors)
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        previous = None
        for _ in range(MAX_REFINEMENTS):
            assigned = _assign(features, centers)
            stats = assigned.groupBy("segment").agg(
                F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in FEATURES]
            ).collect()
            sizes = {r["segment"]: r["n"] for r in stats}
            new_centers = [list(centers[i]) for i in range(k)]
            for r in stats:
                new_centers[r["segment"]] = [float(r[f]) for f in FEATURES]
            empty = [i for i in range(k) if sizes.get(i, 0) == 0]
            if empty:
                far = assigned.orderBy(F.col("distance").desc(), F.col("customer_key")).limit(len(empty)).collect()
                for i, row in zip(empty, far):
                    new_centers[i] = [float(row[f]) for f in FEATURES]
            signature = tuple(sorted(sizes.items()))
            shift = max(abs(a - b) for c1, c2 in zip(new_centers, centers) for a, b in zip(c1, c2))
            settled = not empty and signature == previous and shift < 1e-12
            previous = signature
            centers = new_centers
            if settled:
                break
        else:
            raise RuntimeError(f"segments still change after {MAX_REFINEMENTS} refinements")
        order = sorted(range(k), key=lambda i: (centers[i][2], i))
        renumber = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
        final = _assign(features, centers)
        named = final.select("customer_key", renumber[F.col("segment")].cast("int").alias("segment"), "distance")
        # Kept beyond the cache: a later read would compute the order lines again.
        return named.checkpoint(eager=True)
    finally:
        features.unpersist()
        rfm.unpersist()


def customer_segments(spark: SparkSession, source_dir: str, k: int = DEFAULT_K, as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    ensure_adaptive(spark)
    star = gold.star_from_raw(spark, source_dir)
    return kmeans_segments(rfm_base(star, as_of), k)
