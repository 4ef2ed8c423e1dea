"""Centrality of products in the co-purchase graph (weighted PageRank).

The graph links two products with weight w(a, b) = number of baskets holding
both.  Materialising those edges means emitting every pair inside every
basket, which explodes for large orders.  The iteration never needs them:

    sum_b w(a, b) r(b) / W(b)  =  sum over baskets B holding a of (S_B - r(a) / W(a))
    with S_B = sum over products b in B (with W(b) > 0) of r(b) / W(b)
    and  W(b) = sum over baskets B holding b of (|B| - 1)

so each step is a sum per basket and a sum per product over the
(basket, product) rows.  Those rows are partitioned and sorted by basket once
and checkpointed, so the per-basket sum needs no shuffle and no sort; the
per-product sum combines map-side.  Baskets of one product link nothing and
are left out of the steps.

Products without edges all have the same score, which follows directly.  For
the others, r(b) / W(b) solves a symmetric system, because w(a, b) = w(b, a).
Conjugate gradients solve it in far fewer steps than repeating the formula.
The vectors have one row per product, are broadcast into a step only under
the size bound, and are checkpointed each step so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import DEFAULT_BROADCAST_ROWS
from strata.plans import silver
from strata.plans.analytics import basket_items
from strata.session import checkpoint_dir, shuffle_partitions

DAMPING = 0.85
TOLERANCE = 1e-12
MAX_ITERATIONS = 300


def product_rank(
    silver_sales: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """PageRank score per product of the co-purchase graph; scores sum to 1.

    Iterates until both sides of the scores' equations differ by less than
    ``tolerance`` in all; raises an error if they don't within ``max_iterations``.
    """
    spark = silver_sales.sparkSession
    checkpoint_dir(spark)
    basket = Window.partitionBy("order").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    items = (
        basket_items(silver_sales)
        .repartition(shuffle_partitions(spark), "order")
        .withColumn("_size", F.count(F.lit(1)).over(basket))
        .checkpoint(eager=True)
    )
    degree = items.groupBy("product").agg(
        F.sum(F.col("_size") - 1).alias("_w"), F.count_if(F.col("_size") > 1).alias("_k")
    ).checkpoint(eager=True)
    n, alone = degree.agg(F.count(F.lit(1)), F.count_if(F.col("_w") == 0)).first()
    if n == 0:
        return spark.createDataFrame([], "product_number string, score double")
    base = (1.0 - damping) / (n - damping * alone)
    unlinked = degree.where(F.col("_w") == 0).select(F.col("product").alias("product_number"), F.lit(base).alias("score"))
    if n == alone:
        return unlinked
    shared = items.where(F.col("_size") > 1).select("order", "product")
    # v = r / W so far, what its equation still lacks, and the direction of the next step
    state = degree.where(F.col("_w") > 0).select(
        "product", "_w", "_k", F.lit(0.0).alias("_v"), F.lit(base).alias("_lack"), (F.lit(base) / F.col("_w")).alias("_to")
    )
    weight = state.agg(F.sum(F.col("_lack") * F.col("_to"))).first()[0]
    for _ in range(max_iterations):
        to = state.select("product", "_to")
        per_item = shared.join(F.broadcast(to) if n <= DEFAULT_BROADCAST_ROWS else to, "product")
        incoming = per_item.select("product", F.sum("_to").over(basket).alias("_s")).groupBy("product").agg(F.sum("_s").alias("_in"))
        gain = F.col("_w") * F.col("_to") - F.lit(damping) * (F.col("_in") - F.col("_k") * F.col("_to"))
        step = state.join(incoming, "product").withColumn("_gain", gain).drop("_in").checkpoint(eager=True)
        length = weight / step.agg(F.sum(F.col("_to") * F.col("_gain"))).first()[0]
        state = step.withColumn("_v", F.col("_v") + F.lit(length) * F.col("_to")).withColumn("_lack", F.col("_lack") - F.lit(length) * F.col("_gain")).drop("_gain")
        lack, left = state.agg(F.sum(F.abs("_lack")), F.sum(F.col("_lack") * F.col("_lack") / F.col("_w"))).first()
        if lack < tolerance:
            break
        state = state.withColumn("_to", F.col("_lack") / F.col("_w") + F.lit(left / weight) * F.col("_to"))
        weight = left
    else:
        raise RuntimeError(f"scores still lack {lack} after {max_iterations} iterations")
    return state.select(F.col("product").alias("product_number"), (F.col("_v") * F.col("_w")).alias("score")).unionByName(unlinked)


def copurchase_product_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_rank(silver.silver_sales(spark, source_dir))
