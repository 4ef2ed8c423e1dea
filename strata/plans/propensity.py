"""Each customer's chance of ordering again soon, learned from the sales history.

Customers are described as of a day by how often they ordered in the two years before and
how long ago they last did.  The same description is taken at earlier days whose following
weeks are already known, and the share of such customers who then ordered is the chance.
Rare combinations lean on the share of all customers who ordered as often.

Everything learned is a table of counts with at most one row per pair of levels, so it
is exact, the same on every run, and small enough for every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import sized
from strata.plans import gold

DEFAULT_CUTOFF = dt.date(2025, 2, 1)
DEFAULT_HORIZON_DAYS = 90
#: Earlier days to learn from, one horizon apart.
ORIGINS = 4
ACTIVE_DAYS = 730
#: Order days within ACTIVE_DAYS, and days since the last order, from which the next level begins.
ORDER_LEVELS = [1, 2, 3, 4, 6, 8, 11, 15, 20, 30]
RECENCY_LEVELS = [31, 91, 181, 366, 731]
#: Customers' worth of evidence that a wider group gives to a narrower one.
WEIGHT = 20


def _level(value: Column, starts: list[int]) -> Column:
    return sum((value >= start).cast("int") for start in starts)


def snapshots(orders: DataFrame, cutoff: dt.date, horizon_days: int, origins: int = ORIGINS) -> DataFrame:
    """Customers as of the cutoff (``back`` 0) and of earlier days: their levels, and whether they ordered next.

    ``orders`` has customer_key and order_date.  No order from the cutoff on is used.
    """
    known = orders.where((F.col("order_date") < F.lit(cutoff)) & F.col("customer_key").isNotNull()).select("customer_key", "order_date").distinct()
    age = F.datediff(F.lit(cutoff), "order_date")
    placed = known.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(origins)))).withColumn("age", age - F.col("back") * horizon_days)
    seen = placed.where(F.col("age") > -horizon_days).groupBy("customer_key", "back").agg(
        F.count_if(F.col("age").between(1, ACTIVE_DAYS)).alias("orders"),
        F.min(F.when(F.col("age") > 0, F.col("age"))).alias("recency"),
        F.max((F.col("age") <= 0).cast("int")).alias("ordered"),
    )
    levels = [_level(F.col("orders"), ORDER_LEVELS).alias("often"), _level(F.col("recency"), RECENCY_LEVELS).alias("long_ago")]
    return seen.where("recency IS NOT NULL").select("customer_key", "back", *levels, "ordered")


def propensity(orders: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Per customer with an order before the cutoff: the chance of one within ``horizon_days`` from then on.

    Without any earlier day to learn from, every customer gets one half.
    """
    taken = snapshots(orders, cutoff, horizon_days)
    counts = [F.count("*").alias("n"), F.sum("ordered").alias("ordered")]
    past = taken.where("back > 0")
    n, ordered = past.agg(F.count("*"), F.coalesce(F.sum("ordered"), F.lit(0))).first()
    share = F.lit((ordered + 1) / (n + 2))
    often = past.groupBy("often").agg(*counts).select("often", ((F.col("ordered") + WEIGHT * share) / (F.col("n") + WEIGHT)).alias("wide"))
    both = past.groupBy("often", "long_ago").agg(*counts)
    now = taken.where("back = 0").drop("ordered").join(F.broadcast(often), "often", "left").join(F.broadcast(both), ["often", "long_ago"], "left")
    wide = F.coalesce("wide", share)
    chance = (F.coalesce("ordered", F.lit(0)) + WEIGHT * wide) / (F.coalesce("n", F.lit(0)) + WEIGHT)
    return now.select("customer_key", chance.alias("probability"))


def customer_order_propensity(
    spark: SparkSession, source_dir: str, cutoff: dt.date = DEFAULT_CUTOFF, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    star = gold.star_from_raw(spark, source_dir, dimensions=("customers",))
    names = sized(star.dim_customers.select("customer_key", "customer_id"))
    return propensity(star.fact_sales, cutoff, horizon_days).join(names, "customer_key").select("customer_key", "customer_id", "probability")
