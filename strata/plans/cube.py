"""Every total that a sales dashboard drills into, computed once and stored.

A dashboard drills by time, product and country. Counts of distinct orders and
customers can't be added up from finer totals, because an order may hold several
categories, so each drill level needs its own. They come from one shuffle: every
order (or customer) is reduced to the few finest cells it touches, and only then
spread over all levels, where it counts once per group. Cells and groups are
numbers there, because a reseller's orders touch nearly all of them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import sized
from strata.operators.surrogate import with_surrogate_key
from strata.plans import gold
from strata.plans.sqlref import with_ctes
from strata.schemas import SALES_CUBE
from strata.sources.store import TableStore, run_root
from strata.sources.tables import stored

#: What each drill level keeps of a cell; columns that a level leaves out are null.
TIME_LEVELS = {"all": None, "year": "year", "month": "month"}
PRODUCT_LEVELS = {"all": (), "category": ("category",), "subcategory": ("category", "subcategory")}
CUSTOMER_LEVELS = {"all": (), "country": ("country",)}
# More than the months up to the year 9999, counted from the year 0; 0 stands for a missing date.
MONTHS = 120_000


def drill_groups(cell: Column) -> Column:
    """The groups that a cell (period, category, subcategory, country) belongs to, one for each combination of levels."""
    groups = []
    for time, goods, place in product(TIME_LEVELS, PRODUCT_LEVELS, CUSTOMER_LEVELS):
        kept = PRODUCT_LEVELS[goods] + CUSTOMER_LEVELS[place]
        unit = TIME_LEVELS[time]
        period = F.trunc(cell["period"], unit) if unit else F.lit(None).cast("date")
        texts = [(cell[c] if c in kept else F.lit(None).cast("string")).alias(c) for c in ("category", "subcategory", "country")]
        levels = [F.lit(level).alias(f"{name}_level") for name, level in (("time", time), ("product", goods), ("customer", place))]
        groups.append(F.struct(*levels, period.alias("period"), *texts))
    return F.array(*groups)


def _numbered(cells: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Numbers for the goods (with the first number of their category) and countries of ``cells``, and how many there are."""
    goods = with_surrogate_key(cells.select("category", "subcategory").distinct(), "goods", ["category", "subcategory"])
    first = goods.groupBy(F.col("category").alias("_c")).agg(F.min("goods").alias("kind"))
    goods = goods.join(first, F.col("category").eqNullSafe(F.col("_c"))).drop("_c")
    places = with_surrogate_key(cells.select("country").distinct(), "place", ["country"])
    return goods, places, goods.count(), places.count()


def group_numbers(cell: Column, goods: int, places: int) -> Column:
    """A number for each group of ``drill_groups``, in the same order."""
    numbers = []
    for level, (time, good, place) in enumerate(product(TIME_LEVELS, PRODUCT_LEVELS, CUSTOMER_LEVELS)):
        month = {"all": F.lit(0), "year": F.floor(cell["month"] / 12) * 12, "month": cell["month"]}[time]
        kind = {"all": F.lit(0), "category": cell["kind"], "subcategory": cell["goods"]}[good]
        where = cell["place"] if place == "country" else F.lit(0)
        numbers.append(((F.lit(level).cast("bigint") * MONTHS + month) * (goods + 1) + kind) * (places + 1) + where)
    return F.array(*numbers)


def _distinct_counts(cells: DataFrame, key: str, name: str, goods: int, places: int) -> DataFrame:
    """How many distinct keys each group has; null keys don't count."""
    touched = cells.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("cell").alias("cells"))
    groups = F.array_distinct(F.flatten(F.transform("cells", lambda cell: group_numbers(cell, goods, places))))
    return touched.select(F.explode(groups).alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias(name))


def sales_totals(star: DataFrame) -> DataFrame:
    """Lines, distinct orders and customers, units and revenue of every drill group.

    ``star`` holds the fact's rows with category, subcategory and country. Missing
    dates and texts form groups of their own.
    """
    texts = ["category", "subcategory", "country"]
    rows = stored(star.select(F.trunc("order_date", "month").alias("period"), *texts, "order_number", "customer_key", "quantity", "sales_amount"))
    finest = rows.groupBy("period", *texts).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue")
    ).checkpoint(eager=True)
    goods, places, *counts = _numbered(finest)
    month = F.coalesce(F.year("period") * 12 + F.month("period") - 1, F.lit(0)).cast("bigint").alias("month")

    def numbered(df: DataFrame) -> DataFrame:
        g, p = sized(goods.withColumnsRenamed({"category": "_c", "subcategory": "_s"})), sized(places.withColumnRenamed("country", "_p"))
        df = df.join(g, F.col("category").eqNullSafe(F.col("_c")) & F.col("subcategory").eqNullSafe(F.col("_s")))
        df = df.join(p, F.col("country").eqNullSafe(F.col("_p")))
        return df.withColumn("cell", F.struct(month, "goods", "kind", "place"))

    pairs = F.arrays_zip(drill_groups(F.struct("period", *texts)).alias("drill"), group_numbers(F.col("cell"), *counts).alias("group"))
    sums = numbered(finest).select(F.explode(pairs).alias("own"), "lines", "units", "revenue").select("own.drill", "own.group", "lines", "units", "revenue")
    cells = numbered(rows).select("cell", "order_number", "customer_key")
    parts = sums.unionByName(_distinct_counts(cells, "order_number", "orders", *counts), allowMissingColumns=True)
    parts = parts.unionByName(_distinct_counts(cells, "customer_key", "customers", *counts), allowMissingColumns=True)
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "orders", "customers", "units", "revenue")]
    return parts.groupBy("group").agg(F.max("drill").alias("drill"), *totals).select("drill.*", "lines", "orders", "customers", "units", "revenue")


def sales_cube(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the totals as gold table ``sales_cube`` and return them."""
    star = gold.star_from_raw(spark, source_dir).joined(["category", "subcategory"], ["country"])
    store = TableStore(spark, store_root or run_root(spark, "cube"))
    store.write(sales_totals(star), "gold", "sales_cube", "sales cube", schema=SALES_CUBE)
    return store.read("gold", "sales_cube", SALES_CUBE)


# Reference SQL (DuckDB dialect) over the raw tables.

SALES_CUBE_SQL = with_ctes(
    gold.STAR_SQL_CTES | {
        "cells": """
SELECT *, CAST(date_trunc('year', order_date) AS DATE) AS y, CAST(date_trunc('month', order_date) AS DATE) AS m FROM star"""
    },
    """
SELECT CASE WHEN grouping(m) = 0 THEN 'month' WHEN grouping(y) = 0 THEN 'year' ELSE 'all' END AS time_level,
       CASE WHEN grouping(subcategory) = 0 THEN 'subcategory' WHEN grouping(category) = 0 THEN 'category' ELSE 'all' END AS product_level,
       CASE WHEN grouping(country) = 0 THEN 'country' ELSE 'all' END AS customer_level,
       CASE WHEN grouping(m) = 0 THEN m ELSE y END AS period, category, subcategory, country,
       count(*) AS lines, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(sales_amount), 0.0) AS revenue
FROM cells GROUP BY ROLLUP (y, m), ROLLUP (category, subcategory), ROLLUP (country)
""",
)
