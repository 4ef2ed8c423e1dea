"""Reports whose work must not grow faster than the sales they read, on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from strata.operators import joins
from strata.plans import analytics, cube, gold, graph, recommendations, segments


def test_offers_need_only_the_first_part_of_a_long_list(spark):
    """Everybody has product 0, which sells with 400 others."""
    likely = spark.range(1, 401).select(F.lit("0").alias("given"), F.col("id").cast("string").alias("product"), (1 / F.col("id")).alias("chance"))
    bought = spark.range(50).select(F.col("id").alias("cst_id"), F.explode(F.array(F.lit("0"), F.lit("1"))).alias("given"))
    near = recommendations.candidates(bought, likely, 5).collect()
    assert {(r.cst_id, r.product) for r in near} >= {(c, str(p)) for c in range(50) for p in range(2, 7)}
    assert len(near) <= 50 * (5 + 2)


def test_totals_read_the_sales_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def day(i):
        seen.add(1)
        return dt.date(2020 + i % 3, 1 + i % 12, 1)

    star = spark.range(40).select(
        F.udf(day, "date")("id").alias("order_date"), F.lit("a").alias("category"), F.lit(None).cast("string").alias("subcategory"), F.lit("x").alias("country"),
        F.col("id").cast("string").alias("order_number"), (F.col("id") % 4).alias("customer_key"), F.lit(2).alias("quantity"), F.lit(1.5).alias("sales_amount"),
    )
    total = next(r for r in cube.sales_totals(star).collect() if (r.time_level, r.product_level, r.customer_level) == ("all", "all", "all"))
    assert (total.lines, total.orders, total.customers, total.units, total.revenue) == (40, 40, 4, 80, 60.0)
    assert seen.value == 40


def test_scores_of_a_chain_of_products_need_few_steps(spark):
    """Each basket holds two neighbours; one product is only sold alone."""
    n = 12
    rows = [(str(b), f"P{b + i:02}") for b in range(n - 1) for i in (0, 1)] + [("alone", "P99")]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    got = {r.product_number: r.score for r in graph.product_rank(sales, max_iterations=15).collect()}
    links = np.diag(np.ones(n - 1), 1) + np.diag(np.ones(n - 1), -1)
    links = np.pad(links / links.sum(0), (0, 1))
    links[:, n] = 1 / (n + 1)
    expected = np.linalg.solve(np.eye(n + 1) - 0.85 * links, np.full(n + 1, 0.15 / (n + 1)))
    assert np.allclose([got[p] for p in sorted(got)], expected, atol=1e-11)


def test_order_rollup_does_not_multiply_lines(spark, small):
    assert "Expand" not in analytics.order_rollup(spark, small)._jdf.queryExecution().executedPlan().toString()


def test_segments_compute_the_customers_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def days(i):
        seen.add(1)
        return i * i

    rfm = spark.range(30).select(
        F.col("id").alias("customer_key"), F.udf(days, "int")("id").alias("recency_days"), (F.col("id") % 7 + 1).alias("frequency"), (F.col("id") * 1.5).alias("monetary")
    )
    got = segments.kmeans_segments(rfm, 3).collect()
    assert {r.customer_key for r in got} == set(range(30)) and {r.segment for r in got} == {0, 1, 2}
    assert seen.value == 30


def test_lifetime_value_joins_customers_to_their_totals(spark):
    """Order lines meet no dimension: only one row per customer does."""
    lines = spark.createDataFrame(
        [(k % 2 + 1, str(k // 4), dt.date(2024, 1, 1 + k), 2.0) for k in range(20)] + [(None, "x", None, 9.0)],
        "customer_key long, order_number string, order_date date, sales_amount double",
    )
    people = spark.createDataFrame([(1, 11), (2, 12), (3, 13)], "customer_key long, customer_id long")
    value = analytics.lifetime_value(gold.Star(people, None, lines))
    assert {tuple(r) for r in value.collect()} == {
        (1, 11, dt.date(2024, 1, 1), dt.date(2024, 1, 19), 5, 10, 20.0, 4.0), (2, 12, dt.date(2024, 1, 2), dt.date(2024, 1, 20), 5, 10, 20.0, 4.0)
    }
    plan = value._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_shuffles_get_more_partitions_with_more_rows(spark):
    name = joins.INITIAL_PARTITIONS
    before = spark.conf.get(name, None)
    try:
        joins.ensure_adaptive(spark, 50_000_000)
        assert int(spark.conf.get(name)) == 100
        joins.ensure_adaptive(spark, 300_000_000)
        assert int(spark.conf.get(name)) == 600
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
