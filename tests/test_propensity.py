"""Order propensity: better than the average rate, and blind to what happens after the cutoff."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from strata.plans import gold, propensity


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_beats_the_average_rate(spark, folder):
    cutoff = propensity.DEFAULT_CUTOFF
    end = cutoff + dt.timedelta(days=propensity.DEFAULT_HORIZON_DAYS)
    fact = gold.star_from_raw(spark, data_dir(folder), dimensions=("customers",)).fact_sales.where("customer_key IS NOT NULL")
    dates = fact.select("customer_key", "order_date").distinct().collect()
    before = {r.customer_key for r in dates if r.order_date and r.order_date < cutoff}
    after = {r.customer_key for r in dates if r.order_date and cutoff <= r.order_date < end}
    rows = propensity.customer_order_propensity(spark, data_dir(folder)).collect()
    assert len(rows) == len(before) and {r.customer_key for r in rows} == before
    assert all(0 <= r.probability <= 1 for r in rows)
    rate = len(before & after) / len(before)
    error = sum((r.probability - (r.customer_key in after)) ** 2 for r in rows) / len(rows)
    assert error <= 0.85 * rate * (1 - rate)


def test_uses_only_orders_before_the_cutoff(spark):
    cutoff = dt.date(2024, 6, 1)
    # Made-up orders: customer k orders every 10 * k days; one row has no date and one no customer.
    rows = [(k, dt.date(2021, 1, 1) + dt.timedelta(days=10 * k * i)) for k in range(1, 30) for i in range(150 // k)]
    orders = spark.createDataFrame([*rows, (1, None), (None, dt.date(2024, 1, 1)), (99, dt.date(2024, 6, 1))], "customer_key long, order_date date")
    whole = {tuple(r) for r in propensity.propensity(orders, cutoff).collect()}
    known = {tuple(r) for r in propensity.propensity(orders.where(F.col("order_date") < F.lit(cutoff)), cutoff).collect()}
    assert whole == known and {key for key, _ in whole} == set(range(1, 30))
    chance = dict(whole)
    assert chance[1] > 0.8 > chance[29]


def test_nothing_to_learn_from(spark):
    orders = spark.createDataFrame([(1, dt.date(2024, 5, 30))], "customer_key long, order_date date")
    assert [tuple(r) for r in propensity.propensity(orders, dt.date(2024, 6, 1)).collect()] == [(1, 0.5)]
    assert propensity.propensity(orders.limit(0), dt.date(2024, 6, 1)).count() == 0
