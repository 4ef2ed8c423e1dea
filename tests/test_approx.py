"""Sketches, samples, PageRank, k-means, forecast and duplicate matching.

Each is checked against an exact or brute-force computation on the same
rows, or against the laws its result must satisfy.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import analytics, approx, forecast, gold, graph, matching, segments, silver
from strata.sources.tables import read_raw


@pytest.fixture(scope="module")
def sales(spark, medium):
    return silver.silver_sales(spark, medium)


def test_monthly_customers_within_five_percent(spark, sales):
    got = {r.order_month: r for r in approx.monthly_customers(sales).collect()}
    exact = sales.where("sls_order_dt IS NOT NULL").groupBy(analytics.month_of("sls_order_dt").alias("m")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct(F.trim("sls_cust_id")).alias("n")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.m].lines == r.lines
        assert abs(got[r.m].approx_customers - r.n) <= 0.05 * r.n


def test_order_value_quantiles_rank_bounds(spark, sales):
    orders = analytics.rollup_orders(sales).where("order_date IS NOT NULL")
    totals = {}
    for r in orders.select(F.year("order_date").alias("y"), "total").collect():
        totals.setdefault(r.y, []).append(r.total)
    for row in approx.order_value_quantiles(sales).collect():
        values = sorted(totals[row.order_year])
        n = len(values)
        assert row.orders == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and any(abs(p - target) <= 0.01 * n + 1e-9 for p in positions)


def test_heavy_hitters_bounds(spark, medium):
    raw = read_raw(spark, medium, "crm_sales_details")
    keys = raw.select(F.upper(F.rtrim("sls_prd_key")).alias("k")).where("k IS NOT NULL")
    n = keys.count()
    exact = {r.k: r[1] for r in keys.groupBy("k").count().collect()}
    got = {r.product_number: r.est_lines for r in approx.heavy_hitters(raw).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.005 * n for k, v in got.items())


def test_sample_is_bounded_and_repeatable(spark, medium):
    a = approx.sample_sales_by_year(spark, medium, 0.05, seed=3)
    first = sorted(map(tuple, a.collect()), key=repr)
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        again = sorted(map(tuple, approx.sample_sales_by_year(spark, medium, 0.05, seed=3).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    assert first == again
    strata = {r[0]: r[1] for r in silver.silver_sales(spark, medium).groupBy(F.year("sls_order_dt")).count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("order_year").count().collect()}
    for year, n in strata.items():
        assert abs(kept.get(year, 0) - 0.05 * n) <= 4 * math.sqrt(0.05 * n) + 2


def test_pagerank_matches_dense_fixed_point(spark, small):
    sales = silver.silver_sales(spark, small)
    got = {r.product_number: r.score for r in graph.product_rank(sales, tolerance=1e-13).collect()}
    items = analytics.basket_items(sales).collect()
    products = sorted({r.product for r in items})
    index = {p: i for i, p in enumerate(products)}
    baskets = {}
    for r in items:
        baskets.setdefault(r.order, set()).add(r.product)
    n = len(products)
    w = np.zeros((n, n))
    for b in baskets.values():
        for x in b:
            for y in b:
                if x != y:
                    w[index[x], index[y]] += 1
    total = w.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[total == 0].sum()
        spread = np.divide(r, total, out=np.zeros(n), where=total > 0)
        r = (1 - 0.85) / n + 0.85 * (w @ spread + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert set(got) == set(products)
    assert max(abs(got[p] - r[index[p]]) for p in products) < 1e-9


def test_kmeans_laws(spark, small):
    star = gold.star_from_raw(spark, small)
    rfm = analytics.rfm_base(star, silver.DEFAULT_AS_OF)
    feats = {r.customer_key: (r.f_recency, r.f_frequency, r.f_spend) for r in segments.standardised_features(rfm).collect()}
    result = {r.customer_key: (r.segment, r.distance) for r in segments.kmeans_segments(rfm, 5).collect()}
    assert set(result) == set(feats)
    members = {}
    for key, (seg, _) in result.items():
        members.setdefault(seg, []).append(np.array(feats[key]))
    assert sorted(members) == list(range(5))
    centers = {s: np.mean(v, axis=0) for s, v in members.items()}
    for key, (seg, dist) in result.items():
        x = np.array(feats[key])
        dists = [np.linalg.norm(x - centers[s]) for s in range(5)]
        assert abs(dist - dists[seg]) < 1e-9
        assert dists[seg] <= min(dists) + 1e-9
    spend = [centers[s][2] for s in range(5)]
    assert spend == sorted(spend)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_not_worse_than_last_month(spark, folder):
    from conftest import data_dir
    star = gold.star_from_raw(spark, data_dir(folder))
    cutoff = forecast.default_cutoff(star)
    result = forecast.forecast(star, cutoff).collect()
    units = {(r.category, r.month): r.units for r in forecast.monthly_units(star).collect()}
    assert result and all(r.forecast_units >= 0 for r in result)
    ours, naive = [], []
    for r in result:
        actual = units.get((r.category, r.forecast_month), 0.0)
        if actual > 0:
            last = units.get((r.category, cutoff), 0.0)
            ours.append(abs(r.forecast_units - actual) / actual)
            naive.append(abs(last - actual) / actual)
    assert ours and np.mean(ours) <= np.mean(naive) + 1e-12


def test_duplicate_customers_need_a_rare_name_or_the_same_birth_date(spark):
    # Made-up customers for the test: a crowd in which many people are called Anna or Lee, and some registered twice.
    day = dt.date(1980, 5, 17)
    crowd = [(1000 + i, "Anna", f"Crowd{chr(97 + i % 26)}{chr(97 + i // 26)}xyz", None) for i in range(100)]
    crowd += [(2000 + i, f"Guest{chr(97 + i % 26)}{chr(97 + i // 26)}xyz", "Lee", None) for i in range(100)]
    rows = crowd + [
        (1, "José", "Zubiri", None), (2, " jose", "ZUBIRI ", None),  # an accent, case and padding
        (3, "Jon", "Quellmann", None), (4, "John", "Quellmann", None),  # one letter
        (5, "Renves", "Tamidor", None), (6, "Renveßs", "Tamidor", None),  # an inserted accented letter
        (7, "Anna", "Lee", day), (8, "Anna", "Lee", dt.date(1955, 1, 2)), (9, "Anna", "Lee", None), (10, "Ana", "Lee", day),
        (11, "林志", "明", None), (12, " 林志", "明 ", None), (13, "林", "明", None),
        (14, "", "Nameless", day), (15, None, "Nameless", day), (None, "Jon", "Quellmann", day), (3, "Jon", "Quellmann", None),
    ]
    customers = spark.createDataFrame(
        [(i, f"CU{i}", first, last, born) for i, first, last, born in rows],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, birthdate date",
    )
    found = {r.cst_id: (r.original_id, r.evidence) for r in matching.duplicate_customers(customers).collect()}
    assert found == {2: (1, "rare_name"), 4: (3, "rare_name"), 6: (5, "rare_name"), 10: (7, "birthdate"), 12: (11, "rare_name")}
    assert matching.duplicate_customers(customers.limit(0)).count() == 0


def test_near_spellings_equal_a_comparison_of_all_names(spark):
    names = ["jon", "john", "joan", "jan", "jo", "ana", "anna", "hanna", "nana", "mikael", "michael", "mikal", "明"]

    def one_apart(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    expected = {(a, b) for a in names for b in names if min(len(a), len(b)) >= 3 and one_apart(a, b)}
    got = matching.near_spellings(spark.createDataFrame([(n,) for n in [*names, "jon"]], "name string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_rows_are_input_rows(spark, folder):
    from collections import Counter

    from conftest import data_dir
    from strata.plans import quality

    source = data_dir(folder)
    shown = Counter(map(tuple, quality.preview_rows(spark, source).collect()))
    table = Counter(map(tuple, read_raw(spark, source, "erp_loc_a101").collect()))
    assert sum(shown.values()) == min(5, sum(table.values()))
    assert all(table[row] >= n for row, n in shown.items())
