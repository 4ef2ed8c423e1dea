"""Runs over the whole warehouse: from deliveries, by increments, with keys that last, and checked for lost rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from strata.operators import joins
from strata.plans import analytics, incremental, members, recommendations, refresh, silver, warehouse
from strata.plans.incremental import pending_files
from strata.schemas import FEEDS, RAW_TABLES
from strata.sources.feeds import expected_header
from strata.sources.store import TableStore
from strata.sources.tables import read_all_raw, read_feed_lines

AS_OF, LOADED = silver.DEFAULT_AS_OF, dt.datetime(2026, 1, 1)


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def deliveries(spark, files: list[tuple[str, int, list[str]]]):
    """Made-up deliveries for the tests: (file name, day of arrival, data lines)."""
    rows = []
    for name, day, text in files:
        feed = name.rsplit("/", 1)[-1].rsplit("_", 1)[0]
        rows += [(name, n, dt.datetime(2025, 7, day), line) for n, line in enumerate([expected_header(feed), *text], start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, received_at timestamp, line string")


FILES = [
    ("crm/cust_info_20250701.csv", 1, ["1,CU1,Ana,Roy,S,F,2024-01-01", "2,CU2,Bo,Li,M,M,2024-02-01"]),
    ("crm/prd_info_20250701.csv", 1, ["10,AB-CD-P1,Frame,5,R,2024-01-01,", "x,broken"]),
    ("crm/sales_details_20250701.csv", 1, ["SO1,P1,1,20250630,20250701,20250702,10,2,5", "SO2,P2,2,20250630,20250701,20250702,7,1,7"]),
    ("erp/CUST_AZ12_20250701.csv", 1, ["NASCU1,1990-01-01,F"]),
    ("erp/LOC_A101_20250701.csv", 1, ["CU-1,DE", "CU-2,US"]),
    ("erp/PX_CAT_G1V2_20250701.csv", 1, ["AB_CD,Bikes,Frames,Yes"]),
    ("crm/cust_info_20250705.csv", 5, ["1,CU1,Anna,Roy,S,F,2025-01-01", "3,CU3,Cy,Ng,S,M,2025-01-01"]),
    ("crm/prd_info_20250705.csv", 5, ["11,AB-CD-P1,Frame,6,R,2025-01-01,", "12,AB-CD-P0,Fork,3,R,2025-01-01,"]),
    ("erp/LOC_A101_20250705.csv", 5, ["CU-1,US"]),
    ("crm/sales_details_20250705.csv", 5, ["SO3,P0,3,20250704,20250705,20250706,3,1,3"]),
    ("crm/cust_info_20250701.csv", 9, ["1,CU1,Ana,Roy,S,F,2024-01-01", "2,CU2,Bo,Li,M,M,2024-02-01"]),
]


def empty_raw(spark):
    return {n: spark.createDataFrame([], schema) for n, schema in RAW_TABLES.items()}


def test_layers_feed_each_other_through_stored_tables(spark):
    store = fresh_store(spark)
    results = warehouse.load_warehouse(store, deliveries(spark, FILES), AS_OF, LOADED)
    assert {r.status for r in results} == {"ok"} and len(results) == 15 and all(r.seconds >= 0 for r in results)
    assert spark.sql("SELECT cst_firstname FROM bronze.crm_cust_info WHERE cst_id = 1").first()[0] == "Anna"
    names = spark.sql("SELECT first_name, country FROM gold.fact_sales JOIN gold.dim_customers USING (customer_key)").collect()
    assert [tuple(r) for r in names] == [("Cy", None)]
    # a feed with broken lines keeps its bronze table, later layers go on with it
    broken = deliveries(spark, [*FILES, ("crm/prd_info_20250801.csv", 30, ["x"])])
    report = {(r.layer, r.table_name): r for r in warehouse.run_report(store, warehouse.load_warehouse(store, broken, AS_OF, LOADED, max_errors=0)).collect()}
    failed, skipped = report["bronze", "crm_prd_info"], report["bronze", "crm_sales_details"]
    assert (failed.status, failed.row_count) == ("failed", 2) and "exceed" in failed.error
    assert (skipped.status, skipped.row_count, skipped.seconds, skipped.error) == ("skipped", 1, None, None)
    assert report["gold", "fact_sales"].status == "ok"


def test_one_commit_switches_all_gold_views(spark):
    store = fresh_store(spark)
    warehouse.load_warehouse(store, deliveries(spark, FILES), AS_OF, LOADED)
    text = "SELECT (SELECT count(*) FROM gold.fact_sales), (SELECT count(*) FROM gold.dim_customers), (SELECT count(*) FROM gold.dim_products)"
    before = tuple(spark.sql(text).first())
    staged = [store.stage(store.read("gold", n).limit(0), "gold", n) for n in refresh.GOLD_NAMES]
    assert tuple(spark.sql(text).first()) == before
    store.commit(staged, "all three emptied")
    assert tuple(spark.sql(text).first()) == (0, 0, 0)


def test_merging_files_one_by_one_equals_all_at_once(spark):
    lines, raw = deliveries(spark, FILES), empty_raw(spark)
    together = warehouse.refresh_incrementally(fresh_store(spark), raw, lines, AS_OF).collect()
    store = fresh_store(spark)
    for day in (1, 5, 9):
        arrived = lines.where(F.col("received_at") <= F.lit(dt.datetime(2025, 7, day)))
        last = warehouse.refresh_incrementally(store, raw, arrived, AS_OF)
    assert_same_rows(last.collect(), together)
    assert {(r.order_number, r.customer_id, r.country, r.cost) for r in together} == {("SO1", 1, "United States", 6.0), ("SO2", 2, "United States", None), ("SO3", 3, None, 3.0)}
    commits = store.commits()
    warehouse.refresh_incrementally(store, raw, lines, AS_OF)
    assert store.commits() == commits
    assert [r.line for r in store.read("quarantine", "product_history").collect()] == ["x,broken"]
    assert all(pending_files(lines, f, store.loaded_sources("silver", t)) == [] for f, t in (("cust_info", "customer_state"), ("LOC_A101", f"{FEEDS['LOC_A101']}_state")))


def test_a_merge_parses_each_line_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def text(line):
        seen.add(1)
        return line

    read = F.udf(text, "string").asNondeterministic()
    for feed, merge in (("sales_details", incremental.append_sales), ("cust_info", lambda s, d: incremental.upsert_customers(s, empty_raw(spark)["crm_cust_info"], d))):
        before = seen.value
        lines = deliveries(spark, [f for f in FILES if feed in f[0]])
        assert merge(fresh_store(spark), lines.withColumn("line", read("line"))).count() == 3
        assert seen.value - before <= lines.count()


def test_a_merge_leaves_other_buckets_as_they_are(spark):
    store = fresh_store(spark)
    schema = spark.range(1).schema
    for rows in (spark.range(500), spark.range(3)):
        store.commit([store.stage_merge(rows, "silver", "t", F.col("id"), lambda a, b: a.union(b).distinct(), schema)])
        paths = store.paths("silver", "t")
    assert len({p.rsplit("/", 1)[0] for p in paths}) == 2 and len(paths) == 64
    newest = store.log()[-1]
    assert 1 <= len(newest["buckets"]) <= 3
    assert sorted(r.id for r in store.read("silver", "t").collect()) == list(range(500)) and store.rows("silver", "t") == 500


def test_member_keys_survive_refreshes_in_any_grouping(spark):
    lines, raw = deliveries(spark, FILES), empty_raw(spark)
    customers, products = raw["crm_cust_info"], raw["crm_prd_info"]
    together = members.register_members(fresh_store(spark), customers, products, lines).collect()
    store = fresh_store(spark)
    for day in (1, 5, 9):
        members.register_members(store, customers, products, lines.where(F.col("received_at") <= F.lit(dt.datetime(2025, 7, day))))
    assert_same_rows(store.read("gold", "member_keys").collect(), together)
    assert {(r.entity, r.business_key): r.surrogate_key for r in together} == {("customer", "1"): 1, ("customer", "2"): 2, ("customer", "3"): 3, ("product", "P1"): 1, ("product", "P0"): 2}


def test_a_lost_row_is_reported(spark, small):
    store, raw = fresh_store(spark), read_all_raw(spark, small)
    refresh.refresh_warehouse(store, raw, AS_OF, LOADED)
    assert all(r.consistent for r in warehouse.compare_layers(store, raw).where("table_name NOT LIKE 'dim%'").collect())
    lost = store.read("silver", "crm_cust_info").where("cst_id != (SELECT min(cst_id) FROM silver.crm_cust_info)")
    store.write(lost, "silver", "crm_cust_info")
    rows = {(r.layer, r.table_name): r for r in warehouse.compare_layers(store, raw).collect()}
    assert (rows["silver", "crm_cust_info"].missing_keys, rows["silver", "crm_cust_info"].consistent) == (1, False)
    assert (rows["gold", "dim_customers"].extra_keys, rows["gold", "dim_customers"].consistent) == (1, False)


def test_rollback_undoes_a_half_finished_refresh(spark):
    class Log:
        def __init__(self, rows):
            self.rows = [{"commit_id": i, "layer": layer, "note": note} for i, (layer, note) in enumerate(rows, start=1)]

        def log(self):
            return self.rows

    runs = refresh.refresh_runs(Log([("silver", "refresh a"), ("gold", "refresh a"), ("silver", "refresh b")]))
    assert runs == [(2, True), (3, False)]
    assert [commit for commit, done in runs[:-1] if done][-1] == 2


@pytest.mark.parametrize("block", [2, 500])
def test_pairs_of_a_huge_basket_are_counted_once(spark, block):
    rows = [("big", f"p{i}") for i in range(9)] + [("small", "p1"), ("small", "p2")]
    got = analytics.pair_counts(spark.createDataFrame(rows, "order string, product string"), 1, block).collect()
    assert len(got) == 36 and {(r.product_a, r.product_b) for r in got if r.orders == 2} == {("p1", "p2")}


def test_offers_leave_out_what_a_customer_has(spark):
    # Made-up sales for the test.
    sales = spark.createDataFrame([("a", "X", "1"), ("a", "Y", "1"), ("b", "x ", "2"), ("c", "X", None), ("c", "Y", None), ("c", "Z", None)], "sls_ord_num string, sls_prd_key string, sls_cust_id string")
    customers = spark.createDataFrame([(1,), (2,)], "cst_id long")
    products = spark.createDataFrame([("X",), ("Y",)], "prd_key string")
    got = [tuple(r) for r in recommendations.recommend(sales, customers, products, min_orders=1).collect()]
    assert got == [(2, 1, "Y", 2 / 3)]


def test_a_refresh_deals_its_shuffles_by_the_sales(spark, small, monkeypatch):
    name = joins.INITIAL_PARTITIONS
    before = spark.conf.get(name, None)
    monkeypatch.setattr(joins, "ROWS_PER_PARTITION", 50)
    spark.conf.set(name, "8")
    try:
        raw = read_all_raw(spark, small)
        refresh.refresh_warehouse(fresh_store(spark), raw, AS_OF, LOADED)
        assert int(spark.conf.get(name)) == -(-raw["crm_sales_details"].count() // 50)
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
