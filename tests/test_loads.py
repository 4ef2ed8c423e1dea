"""Loads, failures, reruns and rollback on the versioned store."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from strata.plans import bronze, incremental, refresh, silver
from strata.schemas import FEED_LINES
from strata.sources.store import TableStore
from strata.sources.tables import read_all_raw, read_feed_lines, read_raw

T0 = dt.datetime(2025, 7, 1, 6, 0, 0)


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def lines_frame(spark, files: dict[str, list[str]], at: dt.datetime = T0):
    rows = [(name, i + 1, at, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, FEED_LINES)


# Made-up delivered lines for the tests, with deliberately malformed rows.
HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,cst_create_date"
GOOD = ["1,CU1,Ana,Roy,S,F,2024-01-01\r", "2,CU2,Bo,Li,M,M,2024-02-01", "", "3,CU3, Cy ,Ng,,,"]
BAD = [
    "4,CU4,Di,Wu,S,F",
    "5,CU5,Ed,Ko,S,F,2024-02-30",
    "x6,CU6,Fa,Lu,S,F,2024-01-01",
    "7,CU7," + "N" * 51 + ",Ma,S,F,2024-01-01",
    "8,CU8,Gi,Po,S,F,2024-01-01,extra",
]


def test_feed_lines_bind_and_reject(spark):
    lines = lines_frame(spark, {"source_crm/x/cust_info_20250701.csv": [HEADER, *GOOD, *BAD]})
    rejects = {r.line_no: r.reason for r in bronze.quarantine(lines).collect()}
    assert rejects == {6: "field_count", 7: "conversion", 8: "conversion", 9: "too_long", 10: "field_count"}
    from strata.sources import feeds
    bound = feeds.bind(feeds.with_file_parts(lines), "cust_info", keep=("line_no",))
    ok = {r.line_no: r for r in bound.where("reason IS NULL").collect()}
    assert sorted(ok) == [2, 3, 5]
    assert ok[2].cst_create_date == dt.date(2024, 1, 1) and ok[2].cst_gndr == "F"
    assert ok[5].cst_firstname == " Cy " and ok[5].cst_material_status is None and ok[5].cst_create_date is None


def test_bronze_stops_at_first_failing_feed_and_keeps_old_tables(spark):
    store = fresh_store(spark)
    good = lines_frame(spark, {
        "source_crm/x/cust_info_20250701.csv": [HEADER, *GOOD],
        "source_crm/x/prd_info_20250701.csv": ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
                                               "1,AB-CD-P1,Frame,1.5,R,2024-01-01,"],
    })
    first = bronze.load_bronze(store, good, max_errors=0)
    assert [(r.feed, r.status) for r in first][:2] == [("cust_info", "ok"), ("prd_info", "ok")]
    before = {r.cst_id for r in store.read("bronze", "crm_cust_info").collect()}
    later = dt.datetime(2025, 8, 1)
    bad = lines_frame(spark, {"source_crm/x/cust_info_20250801.csv": [HEADER, GOOD[0], *BAD]}, later)
    second = bronze.load_bronze(store, good.unionByName(bad), max_errors=2)
    assert (second[0].feed, second[0].status, second[0].rows, second[0].rejected) == ("cust_info", "failed", None, 5)
    assert all(r.status == "skipped" and r.rejected is None for r in second[1:])
    assert {r.cst_id for r in store.read("bronze", "crm_cust_info").collect()} == before
    assert {r.line_no for r in store.read("quarantine", "cust_info").collect()} == {3, 4, 5, 6, 7}


def test_failed_write_keeps_previous_version(spark):
    store = fresh_store(spark)
    store.write(spark.range(3), "silver", "t")
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write(failing, "silver", "t")
    assert sorted(r.id for r in store.read("silver", "t").collect()) == [0, 1, 2]


def test_silver_load_twice_gives_same_tables(spark, small):
    store = fresh_store(spark)
    raw = read_all_raw(spark, small)
    loaded_at = dt.datetime(2026, 1, 1)
    first = refresh.load_silver(store, raw, silver.DEFAULT_AS_OF, loaded_at)
    snapshot = {n: store.read("silver", n).collect() for n in raw}
    second = refresh.load_silver(store, raw, silver.DEFAULT_AS_OF, loaded_at)
    assert [(r.table_name, r.status, r.rows) for r in first] == [(r.table_name, r.status, r.rows) for r in second]
    for n in raw:
        assert_same_rows(store.read("silver", n).collect(), snapshot[n])
    assert store.read("silver", "crm_cust_info").where("cst_id IS NULL").count() == 0
    assert {r[0] for r in store.read("silver", "crm_sales_details").select("dwh_create_date").distinct().collect()} == {loaded_at}


def test_refresh_rerun_and_rollback(spark, small):
    store = fresh_store(spark)
    raw = read_all_raw(spark, small)
    one = refresh.refresh_warehouse(store, raw, silver.DEFAULT_AS_OF, dt.datetime(2026, 1, 1))
    fact_one = store.read("gold", "fact_sales").collect()
    two = refresh.refresh_warehouse(store, raw, silver.DEFAULT_AS_OF, dt.datetime(2026, 1, 2))
    assert [(r.layer, r.table_name, r.rows) for r in one] == [(r.layer, r.table_name, r.rows) for r in two]
    assert_same_rows(store.read("gold", "fact_sales").collect(), fact_one)
    refresh.rollback(store)
    stamps = store.read("silver", "crm_prd_info").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [dt.datetime(2026, 1, 1)]
    assert spark.sql("SELECT count(*) FROM gold.fact_sales").first()[0] == len(fact_one)


def test_sales_append_loads_each_line_once(spark, small):
    store = fresh_store(spark)
    lines = read_feed_lines(spark, small)
    first = incremental.append_sales(store, lines).count()
    again = incremental.append_sales(store, lines).count()
    assert first == again
    dupes = incremental.append_sales(store, lines).groupBy("file_name", "line_no").count().where("count > 1").count()
    assert dupes == 0


def test_sales_append_quarantines_rejected_lines(spark):
    # Made-up deliveries for the test: the second data line has too few fields, and the file is sent twice.
    import datetime as dt
    from strata.sources.feeds import expected_header
    name = "source_crm/sales_details_20260101.csv"
    text = [expected_header("sales_details"), "SO1,P1,1,20250101,20250102,20250103,10,1,10", "SO2,broken"]
    rows = [(name, n, line, dt.datetime(2026, 1, day)) for day in (2, 3) for n, line in enumerate(text, start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")
    store = fresh_store(spark)
    for _ in range(2):
        assert incremental.append_sales(store, lines).count() == 1
        assert [(r.line_no, r.line) for r in store.read("quarantine", "sales_incremental").collect()] == [(3, "SO2,broken")]


def test_customer_upsert_one_file_at_a_time_equals_all_at_once(spark, medium):
    lines = read_feed_lines(spark, medium)
    base = read_raw(spark, medium, "crm_cust_info")
    together = incremental.upsert_customers(fresh_store(spark), base, lines).collect()
    store = fresh_store(spark)
    for name in incremental.pending_files(lines, "cust_info", set()):
        incremental.upsert_customers(store, base, lines, files=[name])
    assert_same_rows(incremental.customer_view(store).collect(), together)
    assert incremental.pending_files(lines, "cust_info", store.loaded_sources("silver", "customer_state")) == []


def test_customer_history_closes_previous_versions(spark, small):
    history = incremental.customer_history_merge(spark, small, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    current = history.where("is_current").groupBy("cst_id").count()
    assert current.where("count != 1").count() == 0
    open_but_old = history.where("NOT is_current AND valid_to IS NULL AND valid_from IS NOT NULL")
    assert open_but_old.count() == 0


def test_over_long_text_fails_that_table_only(spark, small):
    store = fresh_store(spark)
    raw = read_all_raw(spark, small)
    refresh.load_silver(store, raw, silver.DEFAULT_AS_OF, dt.datetime(2026, 1, 1))
    before = store.read("silver", "erp_loc_a101").count()
    # A made-up over-long country name, to break the 50-character limit of one table.
    raw["erp_loc_a101"] = raw["erp_loc_a101"].withColumn("cntry", F.lit("X" * 51))
    results = {r.table_name: r.status for r in refresh.load_silver(store, raw, silver.DEFAULT_AS_OF, dt.datetime(2026, 1, 2))}
    assert results["erp_loc_a101"] == "failed"
    assert all(status == "ok" for name, status in results.items() if name != "erp_loc_a101")
    assert store.read("silver", "erp_loc_a101").count() == before


def test_quality_report_is_stored_with_run_time(spark, small):
    from strata.plans import quality
    store = fresh_store(spark)
    raw = read_all_raw(spark, small)
    for day in (1, 2):
        quality.store_quality_report(store, raw, silver.DEFAULT_AS_OF, dt.datetime(2026, 1, day))
    stored = store.read("quality", "quality_report")
    assert {r[0] for r in stored.select("run_at").distinct().collect()} == {dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)}
    assert stored.count() == 2 * quality.quality_report(spark, small).count()


def write_text(folder, name, lines, newline="\n"):
    import os
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines) + newline)


def test_rollback_never_returns_to_a_version_that_was_rolled_back():
    class Log:
        def __init__(self, notes):
            self.rows = [{"commit_id": i, "layer": "gold", "note": note} for i, note in enumerate(notes, start=1)]

        def log(self):
            return self.rows

    good_bad_back_bad = Log(["refresh good", "refresh bad", "rollback to 1", "refresh worse"])
    assert refresh.refresh_runs(good_bad_back_bad) == [(1, True), (4, True)]
