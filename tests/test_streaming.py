"""Streams over deliveries: same final tables as the batch jobs, across restarts.

Deliveries of the small table set are laid out as one Parquet file each in a
landing folder, in arrival order; the stream is stopped after the first half
of the deliveries and restarted from its checkpoint for the rest.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck_over
from helpers import assert_same_rows
from strata.schemas import FEED_LINES
from strata.sources.store import TableStore
from strata.sources.tables import read_feed_lines
from strata.streaming import ingest


@pytest.fixture(scope="module")
def deliveries(spark, small):
    """The small set's deliveries, oldest first: (received_at, lines frame)."""
    lines = read_feed_lines(spark, small)
    stamps = sorted({r[0] for r in lines.select("received_at").distinct().collect()})
    return lines, stamps


def land(lines, stamps, folder, first=0):
    for i, at in enumerate(stamps, start=first):
        part = lines.where(F.col("received_at") == F.lit(at))
        part.coalesce(1).write.parquet(os.path.join(folder, f"delivery-{i:05d}"))


def run_in_two_halves(spark, deliveries, start):
    lines, stamps = deliveries
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    store = TableStore(spark, os.path.join(root, "store"))
    checkpoint = os.path.join(root, "checkpoint")
    half = len(stamps) // 2
    land(lines, stamps[:half], landing)
    start(spark, f"{landing}/*", store, checkpoint).awaitTermination()
    land(lines, stamps[half:], landing, first=half)
    start(spark, f"{landing}/*", store, checkpoint).awaitTermination()
    start(spark, f"{landing}/*", store, checkpoint).awaitTermination()
    return store


def start_ingest(spark, landing, store, checkpoint):
    return ingest.start_ingest(spark, landing, store, checkpoint, files_per_batch=3)


def start_customers(spark, landing, store, checkpoint):
    stream = ingest.customer_latest_stream(ingest.delivery_stream(spark, landing, files_per_batch=3))
    return ingest.start_stateful(stream, store, "silver", "customer_latest", checkpoint)


def assert_sales_tables(store, folder):
    con = duck_over(folder)
    for view, sql in (
        (ingest.sales_view, ingest.STREAM_SALES_INGEST_SQL),
        (ingest.late_sales_view, ingest.STREAM_LATE_SALES_SQL),
        (ingest.file_quality_view, ingest.STREAM_QUALITY_COUNTS_SQL),
        (ingest.daily_revenue_view, ingest.STREAM_DAILY_REVENUE_SQL),
    ):
        assert_same_rows(view(store).collect(), con.execute(sql).fetchall())


def test_ingest_across_restart_equals_batch_load(spark, small, deliveries):
    assert_sales_tables(run_in_two_halves(spark, deliveries, start_ingest), small)


def test_split_late_and_resent_deliveries(spark):
    """Made-up sales files: one is split over batches, one lands 60 days late, both are sent again months later."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, os.path.join(root, "store"))

    def lines(name, at, *numbers):
        text = "SO{0},BK-1,7,20250101,20250102,20250103,10,1,10"
        return [(name, n, dt.datetime.fromisoformat(at), text.format(n) if n > 1 else "header") for n in numbers]

    one, two = "drop/sales_details_20250101.csv", "drop/sales_details_20250102.csv"
    batches = [
        lines(one, "2025-01-02", 1, 2, 3),
        lines(one, "2025-01-02", 4) + lines(two, "2025-05-01", 1, 2),  # the rest of a delivery, and a copy before its original
        lines(two, "2025-03-03", 1, 2),
        lines(one, "2025-06-01", 1, 2, 3, 4),
    ]
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, FEED_LINES)
        ingest.ingest_batch(store, batch, i)
        ingest.ingest_batch(store, batch, i)  # as after a restart
    got = sorted((r["file_name"], r["line_no"]) for r in ingest.sales_view(store).collect())
    assert got == [(one, 2), (one, 3), (one, 4), (two, 2)]
    assert [tuple(r) for r in ingest.daily_revenue_view(store).collect()] == [(dt.date(2025, 1, 1), 4, 4, 40.0)]
    assert {r["file_name"]: r["data_lines"] for r in ingest.file_quality_view(store).collect()} == {one: 3, two: 1}
    assert [(r["file_name"], r["delay_days"]) for r in ingest.late_sales_view(store).collect()] == [(two, 61)]


def test_customer_latest_across_restart(spark, small, deliveries):
    store = run_in_two_halves(spark, deliveries, start_customers)
    con = duck_over(small)
    assert_same_rows(ingest.customer_latest_view(store).collect(), con.execute(ingest.STREAM_CUSTOMER_LATEST_SQL).fetchall())
