"""Structured Streaming jobs over delivered feed lines.

Deliveries land as Parquet files of lines (file name, line number, arrival
time, text); a file source reads them in arrival order.  Each delivery file
is read whole by one micro-batch, and all jobs give the same final result
however the deliveries are cut into batches.

Exactly-once results come from three rules:

* Every micro-batch goes through ``foreachBatch`` into the versioned store,
  and its commit records the batch id; a batch that runs again after a
  restart finds its id and adds nothing.  A store and a checkpoint therefore
  belong together.
* A sales file counts in its earliest delivery.  Rows and totals are stored
  with the arrival time of their delivery, and readers take those of the
  earliest one.  So a delivery may be split over batches, land late or be
  re-sent at any time, and no line is lost or counted twice.
* The newest customer records are kept in Spark's checkpointed state store,
  and changed ones are appended as a change log; readers take each key's
  greatest entry, which re-sent lines leave as it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.plans import silver
from strata.plans.bronze import QUARANTINE_COLUMNS
from strata.plans.bronze import CSV_REJECT_QUARANTINE_SQL, sql_first_delivery_rows
from strata.plans.incremental import SALES_COLUMNS, SALES_INCREMENTAL_LOAD_SQL, SALES_INCREMENTAL_SCHEMA
from strata.plans.sqlref import with_ctes
from strata.schemas import CRM_CUST_INFO, FEED_LINES, column_names
from strata.sources import feeds as fl
from strata.sources.store import TableStore, run_root

DEFAULT_MAX_DELAY_DAYS = 30

QUALITY_COUNTS = ("data_lines", "rejected", "bad_order_date", "amount_repaired", "price_derived")


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered lines as a stream, one or more delivery files per micro-batch."""
    reader = spark.readStream.schema(FEED_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def table_as_landing(source_dir: str) -> str:
    """The feed-lines table's own files as a stream source path.

    A glob, so that a table stored as a single file and one stored as a
    folder of files both work.
    """
    return f"{source_dir.rstrip('/')}/feed_line[s].parquet"


def _feed_rows(batch: DataFrame, feed: str) -> DataFrame:
    return fl.bind(fl.with_file_parts(batch), feed, keep=("file_name", "file_date", "line_no", "received_at", "line"))


def earliest_only(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of each file's earliest delivery; both frames carry ``file_name`` and ``received_at``."""
    firsts = deliveries.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return rows.join(firsts, ["file_name", "received_at"], "left_semi")


def _run(query_builder, checkpoint: str, name: str) -> StreamingQuery:
    q = query_builder.option("checkpointLocation", checkpoint).queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    return q.trigger(availableNow=True).start()


# Ingest: sales lines, late lines, per-file quality counts and revenue per order date.

def ingest_batch(store: TableStore, batch: DataFrame, batch_id: int, max_delay_days: int = DEFAULT_MAX_DELAY_DAYS) -> None:
    """Apply one micro-batch of delivered lines to the sales tables."""
    marker = f"batch-{batch_id}"
    if marker in store.loaded_sources("silver", "sales_stream"):
        return
    sales_lines = batch.where(fl.feed_of("file_name") == F.lit("sales_details"))
    arrivals = sales_lines.select("file_name", "received_at").union(_deliveries(store))
    lines = earliest_only(sales_lines, arrivals).persist()
    bound = _feed_rows(lines, "sales_details").persist()
    try:
        if lines.isEmpty():
            return
        accepted = bound.where(F.col("reason").isNull())
        cleaned = silver.clean_sales(accepted, keep=("file_name", "line_no", "received_at"))
        late = cleaned.where(F.col("sls_order_dt").isNotNull()).select(
            "file_name",
            "line_no",
            "sls_ord_num",
            F.col("sls_order_dt").alias("order_date"),
            "received_at",
            F.datediff(fl.utc_date("received_at"), F.col("sls_order_dt")).alias("delay_days"),
        ).where(F.col("delay_days") > max_delay_days)
        tables = {
            ("silver", "sales_stream"): cleaned.select("file_name", "line_no", *SALES_COLUMNS, "received_at"),
            ("silver", "late_sales_stream"): late,
            ("silver", "sales_file_quality"): per_file_quality(lines, bound, cleaned),
            ("silver", "daily_revenue"): revenue_per_file(cleaned),
            ("quarantine", "sales_stream"): bound.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
        }
        staged = [store.stage(df, layer, name, "append", (marker,)) for (layer, name), df in tables.items()]
        store.commit(staged, f"stream batch {batch_id}")
    finally:
        bound.unpersist()
        lines.unpersist()


def revenue_per_file(cleaned: DataFrame) -> DataFrame:
    """Totals per delivery and order date, which readers add up."""
    dated = cleaned.where(F.col("sls_order_dt").isNotNull())
    return dated.groupBy("file_name", "received_at", F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("sls_sales"), F.lit(0.0)).alias("revenue"),
    )


def per_file_quality(lines: DataFrame, bound: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per delivered file: data lines, rejects, bad order dates, repaired amounts, derived prices.

    Every file of ``lines`` gets a row, also one without data lines.  ``lines``
    hold one delivery of each file, or a part of it.
    """
    files = lines.select("file_name", "received_at").distinct()
    counted = bound.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    base = files.join(counted, "file_name", "left")
    parsed = cleaned.select("file_name", "sls_order_dt", "sls_sales", "line_no").join(
        bound.where(F.col("reason").isNull()).select(
            "file_name", "line_no", F.col("sls_sales").alias("_raw_sales"), F.col("sls_price").alias("_raw_price")
        ),
        ["file_name", "line_no"],
    )
    flags = parsed.groupBy("file_name").agg(
        F.count_if(F.col("sls_order_dt").isNull()).alias("bad_order_date"),
        F.count_if(F.col("_raw_sales").isNull() | ~F.col("sls_sales").eqNullSafe(F.col("_raw_sales"))).alias("amount_repaired"),
        F.count_if(F.col("_raw_price").isNull() | (F.col("_raw_price") <= 0)).alias("price_derived"),
    )
    out = base.join(flags, "file_name", "left")
    return out.select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_COUNTS],
        "received_at",
    )


def start_ingest(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None, max_delay_days: int = DEFAULT_MAX_DELAY_DAYS) -> StreamingQuery:
    stream = delivery_stream(spark, landing, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(store, df, bid, max_delay_days))
    return _run(writer, checkpoint, "sales_ingest")


# Stateful: newest customer record.

def customer_latest_stream(stream: DataFrame) -> DataFrame:
    """Newest raw record per customer id so far (update mode).

    Newest is the latest create date (NULL lowest), then the later file
    date, the higher line number, then the greatest values.
    """
    parts = fl.with_file_parts(stream).where(F.col("feed") == F.lit("cust_info"))
    bound = fl.bind(parts, "cust_info", keep=("file_date", "line_no"))
    rows = bound.where(F.col("reason").isNull() & F.col("cst_id").isNotNull())
    order = ["cst_create_date", "file_date", "line_no", *silver.CUSTOMER_TIEBREAK]
    return rows.groupBy("cst_id").agg(F.max(F.struct(*order)).alias("best"))


def changelog_batch(store: TableStore, layer: str, table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending changed rows with their batch id, once per batch."""
    def write(df: DataFrame, batch_id: int) -> None:
        marker = f"batch-{batch_id}"
        if marker in store.loaded_sources(layer, table):
            return
        store.append(df.withColumn("_batch", F.lit(batch_id).cast("bigint")), layer, table, (marker,), f"{table} batch {batch_id}")
    return write


def start_stateful(stream: DataFrame, store: TableStore, layer: str, table: str, checkpoint: str) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(changelog_batch(store, layer, table))
    return _run(writer, checkpoint, table)


SALES_STREAM_SCHEMA = T.StructType([*SALES_INCREMENTAL_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])

DAILY_REVENUE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])

LATE_SALES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delay_days", T.IntegerType()),
])

FILE_QUALITY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in QUALITY_COUNTS],
    T.StructField("received_at", T.TimestampType()),
])


def _deliveries(store: TableStore) -> DataFrame:
    """File name and arrival of every stored sales delivery."""
    return store.read("silver", "sales_file_quality", FILE_QUALITY_SCHEMA).select("file_name", "received_at")


def sales_view(store: TableStore) -> DataFrame:
    """Every sales line once."""
    rows = earliest_only(store.read("silver", "sales_stream", SALES_STREAM_SCHEMA), _deliveries(store))
    return rows.select(*SALES_INCREMENTAL_SCHEMA.names)


def late_sales_view(store: TableStore) -> DataFrame:
    rows = earliest_only(store.read("silver", "late_sales_stream", LATE_SALES_SCHEMA), _deliveries(store))
    return rows.select(*LATE_SALES_SCHEMA.names)


def file_quality_view(store: TableStore) -> DataFrame:
    parts = earliest_only(store.read("silver", "sales_file_quality", FILE_QUALITY_SCHEMA), _deliveries(store))
    return parts.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in QUALITY_COUNTS])


def daily_revenue_view(store: TableStore) -> DataFrame:
    parts = earliest_only(store.read("silver", "daily_revenue", DAILY_REVENUE_SCHEMA), _deliveries(store))
    return parts.groupBy("order_date").agg(*[F.sum(c).alias(c) for c in ("lines", "units", "revenue")])


def customer_latest_view(store: TableStore) -> DataFrame:
    log = store.read("silver", "customer_latest")
    latest = log.groupBy("cst_id").agg(F.max("best").alias("best"))
    raw = latest.select("cst_id", *[F.col("best").getField(c).alias(c) for c in column_names(CRM_CUST_INFO) if c != "cst_id"])
    return silver.cleanse_customer_columns(raw.select(*column_names(CRM_CUST_INFO)))


# Jobs over a folder of raw tables: stream the whole feed-lines table, then read the result.

def _store_and_checkpoint(spark: SparkSession, name: str, store_root: str | None) -> tuple[TableStore, str]:
    root = store_root or run_root(spark, name)
    return TableStore(spark, root), f"{root.rstrip('/')}/_checkpoints/{name}"


def stream_sales_ingest(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store, ck = _store_and_checkpoint(spark, "stream-ingest", store_root)
    start_ingest(spark, table_as_landing(source_dir), store, ck).awaitTermination()
    return sales_view(store)


def stream_late_sales(spark: SparkSession, source_dir: str, store_root: str | None = None, max_delay_days: int = DEFAULT_MAX_DELAY_DAYS) -> DataFrame:
    store, ck = _store_and_checkpoint(spark, "stream-ingest", store_root)
    start_ingest(spark, table_as_landing(source_dir), store, ck, max_delay_days=max_delay_days).awaitTermination()
    return late_sales_view(store)


def stream_quality_counts(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store, ck = _store_and_checkpoint(spark, "stream-ingest", store_root)
    start_ingest(spark, table_as_landing(source_dir), store, ck).awaitTermination()
    return file_quality_view(store)


def stream_daily_revenue(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store, ck = _store_and_checkpoint(spark, "stream-ingest", store_root)
    start_ingest(spark, table_as_landing(source_dir), store, ck).awaitTermination()
    return daily_revenue_view(store)


def stream_customer_latest(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store, ck = _store_and_checkpoint(spark, "stream-customers", store_root)
    stream = customer_latest_stream(delivery_stream(spark, table_as_landing(source_dir)))
    start_stateful(stream, store, "silver", "customer_latest", ck).awaitTermination()
    return customer_latest_view(store)


# Reference SQL (DuckDB dialect) over the raw tables: the final results after the whole table arrived.

STREAM_SALES_INGEST_SQL = SALES_INCREMENTAL_LOAD_SQL

STREAM_LATE_SALES_SQL = with_ctes(
    {"delivered": sql_first_delivery_rows("sales_details")},
    """
SELECT file_name, line_no, sls_ord_num, order_date, received_at, delay_days FROM (
  SELECT *, CAST(CAST(timezone('UTC', received_at) AS DATE) - order_date AS INTEGER) AS delay_days FROM (
    SELECT file_name, line_no, sls_ord_num, received_at,
           CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
    FROM delivered) d) x
WHERE order_date IS NOT NULL AND delay_days > 30
""",
)

STREAM_DAILY_REVENUE_SQL = with_ctes(
    {"ingested": SALES_INCREMENTAL_LOAD_SQL},
    """
SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units,
       coalesce(sum(sls_sales), 0.0) AS revenue
FROM ingested WHERE sls_order_dt IS NOT NULL GROUP BY sls_order_dt
""",
)

STREAM_CUSTOMER_LATEST_SQL = with_ctes(
    {"delivered": sql_first_delivery_rows("cust_info")},
    """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date
FROM (SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, file_date DESC NULLS LAST, line_no DESC NULLS LAST,
                 cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                 cst_material_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
      FROM delivered WHERE cst_id IS NOT NULL) t
WHERE rn = 1
""",
)

STREAM_QUALITY_COUNTS_SQL = with_ctes(
    {
        "firsts": "SELECT file_name, min(received_at) AS r FROM feed_lines GROUP BY file_name",
        "first_lines": """
SELECT l.* FROM feed_lines l JOIN firsts f ON f.file_name = l.file_name AND f.r = l.received_at
WHERE regexp_extract(l.file_name, '([^/]+)_([0-9]{8})\\.[^/.]*$', 1) = 'sales_details'""",
        "rejects": CSV_REJECT_QUARANTINE_SQL,
        "parsed": sql_first_delivery_rows("sales_details"),
    },
    """
SELECT f.file_name,
       (SELECT count(*) FROM first_lines l WHERE l.file_name = f.file_name AND l.line_no > 1
          AND (CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END) != '') AS data_lines,
       (SELECT count(*) FROM rejects q WHERE q.file_name = f.file_name AND q.received_at = f.r) AS rejected,
       (SELECT count(*) FROM parsed p WHERE p.file_name = f.file_name
          AND (length(CAST(p.sls_order_dt AS VARCHAR)) != 8 OR p.sls_order_dt IS NULL
               OR try_strptime(CAST(p.sls_order_dt AS VARCHAR), '%Y%m%d') IS NULL)) AS bad_order_date,
       (SELECT count(*) FROM parsed p WHERE p.file_name = f.file_name
          AND (p.sls_sales IS NULL OR p.sls_sales <= 0 OR p.sls_sales != p.sls_quantity * abs(p.sls_price))
          AND (p.sls_sales IS NULL OR (p.sls_quantity * abs(p.sls_price)) IS DISTINCT FROM p.sls_sales)) AS amount_repaired,
       (SELECT count(*) FROM parsed p WHERE p.file_name = f.file_name AND (p.sls_price IS NULL OR p.sls_price <= 0)) AS price_derived
FROM (SELECT DISTINCT fl.file_name, fi.r FROM first_lines fl JOIN firsts fi ON fi.file_name = fl.file_name) f
""",
)
