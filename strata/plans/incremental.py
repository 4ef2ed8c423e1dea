"""Incremental loads and merges driven by delivered files.

Deliveries arrive as files; a file can be re-sent later with identical
lines.  Every job here takes each file's lines once (from its first
delivery), records the files it has applied in the store's commit log, and
on a rerun applies only files not yet recorded.  Merges are written so that
applying deliveries one at a time in date order gives the same table as
applying them all at once: the stored state keeps the raw values and the
provenance (file date, line number) that the merge rules compare, and the
cleansed table is derived from it.

The store is plain Parquet, which has no row-level ``MERGE``; a merge
rewrites the buckets of the state that hold changed keys, and readers switch
to them atomically through the commit log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.keys import norm_key
from strata.operators.dedup import latest_per_key
from strata.operators.intervals import next_in_group
from strata.operators.joins import sized
from strata.plans import silver
from strata.plans.bronze import QUARANTINE_COLUMNS, first_deliveries, lines_of, sql_first_delivery_rows
from strata.plans.sqlref import with_ctes
from strata.schemas import CRM_CUST_INFO, CRM_PRD_INFO, SILVER_SALES_DETAILS, column_names
from strata.sources import feeds as fl
from strata.sources.store import TableStore, run_root
from strata.sources.tables import read_feed_lines, read_raw, stored

CUSTOMER_COLUMNS = column_names(CRM_CUST_INFO)
PRODUCT_COLUMNS = column_names(CRM_PRD_INFO)
SALES_COLUMNS = column_names(SILVER_SALES_DETAILS)

# Provenance of customer candidates: base-table rows rank below delivered lines.
SOURCE_BASE = 0
SOURCE_DELIVERY = 1


def delivered_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of a feed, each file taken from its first delivery."""
    return lines_of(lines, first_deliveries(lines).where(F.col("feed") == F.lit(feed)))


def _pending(arrived: DataFrame, feed: str, applied: set[str]) -> list[str]:
    rows = arrived.where(F.col("feed") == F.lit(feed)).select("file_name", "file_date").collect()
    return [r.file_name for r in sorted(rows, key=lambda r: (str(r.file_date or ""), r.file_name)) if r.file_name not in applied]


def pending_files(lines: DataFrame, feed: str, applied: set[str]) -> list[str]:
    """Files of a feed not yet applied, oldest file date first, names without a possible date before them."""
    return _pending(first_deliveries(lines), feed, applied)


def bind_new_files(store: TableStore, lines: DataFrame, feed: str, table: str, files: list[str] | None = None) -> tuple[list[str], DataFrame, DataFrame] | None:
    """Bind the lines of a feed's files that a stored table has not taken yet; None when there are none.

    ``files`` limits the choice to those files.  Returns the files, their
    accepted rows, typed, with ``file_name``, ``file_date`` and ``line_no``,
    and their rejected lines.  Lines are parsed once and kept, because a
    merge reads them several times.
    """
    applied = store.loaded_sources("silver", table)
    arrived = stored(first_deliveries(lines))
    todo = [f for f in (files if files is not None else _pending(arrived, feed, applied)) if f not in applied]
    if not todo:
        return None
    names = lines.sparkSession.createDataFrame([(n,) for n in todo], "file_name string")
    chosen = arrived.where(F.col("feed") == F.lit(feed)).join(names, "file_name", "left_semi")
    bound = fl.bind(lines_of(lines, chosen), feed, keep=("file_name", "file_date", "line_no", "received_at", "line"))
    rejected = F.col("reason").isNotNull()
    bound = stored(bound.withColumn("line", F.when(rejected, F.col("line"))))
    return todo, bound.where(~rejected).drop("received_at", "line", "reason"), bound.where(rejected).select(*QUARANTINE_COLUMNS)


def merge_files(
    store: TableStore,
    lines: DataFrame,
    feed: str,
    table: str,
    key: Column,
    prepare: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    schema: T.StructType,
    files: list[str] | None = None,
) -> list[str]:
    """Merge a feed's delivered files into a stored table, each file once; return the files merged.

    ``files`` limits the merge to those files.  Accepted lines are merged and
    rejected ones quarantined in the same commit, which also records the files.
    """
    new = bind_new_files(store, lines, feed, table, files)
    if new is None:
        return []
    todo, accepted, rejected = new
    store.commit([
        store.stage_merge(prepare(accepted), "silver", table, key, combine, schema, tuple(todo)),
        store.stage(rejected, "quarantine", table, "append", tuple(todo)),
    ], f"{feed} files merged")
    return todo


def seed(store: TableStore, rows: DataFrame, table: str, key: Column, combine: Callable[[DataFrame, DataFrame], DataFrame], schema: T.StructType) -> None:
    """Fill a merged table that does not exist yet."""
    if not store.exists("silver", table):
        store.commit([store.stage_merge(rows, "silver", table, key, combine, schema)], f"{table} seeded")


# Sales: append each file once.

def append_sales(store: TableStore, lines: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Append not-yet-loaded sales files to the stored table; return the whole table.

    ``files`` limits the load to those files.  Rejected lines go to the
    quarantine, with their text and reason, in the same commit.
    """
    new = bind_new_files(store, lines, "sales_details", "sales_incremental", files)
    if new is not None:
        todo, accepted, rejected = new
        tables = {"silver": silver.clean_sales(accepted, keep=("file_name", "line_no")), "quarantine": rejected}
        staged = [store.stage(df, layer, "sales_incremental", "append", tuple(todo)) for layer, df in tables.items()]
        store.commit(staged, "sales files")
    return store.read("silver", "sales_incremental", SALES_INCREMENTAL_SCHEMA)


SALES_INCREMENTAL_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *SILVER_SALES_DETAILS.fields]
)


# Customers: upsert on cst_id.

def customer_candidates(base: DataFrame | None, delivered: DataFrame | None) -> DataFrame:
    """Raw customer rows with provenance (source, file date, line number)."""
    parts = []
    if base is not None:
        parts.append(base.select(
            *CUSTOMER_COLUMNS,
            F.lit(SOURCE_BASE).alias("_source"),
            F.lit(None).cast("date").alias("_file_date"),
            F.lit(None).cast("bigint").alias("_line_no"),
        ))
    if delivered is not None:
        parts.append(delivered.select(
            *CUSTOMER_COLUMNS,
            F.lit(SOURCE_DELIVERY).alias("_source"),
            F.col("file_date").alias("_file_date"),
            F.col("line_no").alias("_line_no"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest_customers(candidates: DataFrame) -> DataFrame:
    """One raw row per non-NULL cst_id: latest date, then deliveries, later files, later lines."""
    keyed = candidates.where(F.col("cst_id").isNotNull())
    return latest_per_key(
        keyed, ["cst_id"], ["cst_create_date", "_source", "_file_date", "_line_no"], silver.CUSTOMER_TIEBREAK
    )


CUSTOMER_STATE_SCHEMA = T.StructType([
    *CRM_CUST_INFO.fields,
    T.StructField("_source", T.IntegerType()),
    T.StructField("_file_date", T.DateType()),
    T.StructField("_line_no", T.LongType()),
])


def _upserted(state: DataFrame, changes: DataFrame) -> DataFrame:
    return newest_customers(state.unionByName(changes))


def upsert_customers(store: TableStore, base: DataFrame, lines: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Merge delivered customer files into the stored customer state.

    The first run seeds the state from ``base``.  ``files`` limits the merge
    to those files (default: every file not merged before).  Returns the
    cleansed customer table.
    """
    key = F.col("cst_id")
    candidates = customer_candidates(base, None).where(key.isNotNull())
    seed(store, candidates, "customer_state", key, _upserted, CUSTOMER_STATE_SCHEMA)

    def prepare(rows: DataFrame) -> DataFrame:
        return customer_candidates(None, rows).where(key.isNotNull())

    merge_files(store, lines, "cust_info", "customer_state", key, prepare, _upserted, CUSTOMER_STATE_SCHEMA, files)
    return customer_view(store)


def customer_view(store: TableStore) -> DataFrame:
    return silver.cleanse_customer_columns(store.read("silver", "customer_state", CUSTOMER_STATE_SCHEMA))


# Products: merge versions and recompute intervals.

def merge_product_versions(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Raw version rows: ``history`` plus delivered rows not already present.

    A delivered row equal in all seven columns to a row already present is
    not added again; repeats already in ``history`` stay.
    """
    new_rows = delivered.select(*PRODUCT_COLUMNS).distinct().exceptAll(history.select(*PRODUCT_COLUMNS).distinct())
    return history.select(*PRODUCT_COLUMNS).unionByName(new_rows)


def merge_products(store: TableStore, base: DataFrame, lines: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Merge not-yet-applied product files into the stored raw history; return it cleansed."""
    key = norm_key("prd_key")
    seed(store, base, "product_history", key, lambda state, rows: state.unionByName(rows), CRM_PRD_INFO)
    merge_files(store, lines, "prd_info", "product_history", key, lambda rows: rows, merge_product_versions, CRM_PRD_INFO, files)
    return silver.clean_products(store.read("silver", "product_history", CRM_PRD_INFO))


# Change capture of the newest customer delivery.

def newest_customer_delivery(lines: DataFrame) -> DataFrame:
    """Cleansed customers of the cust_info files with the greatest file date (latest arrival)."""
    parts = fl.with_file_parts(lines.select("file_name", "received_at")).where(F.col("feed") == F.lit("cust_info"))
    deliveries = parts.groupBy("feed", "file_name", "file_date").agg(F.max("received_at").alias("received_at"))
    newest = deliveries.groupBy().agg(F.max("file_date").alias("file_date"))
    chosen = deliveries.join(sized(newest), "file_date", "left_semi")
    rows = fl.bind(lines_of(lines, chosen), "cust_info")
    rows = rows.where(F.col("reason").isNull()).drop("reason")
    return silver.clean_customers(rows.where(F.col("cst_id").isNotNull()))


def change_capture(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """insert / update / same for each customer id of the delivery."""
    compared = [c for c in CUSTOMER_COLUMNS if c != "cst_id"]
    cur = current.select("cst_id", *[F.col(c).alias(f"_cur_{c}") for c in compared], F.lit(True).alias("_present"))
    j = delivery.join(cur, "cst_id", "left")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    change = F.when(F.col("_present").isNull(), F.lit("insert")).when(differs, F.lit("update")).otherwise(F.lit("same"))
    return j.select("cst_id", change.alias("change"))


# Customer history (type 2 slowly changing dimension).

def customer_versions(raw: DataFrame) -> DataFrame:
    """Distinct cleansed customer rows with a non-NULL id."""
    return silver.cleanse_customer_columns(raw.where(F.col("cst_id").isNotNull())).distinct()


def scd2(versions: DataFrame) -> DataFrame:
    """Validity intervals over each id's versions, ordered by date then values.

    The next version is found with ``next_in_group``, so an id with a huge
    number of versions is spread over tasks.
    """
    order = ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"]
    linked = next_in_group(versions, [F.col("cst_id")], order, "cst_create_date", "_next", exists_out="_has_next")
    return linked.select(
        *CUSTOMER_COLUMNS,
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.col("_next"), 1).alias("valid_to"),
        (~F.col("_has_next")).alias("is_current"),
    )


def _history(stored: DataFrame, versions: DataFrame) -> DataFrame:
    return scd2(stored.select(*CUSTOMER_COLUMNS).unionByName(versions.select(*CUSTOMER_COLUMNS)).distinct())


HISTORY_SCHEMA = T.StructType([
    *CRM_CUST_INFO.fields,
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])


def _as_history(versions: DataFrame) -> DataFrame:
    """Versions without intervals yet."""
    unknown = [F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields[len(CUSTOMER_COLUMNS):]]
    return versions.select(*CUSTOMER_COLUMNS, *unknown)


def merge_history(store: TableStore, base: DataFrame, lines: DataFrame | None = None, files: list[str] | None = None) -> DataFrame:
    """Merge new cleansed versions into the stored history, closing each customer's previous current version.

    The first run fills the history from ``base`` (raw customer rows);
    delivered files of ``lines`` are merged once each.  Returns the history.
    """
    key = F.col("cst_id")
    seed(store, _as_history(customer_versions(base)), "customer_history", key, _history, HISTORY_SCHEMA)
    if lines is not None:
        merge_files(
            store, lines, "cust_info", "customer_history", key, lambda rows: _as_history(customer_versions(rows)), _history, HISTORY_SCHEMA, files
        )
    return store.read("silver", "customer_history", HISTORY_SCHEMA)


# Jobs over a folder of raw tables.

def sales_incremental_load(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or run_root(spark, "sales-incremental"))
    return append_sales(store, read_feed_lines(spark, source_dir))


def customer_upsert(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or run_root(spark, "customer-upsert"))
    return upsert_customers(store, read_raw(spark, source_dir, "crm_cust_info"), read_feed_lines(spark, source_dir))


def product_history_merge(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or run_root(spark, "product-history"))
    return merge_products(store, read_raw(spark, source_dir, "crm_prd_info"), read_feed_lines(spark, source_dir))


def customer_change_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    current = silver.purge_null_ids(silver.silver_customers(spark, source_dir))
    return change_capture(current, newest_customer_delivery(read_feed_lines(spark, source_dir)))


def customer_history_scd2(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the versions of the raw table into the stored history."""
    store = TableStore(spark, store_root or run_root(spark, "customer-history"))
    return merge_history(store, read_raw(spark, source_dir, "crm_cust_info"))


def customer_history_merge(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Fill the stored history from the raw table, then merge delivered customer files."""
    store = TableStore(spark, store_root or run_root(spark, "customer-history"))
    return merge_history(store, read_raw(spark, source_dir, "crm_cust_info"), read_feed_lines(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw tables.

_CUSTOMER_CLEANSE_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date
"""

SALES_INCREMENTAL_LOAD_SQL = with_ctes(
    {"delivered": sql_first_delivery_rows("sales_details")},
    silver.SILVER_SALES_SQL.replace("SELECT sls_ord_num,", "SELECT file_name, line_no, sls_ord_num,", 1).replace(
        "FROM crm_sales_details", "FROM delivered"
    ),
)

CUSTOMER_UPSERT_SQL = with_ctes(
    {
        "delivered": sql_first_delivery_rows("cust_info"),
        "candidates": """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date,
       0 AS src, CAST(NULL AS DATE) AS fd, CAST(NULL AS BIGINT) AS ln FROM crm_cust_info
UNION ALL
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date,
       1, file_date, line_no FROM delivered""",
    },
    _CUSTOMER_CLEANSE_SQL + """
FROM (SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, src DESC, fd DESC NULLS LAST, ln DESC NULLS LAST,
                 cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                 cst_material_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
      FROM candidates WHERE cst_id IS NOT NULL) t
WHERE rn = 1
""",
)

PRODUCT_HISTORY_MERGE_SQL = with_ctes(
    {
        "delivered": sql_first_delivery_rows("prd_info"),
        "merged": """
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM crm_prd_info
UNION ALL
(SELECT DISTINCT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM delivered
 EXCEPT
 SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM crm_prd_info)""",
    },
    silver.SILVER_PRODUCTS_SQL.replace("FROM crm_prd_info", "FROM merged"),
)

CUSTOMER_CHANGE_CAPTURE_SQL = with_ctes(
    {
        "silver_customers": silver.SILVER_CUSTOMERS_SQL,
        "newest": sql_first_delivery_rows("cust_info").replace(
            "JOIN (SELECT file_name, min(received_at) AS first_received FROM feed_lines GROUP BY file_name) f\n"
            "    ON f.file_name = d.file_name AND f.first_received = d.received_at",
            "JOIN (SELECT file_name, max(received_at) AS first_received FROM feed_lines GROUP BY file_name) f\n"
            "    ON f.file_name = d.file_name AND f.first_received = d.received_at",
        ),
        "delivery": silver.SILVER_CUSTOMERS_SQL.replace(
            "FROM crm_cust_info",
            "FROM newest WHERE cst_id IS NOT NULL AND file_date = (SELECT max(file_date) FROM newest)",
        ),
    },
    """
SELECT d.cst_id,
       CASE WHEN c.cst_id IS NULL THEN 'insert'
            WHEN d.cst_key IS DISTINCT FROM c.cst_key OR d.cst_firstname IS DISTINCT FROM c.cst_firstname
              OR d.cst_lastname IS DISTINCT FROM c.cst_lastname
              OR d.cst_material_status IS DISTINCT FROM c.cst_material_status
              OR d.cst_gndr IS DISTINCT FROM c.cst_gndr OR d.cst_create_date IS DISTINCT FROM c.cst_create_date
            THEN 'update' ELSE 'same' END AS change
FROM delivery d
LEFT JOIN (SELECT * FROM silver_customers WHERE cst_id IS NOT NULL) c ON c.cst_id = d.cst_id
""",
)

CUSTOMER_HISTORY_SCD2_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date,
       cst_create_date AS valid_from,
       lead(cst_create_date) OVER w - 1 AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM ({_CUSTOMER_CLEANSE_SQL} FROM crm_cust_info WHERE cst_id IS NOT NULL) c) v
WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST, cst_key ASC NULLS FIRST,
             cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST, cst_material_status ASC NULLS FIRST,
             cst_gndr ASC NULLS FIRST)
"""
