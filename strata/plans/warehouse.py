"""The whole warehouse in one run: from deliveries, by increments, and checked for lost rows.

``load_warehouse`` goes from delivered files to the published star through
stored tables: silver reads the bronze tables that the run committed.
``refresh_incrementally`` keeps a loaded warehouse current: it merges the files
not merged before into the stored tables, rewriting only the buckets their
keys fall in, and publishes a new star.  ``compare_layers`` reads the tables
as a refresh stored them and reports rows and keys lost between layers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.keys import norm_key
from strata.operators.joins import ensure_adaptive
from strata.plans import gold, silver
from strata.plans.bronze import DEFAULT_MAX_ERRORS, load_bronze, sql_first_delivery_rows
from strata.plans.incremental import (
    CUSTOMER_UPSERT_SQL,
    PRODUCT_HISTORY_MERGE_SQL,
    SALES_COLUMNS,
    SALES_INCREMENTAL_LOAD_SQL,
    append_sales,
    merge_files,
    merge_products,
    seed,
    upsert_customers,
)
from strata.plans.refresh import DEFAULT_LOADED_AT, TableResult, ensure_namespaces, publish_star, publish_views, refresh_tables, refresh_warehouse
from strata.plans.sqlref import with_ctes
from strata.schemas import FEEDS, RAW_TABLES, SILVER_SALES_DETAILS, SILVER_TABLES, column_names
from strata.session import run_concurrently
from strata.sources.store import TableStore, run_root
from strata.sources.tables import read_all_raw, read_feed_lines

REPORT_SCHEMA = "layer string, table_name string, status string, row_count bigint, seconds double, error string"


def store_raw(store: TableStore, raw: dict[str, DataFrame]) -> None:
    """Make the given raw tables the bronze tables, in one commit."""
    staged = run_concurrently({n: (lambda n=n: store.stage(raw[n], "bronze", n, schema=RAW_TABLES[n])) for n in RAW_TABLES})
    for outcome in staged.values():
        if isinstance(outcome, Exception):
            raise outcome
    store.commit(list(staged.values()), "bronze tables given")


def load_warehouse(
    store: TableStore, lines: DataFrame, as_of: dt.date, loaded_at: dt.datetime, max_errors: int = DEFAULT_MAX_ERRORS
) -> list[TableResult]:
    """Load bronze from the newest deliveries, silver from the stored bronze tables, and publish gold.

    A failed or skipped feed keeps its bronze table, and the later layers use
    it as it stands.  Every table of the run can be queried as ``layer.table``.
    Returns one result per table with its time, row count and full error.
    """
    ensure_namespaces(store.spark)
    feeds = load_bronze(store, lines, max_errors)
    publish_views(store, [("bronze", n) for n in RAW_TABLES])
    results = [
        TableResult("bronze", FEEDS[f.feed], f.status, f.rows, f.error, None if f.status == "skipped" else f.seconds) for f in feeds
    ]
    missing = [n for n in RAW_TABLES if not store.exists("bronze", n)]
    if missing:
        raise ValueError(f"no bronze table was ever loaded for {', '.join(missing)}")
    bronze = {n: store.read("bronze", n, RAW_TABLES[n]) for n in RAW_TABLES}
    return results + refresh_tables(store, bronze, as_of, loaded_at)


def run_report(store: TableStore, results: list[TableResult]) -> DataFrame:
    """One row per table: its outcome and the rows it holds now, whether new or kept."""
    rows = [(r.layer, r.table_name, r.status, store.rows(r.layer, r.table_name), r.seconds, r.error) for r in results]
    return store.spark.createDataFrame(rows, REPORT_SCHEMA)


# Increments: every feed merged into stored tables.

def _newest_files(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Keep each id's rows from the newest files that hold it, else those of the given table."""

    def combine(stored: DataFrame, changes: DataFrame) -> DataFrame:
        both = stored.unionByName(changes).withColumn("_id", norm_key(key)).withColumn("_age", F.struct("_delivered", "_file_date"))
        newest = both.groupBy("_id").agg(F.max("_age").alias("_newest")).withColumnRenamed("_id", "_same")
        return both.join(newest, F.col("_id").eqNullSafe(F.col("_same")) & F.col("_age").eqNullSafe(F.col("_newest"))).select(*stored.columns)

    return combine


def merge_erp(store: TableStore, feed: str, base: DataFrame, lines: DataFrame, clean: Callable[[DataFrame], DataFrame], key: str, files: list[str] | None = None) -> DataFrame:
    """Merge an ERP feed's delivered files into its stored cleansed table; return it."""
    name = f"{FEEDS[feed]}_state"
    columns = column_names(RAW_TABLES[FEEDS[feed]])
    schema = T.StructType([*RAW_TABLES[FEEDS[feed]].fields, T.StructField("_delivered", T.BooleanType()), T.StructField("_file_date", T.DateType())])

    def prepare(rows: DataFrame, delivered: bool = True) -> DataFrame:
        date = F.col("file_date") if delivered else F.lit(None).cast("date")
        return clean(rows.withColumn("_file_date", date)).withColumn("_delivered", F.lit(delivered)).select(*schema.names)

    combine = _newest_files(key)
    seed(store, prepare(base, False), name, norm_key(key), lambda stored, rows: rows, schema)
    merge_files(store, lines, feed, name, norm_key(key), prepare, combine, schema, files)
    return store.read("silver", name, schema).select(*columns)


def merge_deliveries(store: TableStore, raw: dict[str, DataFrame], lines: DataFrame, as_of: dt.date, files: list[str] | None = None) -> dict[str, DataFrame]:
    """Merge delivered files of all six feeds into the stored tables; return the cleansed tables.

    The first run fills the stored tables from ``raw``.  ``files`` limits the
    merge to those files.  The feeds are merged side by side; each commits on
    its own, so when one fails the others are merged and not read again.
    """

    def sales() -> DataFrame:
        if not store.exists("silver", "sales_history"):
            store.write(silver.clean_sales(raw["crm_sales_details"]), "silver", "sales_history", "sales seeded", schema=SILVER_SALES_DETAILS)
        return store.read("silver", "sales_history").unionByName(append_sales(store, lines, _of(files, "sales_details")).select(*SALES_COLUMNS))

    def erp(feed: str, clean: Callable[[DataFrame], DataFrame], key: str) -> DataFrame:
        return merge_erp(store, feed, raw[FEEDS[feed]], lines, clean, key, _of(files, feed))

    merged = run_concurrently({
        "crm_cust_info": lambda: upsert_customers(store, raw["crm_cust_info"], lines, _of(files, "cust_info")),
        "crm_prd_info": lambda: merge_products(store, raw["crm_prd_info"], lines, _of(files, "prd_info")),
        "crm_sales_details": sales,
        "erp_cust_az12": lambda: erp("CUST_AZ12", lambda d: silver.clean_demographics(d, as_of, ("_file_date",)), "cid"),
        "erp_loc_a101": lambda: erp("LOC_A101", lambda d: silver.clean_locations(d, ("_file_date",)), "cid"),
        "erp_px_cat_g1v2": lambda: erp("PX_CAT_G1V2", lambda d: silver.clean_categories(d, ("_file_date",)), "id"),
    })
    for outcome in merged.values():
        if isinstance(outcome, Exception):
            raise outcome
    return merged


def _of(files: list[str] | None, feed: str) -> list[str] | None:
    """Those of the given files that belong to a feed."""
    return None if files is None else [f for f in files if f.rsplit("/", 1)[-1].rsplit("_", 1)[0] == feed]


def refresh_incrementally(
    store: TableStore, raw: dict[str, DataFrame], lines: DataFrame, as_of: dt.date, files: list[str] | None = None
) -> DataFrame:
    """Merge new files and publish the star; return the fact with its members' attributes.

    A run that finds no new file merges nothing and keeps the published star.
    """
    ensure_adaptive(store.spark, raw["crm_sales_details"].count())
    ensure_namespaces(store.spark)
    before = store.commits()
    tables = merge_deliveries(store, raw, lines, as_of, files)
    if store.commits() != before or not store.exists("gold", "fact_sales"):
        results = publish_star(store, tables, "increment")
        errors = [r.error for r in results if r.error]
        if errors:
            raise RuntimeError(errors[0])
    star = gold.Star(*(store.read("gold", n) for n in ("dim_customers", "dim_products", "fact_sales")))
    joined = star.joined(["product_id", "product_number", "category", "cost"], ["customer_id", "country", "birthdate"])
    return joined.select(
        "order_number", "order_date", "customer_id", "country", "birthdate", "product_id", "product_number", "category", "cost", "quantity", "sales_amount"
    )


# Consistency between layers.

def compare_layers(store: TableStore, raw: dict[str, DataFrame]) -> DataFrame:
    """Compare each stored silver and gold table with the table it was made from, by rows and by keys.

    Each pair is counted per key first, so that only counts are shuffled.
    """
    tables = {n: store.read("silver", n) for n in RAW_TABLES}
    cleansed_ids = {
        "erp_cust_az12": silver.clean_demographics(raw["erp_cust_az12"], silver.DEFAULT_AS_OF),
        "erp_loc_a101": silver.clean_locations(raw["erp_loc_a101"]),
    }
    silver_keys = {
        "crm_cust_info": "cst_id", "crm_prd_info": "prd_id", "crm_sales_details": "sls_ord_num",
        "erp_cust_az12": "cid", "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id",
    }
    gold_keys = {
        "dim_customers": ("crm_cust_info", "customer_id"), "dim_products": ("crm_prd_info", "product_id"), "fact_sales": ("crm_sales_details", "order_number"),
    }
    pairs = [("silver", n, cleansed_ids.get(n, raw[n]).select(k), tables[n].select(k)) for n, k in silver_keys.items()]
    pairs += [("gold", n, tables[source].select(silver_keys[source]), store.read("gold", n).select(k)) for n, (source, k) in gold_keys.items()]

    def side(layer: str, name: str, keys: DataFrame, source: int) -> DataFrame:
        return keys.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col(keys.columns[0]).cast("string").alias("key"), F.lit(source).alias("s"), F.lit(1 - source).alias("t"))

    rows = reduce(DataFrame.unionAll, [side(layer, name, keys, is_source) for layer, name, a, b in pairs for keys, is_source in ((a, 1), (b, 0))])
    per_key = rows.groupBy("layer", "table_name", "key").agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    named = F.col("key").isNotNull()

    def keys_where(condition: Column) -> Column:
        return F.count_if(named & condition)

    counted = per_key.groupBy("layer", "table_name").agg(
        F.sum("s").alias("source_rows"),
        F.sum("t").alias("table_rows"),
        keys_where(F.col("s") > 0).alias("source_keys"),
        keys_where(F.col("t") > 0).alias("table_keys"),
        keys_where(F.col("t") == 0).alias("missing_keys"),
        keys_where(F.col("s") == 0).alias("extra_keys"),
    )
    every = store.spark.createDataFrame([(layer, name) for layer, name, *_ in pairs], "layer string, table_name string")
    counted = every.join(counted, ["layer", "table_name"], "left").na.fill(0)
    expected = (
        F.when((F.col("layer") == "silver") & (F.col("table_name") == "crm_cust_info"), F.col("table_rows") == F.col("source_keys"))
        .when(F.col("table_name").startswith("dim_"), F.col("table_rows") >= F.col("source_rows"))
        .otherwise(F.col("table_rows") == F.col("source_rows"))
    )
    return counted.withColumn("consistent", (F.col("missing_keys") == 0) & (F.col("extra_keys") == 0) & expected)


# Jobs over a folder of raw tables.

def warehouse_from_deliveries(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or run_root(spark, "deliveries"))
    if not store.exists("bronze", "crm_cust_info"):
        store_raw(store, read_all_raw(spark, source_dir))
    return run_report(store, load_warehouse(store, read_feed_lines(spark, source_dir), silver.DEFAULT_AS_OF, DEFAULT_LOADED_AT))


def warehouse_incremental_refresh(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or run_root(spark, "increments"))
    return refresh_incrementally(store, read_all_raw(spark, source_dir), read_feed_lines(spark, source_dir), silver.DEFAULT_AS_OF)


def warehouse_consistency(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store = TableStore(spark, store_root or run_root(spark, "consistency"))
    raw = read_all_raw(spark, source_dir)
    refresh_warehouse(store, raw, silver.DEFAULT_AS_OF, DEFAULT_LOADED_AT)
    return compare_layers(store, raw)


# Reference SQL (DuckDB dialect) over the raw tables.

def _merged_erp_sql(feed: str, key: str, clean: str) -> str:
    """An ERP table whose ids take their rows from the newest files that hold them."""
    table = FEEDS[feed]
    columns = ", ".join(column_names(RAW_TABLES[table]))
    rows = f"(SELECT {columns}, 0 AS src, CAST(NULL AS DATE) AS fd FROM {table} UNION ALL SELECT {columns}, 1, file_date FROM ({sql_first_delivery_rows(feed)}) d) r"
    dated = clean.replace("SELECT ", "SELECT src, fd, ", 1).replace(f"FROM {table}", f"FROM {rows}")
    return f"""
SELECT {columns} FROM (
  SELECT *, rank() OVER (PARTITION BY upper(rtrim({key}, ' ')) ORDER BY src DESC, fd DESC NULLS LAST) AS age FROM ({dated}) c) a
WHERE age = 1"""


WAREHOUSE_INCREMENTAL_REFRESH_SQL = with_ctes(
    gold.STAR_SQL_CTES | {
        "silver_customers": CUSTOMER_UPSERT_SQL,
        "silver_products": PRODUCT_HISTORY_MERGE_SQL,
        "silver_sales": f"{silver.SILVER_SALES_SQL} UNION ALL SELECT {', '.join(SALES_COLUMNS)} FROM ({SALES_INCREMENTAL_LOAD_SQL}) s",
        "silver_demographics": _merged_erp_sql("CUST_AZ12", "cid", silver.SILVER_DEMOGRAPHICS_SQL),
        "silver_locations": _merged_erp_sql("LOC_A101", "cid", silver.SILVER_LOCATIONS_SQL),
        "silver_categories": _merged_erp_sql("PX_CAT_G1V2", "id", silver.SILVER_CATEGORIES_SQL),
    },
    """
SELECT order_number, order_date, customer_id, country, birthdate, product_id, product_number, category, cost, quantity, sales_amount FROM star
""",
)


def _layer_pair_sql(layer: str, table: str, source: str, source_key: str, target: str, key: str, rows: str) -> str:
    return f"""
SELECT '{layer}' AS layer, '{table}' AS table_name, *, missing_keys = 0 AND extra_keys = 0 AND {rows} AS consistent FROM (
  SELECT (SELECT count(*) FROM {source}) AS source_rows, (SELECT count(*) FROM {target}) AS table_rows,
         (SELECT count(DISTINCT {source_key}) FROM {source}) AS source_keys, (SELECT count(DISTINCT {key}) FROM {target}) AS table_keys,
         (SELECT count(*) FROM (SELECT {source_key} FROM {source} WHERE {source_key} IS NOT NULL EXCEPT SELECT {key} FROM {target}) m) AS missing_keys,
         (SELECT count(*) FROM (SELECT {key} FROM {target} WHERE {key} IS NOT NULL EXCEPT SELECT {source_key} FROM {source}) e) AS extra_keys) c"""


_SAME = "table_rows = source_rows"
WAREHOUSE_CONSISTENCY_SQL = with_ctes(
    gold.STAR_SQL_CTES | {"customers": "SELECT * FROM silver_customers WHERE cst_id IS NOT NULL"},
    " UNION ALL ".join([
        _layer_pair_sql("silver", "crm_cust_info", "crm_cust_info", "cst_id", "customers", "cst_id", "table_rows = source_keys"),
        _layer_pair_sql("silver", "crm_prd_info", "crm_prd_info", "prd_id", "silver_products", "prd_id", _SAME),
        _layer_pair_sql("silver", "crm_sales_details", "crm_sales_details", "sls_ord_num", "silver_sales", "sls_ord_num", _SAME),
        _layer_pair_sql("silver", "erp_cust_az12", "silver_demographics", "cid", "silver_demographics", "cid", _SAME),
        _layer_pair_sql("silver", "erp_loc_a101", "silver_locations", "cid", "silver_locations", "cid", _SAME),
        _layer_pair_sql("silver", "erp_px_cat_g1v2", "erp_px_cat_g1v2", "id", "silver_categories", "id", _SAME),
        _layer_pair_sql("gold", "dim_customers", "customers", "cst_id", "dim_customers_keyed", "customer_id", "table_rows >= source_rows"),
        _layer_pair_sql("gold", "dim_products", "silver_products", "prd_id", "dim_products_keyed", "product_id", "table_rows >= source_rows"),
        _layer_pair_sql("gold", "fact_sales", "silver_sales", "sls_ord_num", "fact", "order_number", _SAME),
    ]),
)
