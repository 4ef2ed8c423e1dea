"""Layer loads and the whole-warehouse refresh.

``load_silver`` writes the six cleansed tables, each with the load time in
``dwh_create_date``; a failing table is reported and the others go on.
``refresh_warehouse`` then builds the star from the silver tables it just
wrote and publishes the three gold tables in one commit, so readers switch
from the old star to the new one at once.  Every write goes to a fresh
version folder, so a rerun after a stop at any point simply writes again and
commits; nothing is appended twice.  ``rollback`` re-commits the versions
of an earlier refresh for all tables together.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import ensure_adaptive
from strata.plans import gold, silver
from strata.plans.sqlref import with_ctes
from strata.schemas import AUDIT_COLUMN, GOLD_TABLES, RAW_TABLES, SILVER_TABLES, TEXT_LIMIT, column_names
from strata.session import run_concurrently
from strata.sources.store import TableStore, run_root
from strata.sources.tables import read_all_raw

# Load time stamped on the published query set, so its results are repeatable.
DEFAULT_LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0)

LAYERS = ("bronze", "silver", "gold")
GOLD_NAMES = ("dim_customers", "dim_products", "fact_sales")

SILVER_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])

REFRESH_REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
])


@dataclass
class TableResult:
    layer: str
    table_name: str
    status: str
    rows: int | None
    error: str | None = None
    seconds: float = 0.0


def with_audit(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Add the load time as ``dwh_create_date`` (timestamp without time zone)."""
    return df.withColumn(AUDIT_COLUMN, F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz"))


def ensure_namespaces(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
    """Create the layers' catalog namespaces when missing."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def publish_views(store: TableStore, tables: list[tuple[str, str]]) -> list[str]:
    """Point catalog views ``layer.table`` at the committed versions."""
    names = []
    for layer, name in tables:
        paths = store.paths(layer, name)
        if not paths:
            continue
        source = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
        store.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {source}")
        names.append(f"{layer}.{name}")
    return names


def load_silver(
    store: TableStore, raw: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime, note: str = "silver"
) -> list[TableResult]:
    """Write the six cleansed tables; customers without id are purged first.

    The six writes are independent Spark jobs submitted together, so small
    tables do not wait for large ones.  Tables whose write succeeded are
    committed together; a failed one is reported and keeps its previous
    version.
    """
    cleansed = silver.cleanse_all(raw, as_of)
    cleansed["crm_cust_info"] = silver.purge_null_ids(cleansed["crm_cust_info"])

    seconds: dict[str, float] = {}

    def stage(name: str):
        start = time.monotonic()
        try:
            return write(name)
        finally:
            seconds[name] = time.monotonic() - start

    def write(name: str):
        schema = T.StructType([*SILVER_TABLES[name].fields, T.StructField(AUDIT_COLUMN, T.TimestampNTZType())])
        return store.stage(with_audit(cleansed[name], loaded_at), "silver", name, schema=schema, text_limit=TEXT_LIMIT)

    outcomes = run_concurrently({name: (lambda n=name: stage(n)) for name in RAW_TABLES})
    store.commit([o for o in outcomes.values() if not isinstance(o, Exception)], note)
    return [
        TableResult("silver", name, "failed", None, str(o), seconds[name]) if isinstance(o, Exception)
        else TableResult("silver", name, "ok", o.rows, None, seconds[name])
        for name, o in outcomes.items()
    ]


def silver_tables(store: TableStore) -> dict[str, DataFrame]:
    """The committed silver tables, without the audit column."""
    return {
        name: store.read("silver", name).select(*column_names(SILVER_TABLES[name]))
        for name in RAW_TABLES
    }


def publish_star(store: TableStore, tables: dict[str, DataFrame], note: str) -> list[TableResult]:
    """Build the star from cleansed tables and publish its three tables in one commit, or none of them."""
    start = time.monotonic()
    seconds: dict[str, float] = {}

    def stage(name: str, df: DataFrame):
        begun = time.monotonic()
        try:
            return store.stage(df, "gold", name)
        finally:
            seconds[name] = time.monotonic() - begun

    try:
        star = gold.build_star(tables)
    except Exception as exc:
        return [TableResult("gold", name, "failed", None, str(exc), time.monotonic() - start) for name in GOLD_NAMES]
    frames = {
        "dim_customers": gold.publish_customers(star.dim_customers),
        "dim_products": gold.publish_products(star.dim_products),
        "fact_sales": star.fact_sales,
    }
    outcomes = run_concurrently({name: (lambda n=name: stage(n, frames[n])) for name in GOLD_NAMES})
    errors = [f"{name}: {o}" for name, o in outcomes.items() if isinstance(o, Exception)]
    if errors:
        return [TableResult("gold", name, "failed", None, "; ".join(errors), seconds[name]) for name in GOLD_NAMES]
    store.commit([outcomes[name] for name in GOLD_NAMES], note)
    store.publish_together("gold", {name: column_names(GOLD_TABLES[name]) for name in GOLD_NAMES})
    return [TableResult("gold", name, "ok", outcomes[name].rows, None, seconds[name]) for name in GOLD_NAMES]


def refresh_tables(
    store: TableStore, raw: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime
) -> list[TableResult]:
    """Silver load, then the star built from it; failures are reported and keep the previous tables."""
    ensure_adaptive(store.spark, raw["crm_sales_details"].count())
    ensure_namespaces(store.spark)
    run = f"refresh {uuid.uuid4().hex[:12]}"
    results = load_silver(store, raw, as_of, loaded_at, run)
    publish_views(store, [("silver", n) for n in RAW_TABLES])
    failed = [r.table_name for r in results if r.status != "ok"]
    if failed:
        reason = f"silver tables failed, gold not published: {', '.join(failed)}"
        return results + [TableResult("gold", name, "failed", None, reason) for name in GOLD_NAMES]
    return results + publish_star(store, silver_tables(store), run)


def refresh_warehouse(
    store: TableStore, raw: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime
) -> list[TableResult]:
    """Refresh all tables; a failure is raised once the others are done."""
    results = refresh_tables(store, raw, as_of, loaded_at)
    errors = [f"{r.layer}.{r.table_name}: {r.error}" for r in results if r.status != "ok"]
    if errors:
        raise RuntimeError("; ".join(errors))
    return results


ROLLBACK_NOTE = "rollback to "


def refresh_runs(store: TableStore) -> list[tuple[int, bool]]:
    """Refreshes (last commit id, whether gold was published), oldest first, without those that a rollback undid."""
    last: dict[str, int] = {}
    complete: set[str] = set()
    undone: list[tuple[int, int]] = []
    for r in store.log():
        note = r["note"] or ""
        if note.startswith("refresh "):
            last[note] = max(last.get(note, 0), r["commit_id"])
            if r["layer"] == "gold":
                complete.add(note)
        elif note.startswith(ROLLBACK_NOTE):
            undone.append((int(note.removeprefix(ROLLBACK_NOTE)), r["commit_id"]))
    runs = sorted((c, n in complete) for n, c in last.items())
    return [(c, done) for c, done in runs if not any(target < c < at for target, at in undone)]


def rollback(store: TableStore, steps: int = 1) -> int:
    """Undo the newest refresh, also one that stopped halfway, and restore silver and gold as they were.

    With more ``steps``, earlier complete refreshes are undone too.  Returns
    the commit id that was restored.
    """
    earlier = [commit for commit, done in refresh_runs(store)[:-1] if done]
    if len(earlier) < steps:
        raise ValueError("no earlier refresh to restore")
    target = earlier[-steps]
    store.restore([("silver", n) for n in RAW_TABLES] + [("gold", n) for n in GOLD_NAMES], target, note=f"{ROLLBACK_NOTE}{target}")
    publish_views(store, [("silver", n) for n in RAW_TABLES])
    return target


def results_frame(spark: SparkSession, results: list[TableResult]) -> DataFrame:
    return spark.createDataFrame([(r.layer, r.table_name, r.rows) for r in results], REFRESH_REPORT_SCHEMA)


# Jobs over a folder of raw tables.

def silver_load(
    spark: SparkSession,
    source_dir: str,
    store_root: str | None = None,
    as_of: dt.date = silver.DEFAULT_AS_OF,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
) -> DataFrame:
    store = TableStore(spark, store_root or run_root(spark, "silver"))
    results = load_silver(store, read_all_raw(spark, source_dir), as_of, loaded_at)
    return spark.createDataFrame([(r.table_name, r.status, r.rows) for r in results], SILVER_REPORT_SCHEMA)


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    store_root: str | None = None,
    as_of: dt.date = silver.DEFAULT_AS_OF,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
) -> DataFrame:
    store = TableStore(spark, store_root or run_root(spark, "warehouse"))
    return results_frame(spark, refresh_warehouse(store, read_all_raw(spark, source_dir), as_of, loaded_at))


def rollback_refresh(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Refresh twice, roll the second refresh back, and report the restored tables.

    The report lists each silver and gold table with its row count, the
    commit now in effect and the load time its rows carry (for silver), so
    it shows that the earlier refresh is what readers see again.
    """
    store = TableStore(spark, store_root or run_root(spark, "rollback"))
    raw = read_all_raw(spark, source_dir)
    refresh_warehouse(store, raw, silver.DEFAULT_AS_OF, DEFAULT_LOADED_AT)
    refresh_warehouse(store, raw, silver.DEFAULT_AS_OF, DEFAULT_LOADED_AT + dt.timedelta(days=1))
    restored = rollback(store)
    rows = []
    for layer, names in (("silver", list(RAW_TABLES)), ("gold", list(GOLD_NAMES))):
        for name in names:
            df = store.read(layer, name)
            stamp = df.agg(F.max(AUDIT_COLUMN)).first()[0] if AUDIT_COLUMN in df.columns else None
            rows.append((layer, name, store.rows(layer, name), restored, stamp))
    schema = "layer string, table_name string, rows bigint, restored_commit bigint, loaded_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB dialect) over the raw tables.

SILVER_LOAD_SQL = with_ctes(gold.SILVER_CTES, """
SELECT 'crm_cust_info' AS table_name, 'ok' AS status, count(*) AS rows FROM silver_customers WHERE cst_id IS NOT NULL
UNION ALL SELECT 'crm_prd_info', 'ok', count(*) FROM silver_products
UNION ALL SELECT 'crm_sales_details', 'ok', count(*) FROM silver_sales
UNION ALL SELECT 'erp_cust_az12', 'ok', count(*) FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101', 'ok', count(*) FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2', 'ok', count(*) FROM silver_categories
""")

WAREHOUSE_REFRESH_SQL = with_ctes(gold.STAR_SQL_CTES, """
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, count(*) AS rows FROM silver_customers WHERE cst_id IS NOT NULL
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM silver_categories
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers_keyed
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products_keyed
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact
""")
