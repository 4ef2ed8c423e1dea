"""What cleansing changed: raw and cleansed values side by side, counted per column.

Cleansing carries each raw row along with the row it becomes, so both are compared
without a join, which repeated rows and missing keys would make ambiguous.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import ensure_adaptive
from strata.plans import silver
from strata.schemas import RAW_TABLES, SILVER_TABLES
from strata.sources.tables import read_all_raw

NOT_KNOWN = "N/A"


def with_raw_rows(raw: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The six cleansed tables, each row with the raw one it was made from as ``raw``."""
    tables = {name: df.withColumn("raw", F.struct(*RAW_TABLES[name].names)) for name, df in raw.items()}
    keep = ("raw",)
    return {
        "crm_cust_info": silver.purge_null_ids(silver.clean_customers(tables["crm_cust_info"], keep)),
        "crm_prd_info": silver.clean_products(tables["crm_prd_info"], keep),
        "crm_sales_details": silver.clean_sales(tables["crm_sales_details"], keep),
        "erp_cust_az12": silver.clean_demographics(tables["erp_cust_az12"], as_of, keep),
        "erp_loc_a101": silver.clean_locations(tables["erp_loc_a101"], keep),
        "erp_px_cat_g1v2": silver.clean_categories(tables["erp_px_cat_g1v2"], keep),
    }


def _missing(value: Column, kind: T.DataType) -> Column:
    return value.isNull() | (value == NOT_KNOWN) if isinstance(kind, T.StringType) else value.isNull()


def column_changes(name: str, before: T.DataType, after: T.DataType) -> Column:
    """Counts of what became of a column's values, as one aggregated struct."""
    old, new = F.col("raw")[name], F.col(name)
    spelled = isinstance(before, T.IntegerType) and isinstance(after, T.DateType)
    same = old == (F.date_format(new, "yyyyMMdd").cast("int") if spelled else new)
    had, has = ~_missing(old, before), ~_missing(new, after)
    amount = F.lit(None).cast("double")
    if isinstance(after, T.DoubleType):
        amount = F.coalesce(F.sum(F.coalesce(new, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))), F.lit(0.0))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if((~had & ~has) | (had & has & same)).alias("unchanged"),
        F.count_if(had & has & ~same).alias("rewritten"),
        F.count_if(had & ~has).alias("emptied"),
        F.count_if(~had & has).alias("filled"),
        amount.alias("amount_change"),
    )


def changes_by_column(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column that a raw and a cleansed table share; each table is read once.

    Null and 'N/A' count as missing. A compact raw date equals the date it spells.
    """
    reports = []
    for name, df in tables.items():
        before, after = RAW_TABLES[name], SILVER_TABLES[name]
        shared = [column_changes(c, before[c].dataType, after[c].dataType) for c in before.names if c in after.names]
        found = df.agg(F.array(*shared).alias("columns"))
        reports.append(found.select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)


def cleansing_audit(spark: SparkSession, source_dir: str, as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    ensure_adaptive(spark)
    return changes_by_column(with_raw_rows(read_all_raw(spark, source_dir), as_of))
