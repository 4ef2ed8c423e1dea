"""Delivery drift: how far each month's delivered values have moved from the loaded history.

A source system that starts to send new codes, other units or empty fields still
passes the type checks of the loads.  Here every month of delivered files is compared
with the raw table it feeds, column by column:

* codes by the share of values that would have to change to give the history's mix
  (total variation distance), and by the number of codes never seen before;
* numbers by the greatest difference between the two cumulative distributions
  (the Kolmogorov-Smirnov statistic).

Both sides are counted per distinct value first, so what is joined and ordered grows
with the number of different values, not of lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import bronze
from strata.plans.analytics import month_of
from strata.schemas import FEEDS
from strata.session import checkpoint_dir
from strata.sources.feeds import file_date_of
from strata.sources.tables import read_feed_lines, read_raw

CODES = {
    "crm_cust_info": ["cst_material_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
}
NUMBERS = {"crm_prd_info": ["prd_cost"], "crm_sales_details": ["sls_sales", "sls_quantity", "sls_price"]}
WATCHED = sorted({*CODES, *NUMBERS})

#: Numbers are ordered within ranges of this width, so that no task orders all values of a column.
RANGE = 1000


def _values(table: str) -> Column:
    """One entry per watched column of a table: its name and the row's code or number."""
    code = [(name, F.upper(F.trim(name)), F.lit(None)) for name in CODES.get(table, [])]
    number = [(name, F.lit(None), F.col(name)) for name in NUMBERS.get(table, [])]
    entry = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.when(c != "", c).cast("string").alias("code"),
            n.cast("double").alias("number"),
        )
        for name, c, n in code + number
    ]
    return F.array(*entry)


def value_counts(rows: DataFrame, table: str, *by: str) -> DataFrame:
    """How often each value of a table's watched columns occurs, missing ones included."""
    return _counted(rows, _values(table), *by)


def _counted(rows: DataFrame, entries: Column, *by: str) -> DataFrame:
    values = rows.select(*by, F.explode(entries).alias("v")).select(*by, "v.*")
    return values.groupBy(*by, "table_name", "column_name", "code", "number").agg(F.count("*").alias("n"))


def running_count(counts: DataFrame, n: str, *by: str) -> DataFrame:
    """Add ``up_to``: the sum of n over all rows of the same group with a number up to the row's own."""
    ranged = counts.withColumn("range", F.floor(F.col("number") / RANGE))
    before = F.sum("in_range").over(Window.partitionBy(*by).orderBy("range")) - F.col("in_range")
    ranges = ranged.groupBy(*by, "range").agg(F.sum(n).alias("in_range")).select(*by, "range", before.alias("before"))
    within = F.sum(n).over(Window.partitionBy(*by, "range").orderBy("number"))
    return ranged.withColumn("within", within).join(ranges, [*by, "range"]).withColumn("up_to", F.col("before") + F.col("within")).drop("range", "before", "within")


def drift(delivered: DataFrame, history: DataFrame) -> DataFrame:
    """Compare value counts per delivery_month with those of the history; see value_counts()."""
    column, filled = ["table_name", "column_name"], F.col("code").isNotNull() | F.col("number").isNotNull()
    months = [*column, "delivery_month"]
    sizes = [F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("values")]
    size = delivered.groupBy(*months).agg(*sizes)
    past = history.groupBy(*column).agg(*sizes).withColumnsRenamed({"lines": "past_lines", "values": "past_values"})
    totals = size.join(past, column, "left").fillna(0, ["past_lines", "past_values"])
    share, past_share = F.col("n") / F.col("values"), F.coalesce("past_n", F.lit(0)) / F.col("past_values")
    comparable = "values > 0 AND past_values > 0"

    codes = delivered.where("code IS NOT NULL").drop("number")
    known = history.where("code IS NOT NULL").select(*column, "code", F.col("n").alias("past_n"))
    matched = codes.join(known, [*column, "code"], "left")
    new = matched.groupBy(*months).agg(F.count_if(F.col("past_n").isNull()).alias("new_codes"))
    # what the month lacks of the history's codes differs by its whole share
    apart = (F.sum(F.abs(share - past_share)) + 1 - F.sum(past_share)) / 2
    code_drift = matched.join(totals, months).where(comparable).groupBy(*months).agg(apart.alias("drift"))

    numbers = delivered.where("number IS NOT NULL").drop("code")
    past_numbers = history.where("number IS NOT NULL").select(*column, "number", F.col("n").alias("past_n"))
    places = past_numbers.unionByName(numbers.select(*column, "number", F.lit(0).cast("long").alias("past_n")))
    places = running_count(places.groupBy(*column, "number").agg(F.sum("past_n").alias("past_n")), "past_n", *column)
    both = running_count(numbers, "n", *months).join(places.withColumnRenamed("up_to", "past_up_to"), [*column, "number"])
    here = F.abs(F.col("up_to") / F.col("values") - F.col("past_up_to") / F.col("past_values"))
    below = F.abs((F.col("up_to") - F.col("n")) / F.col("values") - (F.col("past_up_to") - F.col("past_n")) / F.col("past_values"))
    number_drift = both.join(totals, months).where(comparable).groupBy(*months).agg(F.max(F.greatest(here, below)).alias("drift"))

    is_code = F.col("column_name").isin([name for names in CODES.values() for name in names])
    out = totals.join(new, months, "left").join(code_drift.unionByName(number_drift), months, "left")
    return out.select(
        *months,
        "lines",
        (1 - F.col("values") / F.col("lines")).alias("null_share"),
        F.when(F.col("past_lines") > 0, 1 - F.col("past_values") / F.nullif(F.col("past_lines"), F.lit(0))).alias("history_null_share"),
        F.when(is_code, F.coalesce("new_codes", F.lit(0))).cast("long").alias("new_codes"),
        "drift",
    )


def delivery_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of every month of delivered files; re-sent files count once, rejected lines not at all."""
    lines = read_feed_lines(spark, source_dir)
    rows = bronze.bind_all_feeds(bronze.lines_of(lines, bronze.first_deliveries(lines))).where("reason IS NULL")
    rows = rows.withColumn("delivery_month", month_of(file_date_of("file_name")))
    feeds = {table: feed for feed, table in FEEDS.items()}
    entries = F.coalesce(*[F.when(F.col("feed") == feeds[table], _values(table)) for table in WATCHED])
    delivered = _counted(rows, entries, "delivery_month")
    history = reduce(DataFrame.unionByName, [value_counts(read_raw(spark, source_dir, table), table) for table in WATCHED])
    checkpoint_dir(spark)
    return drift(delivered.checkpoint(), history.checkpoint())


def _sql_values(source: str, table: str, month: str) -> str:
    names = [(name, f"nullif(upper(trim({name}, ' ')), '')", "NULL") for name in CODES.get(table, [])]
    names += [(name, "NULL", name) for name in NUMBERS.get(table, [])]
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {month} AS delivery_month, "
        f"CAST({code} AS VARCHAR) AS code, CAST({number} AS DOUBLE) AS number FROM {source}"
        for name, code, number in names
    )


_FEED_OF = {table: feed for feed, table in FEEDS.items()}
_SQL_DELIVERED = " UNION ALL ".join(
    _sql_values(f"({bronze.sql_first_delivery_rows(_FEED_OF[table])})", table, "CAST(date_trunc('month', file_date) AS DATE)") for table in WATCHED
)
_SQL_HISTORY = " UNION ALL ".join(_sql_values(table, table, "NULL") for table in WATCHED)

DELIVERY_DRIFT_SQL = f"""
WITH d AS MATERIALIZED ({_SQL_DELIVERED}), h AS MATERIALIZED ({_SQL_HISTORY}),
months AS (
  SELECT table_name, column_name, delivery_month, count(*) AS lines, count(coalesce(code, CAST(number AS VARCHAR))) AS filled
  FROM d GROUP BY ALL),
past AS (SELECT column_name, count(*) AS lines, count(coalesce(code, CAST(number AS VARCHAR))) AS filled FROM h GROUP BY ALL),
weights AS (
  SELECT column_name, delivery_month, code, number, 1.0::DOUBLE / filled AS w, 0 AS old
  FROM d JOIN months USING (column_name, delivery_month) WHERE code IS NOT NULL OR number IS NOT NULL
  UNION ALL
  SELECT m.column_name, m.delivery_month, h.code, h.number, -1.0::DOUBLE / p.filled, 1
  FROM months m JOIN past p USING (column_name) JOIN h USING (column_name) WHERE h.code IS NOT NULL OR h.number IS NOT NULL),
by_value AS (
  SELECT column_name, delivery_month, code, number, sum(w) AS w, max(old) AS old FROM weights GROUP BY ALL),
steps AS (
  SELECT *, sum(w) OVER (PARTITION BY column_name, delivery_month ORDER BY number) AS gap FROM by_value),
apart AS (
  SELECT column_name, delivery_month, count(*) FILTER (old = 0 AND code IS NOT NULL) AS new_codes,
    CASE WHEN count(code) > 0 THEN sum(abs(w)) / 2 ELSE max(abs(gap)) END AS drift
  FROM steps GROUP BY ALL)
SELECT m.table_name, m.column_name, m.delivery_month, m.lines,
  1 - m.filled::DOUBLE / m.lines AS null_share, 1 - p.filled::DOUBLE / p.lines AS history_null_share,
  CASE WHEN m.column_name IN ({", ".join(f"'{name}'" for names in CODES.values() for name in names)}) THEN coalesce(a.new_codes, 0) END AS new_codes,
  CASE WHEN m.filled > 0 AND p.filled > 0 THEN a.drift END AS drift
FROM months m LEFT JOIN past p USING (column_name) LEFT JOIN apart a USING (column_name, delivery_month)
"""
