"""Bronze layer: load delivered CSV files into the raw tables, and audit deliveries.

``load_bronze`` refreshes each raw table from the newest delivered files of
its feed, in a fixed feed order, and stops at the first feed that fails.
Each feed is bound in one pass that writes accepted and rejected lines to
two sub-folders of one staging folder (counting both during the write);
the accepted folder then becomes the table's new version, or is left
uncommitted when the feed fails, so the previous table survives.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import sized
from strata.schemas import FEEDS, RAW_TABLES, column_names
from strata.sources import feeds as fl
from strata.sources.store import Staged, TableStore, run_root
from strata.sources.tables import read_feed_lines

DEFAULT_MAX_ERRORS = 10

REPORT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("rejected", T.LongType()),
])

QUARANTINE_COLUMNS = ["file_name", "line_no", "received_at", "line", "reason"]
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


@dataclass
class FeedResult:
    feed: str
    status: str
    rows: int | None
    rejected: int | None
    seconds: float = 0.0
    error: str | None = None


def newest_snapshot(lines: DataFrame) -> DataFrame:
    """Per feed: every file of its greatest file date, each at its latest arrival.

    One row per chosen delivery (feed, file_name, file_date, received_at); the
    result has one row per file, so it is small next to the lines.
    """
    deliveries = fl.with_file_parts(lines.groupBy("file_name").agg(F.max("received_at").alias("received_at")))
    newest = deliveries.groupBy("feed").agg(F.max("file_date").alias("file_date"))
    return deliveries.join(newest, ["feed", "file_date"]).select("feed", "file_name", "file_date", "received_at")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Per file: its first arrival (feed, file_name, file_date, received_at)."""
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return fl.with_file_parts(files).select("feed", "file_name", "file_date", "received_at")


def lines_of(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of the chosen deliveries, with ``feed`` and ``file_date``.

    ``deliveries`` lists each delivery once and brings both columns, so file
    names are taken apart once per file, not once per line.
    """
    chosen = deliveries.select("file_name", "received_at", "feed", "file_date")
    return lines.join(sized(chosen), ["file_name", "received_at"])


def load_feed(store: TableStore, lines: DataFrame, feed: str, max_errors: int) -> FeedResult:
    """Bind one feed's lines; replace its raw table unless rejects exceed ``max_errors``."""
    start = time.monotonic()
    table = FEEDS[feed]
    schema = RAW_TABLES[table]
    bound = fl.bind(lines, feed, keep=("file_name", "line_no", "received_at", "line"))
    split = bound.withColumn("_accepted", F.col("reason").isNull())
    staging = f"{store.root}/_staging/{feed}/{uuid.uuid4().hex}"
    obs = Observation(f"bind_{uuid.uuid4().hex}")
    observed = split.observe(
        obs, F.count_if(F.col("_accepted")).alias("rows"), F.count_if(~F.col("_accepted")).alias("rejected")
    )
    # One pass: accepted lines fill the table's columns, rejected ones the
    # quarantine's; each sub-folder then becomes a version as written.
    wide = observed.select(
        *[F.when(F.col("_accepted"), F.col(c)).alias(c) for c in column_names(schema)],
        *[F.when(~F.col("_accepted"), F.col(c)).alias(c) for c in QUARANTINE_COLUMNS],
        "_accepted",
    )
    wide.write.partitionBy("_accepted").parquet(staging)
    counts = obs.get
    rows, rejected = int(counts.get("rows", 0)), int(counts.get("rejected", 0))
    staged = []
    if rejected:
        staged.append(Staged("quarantine", feed, f"{staging}/_accepted=false", rejected, schema_json=QUARANTINE_SCHEMA.json()))
    if rejected > max_errors:
        store.commit(staged, f"bronze {feed}: rejected")
        return FeedResult(feed, "failed", None, rejected, time.monotonic() - start,
                          f"{rejected} rejected lines exceed the limit of {max_errors}")
    if rows:
        staged.append(Staged("bronze", table, f"{staging}/_accepted=true", rows, schema_json=schema.json()))
    else:
        staged.append(store.stage(store.spark.createDataFrame([], schema), "bronze", table))
    store.commit(staged, f"bronze {feed}")
    return FeedResult(feed, "ok", rows, rejected, time.monotonic() - start)


def bind_all_feeds(lines: DataFrame) -> DataFrame:
    """Data lines of every feed in one projection: each typed column is filled
    for the rows of the feed that owns it, next to the quarantine columns.

    Columns shared by two feeds (the ERP ``cid``) have the same type in both.
    """
    d = fl.data_lines(lines.where(F.col("feed").isin(list(FEEDS))))
    owners: dict[str, list[tuple[str, int, T.DataType]]] = {}
    for feed, table in FEEDS.items():
        for i, f in enumerate(RAW_TABLES[table].fields):
            owners.setdefault(f.name, []).append((feed, i, f.dataType))
    typed = []
    for name, places in owners.items():
        expr = None
        for feed, i, dtype in places:
            value = fl.typed_value(F.try_element_at(F.col("fields"), F.lit(i + 1)), dtype)
            cond = F.col("feed") == F.lit(feed)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        typed.append(expr.alias(name))
    return d.select("feed", *QUARANTINE_COLUMNS[:-1], *typed, fl.reject_reason().alias("reason"))


def _load_in_turn(store: TableStore, lines: DataFrame, delivered: set[str], max_errors: int) -> list[FeedResult]:
    """Load feeds separately, up to the first one that fails."""
    results: list[FeedResult] = []
    for feed in FEEDS:
        start = time.monotonic()
        if results and results[-1].status != "ok":
            results.append(FeedResult(feed, "skipped", None, None))
        elif feed not in delivered:
            results.append(FeedResult(feed, "failed", None, None, 0.0, "no file was delivered"))
        else:
            try:
                results.append(load_feed(store, lines, feed, max_errors))
            except Exception as exc:
                results.append(FeedResult(feed, "failed", None, None, time.monotonic() - start, str(exc)))
    return results


def load_bronze(store: TableStore, lines: DataFrame, max_errors: int = DEFAULT_MAX_ERRORS) -> list[FeedResult]:
    """Refresh the six raw tables from their newest deliveries, in feed order.

    All feeds are bound in one pass over the chosen lines and written once,
    split by feed and by accepted or rejected; accepted and rejected counts
    per feed are observed during that write.  Feeds are then committed in
    order until the first one whose rejects exceed ``max_errors`` or that has
    no delivered file; it and the later feeds keep their previous tables.
    """
    start = time.monotonic()
    newest = newest_snapshot(lines)
    delivered = {row["feed"] for row in newest.select("feed").distinct().collect()}
    snapshot = lines_of(lines, newest)
    bound = bind_all_feeds(snapshot).withColumn("_accepted", F.col("reason").isNull())
    obs = Observation(f"bind_{uuid.uuid4().hex}")
    metrics = []
    for feed in FEEDS:
        mine = F.col("feed") == F.lit(feed)
        metrics += [F.count_if(mine & F.col("_accepted")).alias(f"{feed}|rows"), F.count_if(mine & ~F.col("_accepted")).alias(f"{feed}|rejected")]
    staging = f"{store.root}/_staging/bronze/{uuid.uuid4().hex}"
    table_columns = [c for c in bound.columns if c not in ("feed", "_accepted", *QUARANTINE_COLUMNS)]
    try:
        bound.observe(obs, *metrics).select(
            "feed",
            *[F.when(F.col("_accepted"), F.col(c)).alias(c) for c in table_columns],
            *[F.when(~F.col("_accepted"), F.col(c)).alias(c) for c in QUARANTINE_COLUMNS],
            "_accepted",
        ).write.partitionBy("feed", "_accepted").parquet(staging)
        counts = obs.get
    except Exception:
        # the pass over all feeds does not tell which one failed, so they are loaded one by one
        return _load_in_turn(store, snapshot, delivered, max_errors)
    results: list[FeedResult] = []
    failed = False
    for feed, table in FEEDS.items():
        if failed:
            results.append(FeedResult(feed, "skipped", None, None))
            continue
        if feed not in delivered:
            results.append(FeedResult(feed, "failed", None, None, time.monotonic() - start, "no file was delivered"))
            failed = True
            continue
        schema = RAW_TABLES[table]
        rows, rejected = int(counts.get(f"{feed}|rows", 0)), int(counts.get(f"{feed}|rejected", 0))
        folder = f"{staging}/feed={feed}"
        staged = []
        if rejected:
            staged.append(Staged("quarantine", feed, f"{folder}/_accepted=false", rejected, schema_json=QUARANTINE_SCHEMA.json()))
        if rejected > max_errors:
            store.commit(staged, f"bronze {feed}: rejected")
            results.append(FeedResult(feed, "failed", None, rejected, time.monotonic() - start,
                                      f"{rejected} rejected lines exceed the limit of {max_errors}"))
            failed = True
            continue
        if rows:
            staged.append(Staged("bronze", table, f"{folder}/_accepted=true", rows, schema_json=schema.json()))
        else:
            staged.append(store.stage(store.spark.createDataFrame([], schema), "bronze", table))
        store.commit(staged, f"bronze {feed}")
        results.append(FeedResult(feed, "ok", rows, rejected, time.monotonic() - start))
    return results


def report(spark: SparkSession, results: list[FeedResult]) -> DataFrame:
    return spark.createDataFrame([(r.feed, r.status, r.rows, r.rejected) for r in results], REPORT_SCHEMA)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected data line of every delivery, with its reason."""
    d = fl.data_lines(fl.with_file_parts(lines)).withColumn("reason", fl.reject_reason())
    return d.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def header_checks(lines: DataFrame) -> DataFrame:
    """Line 1 of every delivery against its feed's declared columns."""
    h = fl.with_file_parts(lines.where(F.col("line_no") == 1))
    has_bom = F.col("line").startswith(fl.BYTE_ORDER_MARK)
    no_bom = F.when(has_bom, F.col("line").substr(F.lit(2), F.length("line"))).otherwise(F.col("line"))
    cleaned = fl.strip_one_cr(no_bom)
    expected = None
    for feed in FEEDS:
        cond = F.col("feed") == F.lit(feed)
        value = F.lit(fl.expected_header(feed).lower())
        expected = F.when(cond, value) if expected is None else expected.when(cond, value)
    return h.select(
        "file_name",
        "received_at",
        has_bom.alias("has_bom"),
        F.size(F.split(cleaned, ",", -1)).cast("int").alias("fields"),
        F.coalesce(F.lower(cleaned) == expected, F.lit(False)).alias("header_ok"),
    )


def delivery_audit(lines: DataFrame) -> DataFrame:
    """One row per delivered file: arrivals, lateness, size, identical re-sends."""
    per_file = lines.groupBy("file_name").agg(
        F.countDistinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    first = lines.join(per_file.select("file_name", F.col("first_received").alias("received_at")), ["file_name", "received_at"], "left_semi")
    data_lines = first.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    # A file's deliveries are identical when every (line number, text) occurs in all of them.
    presence = lines.groupBy("file_name", "line_no", "line").agg(F.countDistinct("received_at").alias("_n"))
    coverage = presence.groupBy("file_name").agg(F.min("_n").alias("_min_n"))
    out = per_file.join(data_lines, "file_name", "left").join(coverage, "file_name", "left")
    return out.select(
        "file_name",
        "deliveries",
        "first_received",
        "last_received",
        fl.file_date_of("file_name").alias("file_date"),
        F.datediff(fl.utc_date("first_received"), fl.file_date_of("file_name")).alias("days_late"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        (F.col("_min_n") == F.col("deliveries")).alias("identical"),
    )


# Jobs over a folder of raw tables.

def bronze_load(spark: SparkSession, source_dir: str, store_root: str | None = None, max_errors: int = DEFAULT_MAX_ERRORS) -> DataFrame:
    store = TableStore(spark, store_root or run_root(spark, "bronze"))
    return report(spark, load_bronze(store, read_feed_lines(spark, source_dir), max_errors))


def csv_reject_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine(read_feed_lines(spark, source_dir))


def feed_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return header_checks(read_feed_lines(spark, source_dir))


def feed_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_audit(read_feed_lines(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw tables, built from the declared schemas.

def _sql_reason(schema: T.StructType) -> str:
    conversions, longs = [], []
    for i, f in enumerate(schema.fields, start=1):
        raw = f"fields[{i}]"
        t = f"trim({raw}, ' ')"
        if isinstance(f.dataType, T.StringType):
            longs.append(f"length({raw}) > {fl.TEXT_LIMIT}")
            continue
        if isinstance(f.dataType, T.LongType):
            ok = f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"
        elif isinstance(f.dataType, T.IntegerType):
            ok = f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL)"
        elif isinstance(f.dataType, T.DoubleType):
            ok = f"(regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND TRY_CAST({t} AS DOUBLE) IS NOT NULL)"
        else:
            ok = f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({t} AS DATE) IS NOT NULL)"
        conversions.append(f"({t} != '' AND NOT coalesce({ok}, false))")
    return (
        f"CASE WHEN len(fields) != {len(schema.fields)} THEN 'field_count' "
        f"WHEN {' OR '.join(conversions) or 'false'} THEN 'conversion' "
        f"WHEN {' OR '.join(longs) or 'false'} THEN 'too_long' END"
    )


_SQL_FEED = "regexp_extract(file_name, '([^/]+)_([0-9]{8})\\.[^/.]*$', 1)"
_SQL_FILE_DATE = "CAST(try_strptime(regexp_extract(file_name, '([^/]+)_([0-9]{8})\\.[^/.]*$', 2), '%Y%m%d') AS DATE)"
_SQL_REASON = "CASE feed " + " ".join(
    f"WHEN '{feed}' THEN ({_sql_reason(RAW_TABLES[table])})" for feed, table in FEEDS.items()
) + " END"
_SQL_DATA_LINES = f"""
SELECT *, string_split(body, ',') AS fields FROM (
  SELECT file_name, line_no, received_at, line, {_SQL_FEED} AS feed, {_SQL_FILE_DATE} AS file_date,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM feed_lines WHERE line_no > 1) l
WHERE body != ''
"""

CSV_REJECT_QUARANTINE_SQL = f"""
SELECT file_name, line_no, received_at, line, reason
FROM (SELECT *, {_SQL_REASON} AS reason FROM ({_SQL_DATA_LINES}) d) r
WHERE reason IS NOT NULL
"""

FEED_HEADER_CHECK_SQL = f"""
SELECT file_name, received_at, has_bom, CAST(len(string_split(cleaned, ',')) AS INTEGER) AS fields,
       coalesce(lower(cleaned) = CASE feed {" ".join(f"WHEN '{feed}' THEN '{fl.expected_header(feed).lower()}'" for feed in FEEDS)} END,
                false) AS header_ok
FROM (SELECT *, CASE WHEN suffix(nb, chr(13)) THEN left(nb, length(nb) - 1) ELSE nb END AS cleaned
      FROM (SELECT file_name, received_at, {_SQL_FEED} AS feed, starts_with(line, chr(65279)) AS has_bom,
                   CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS nb
            FROM feed_lines WHERE line_no = 1) h) c
"""

FEED_DELIVERY_AUDIT_SQL = f"""
SELECT p.file_name, p.deliveries, p.first_received, p.last_received,
       {_SQL_FILE_DATE.replace("file_name", "p.file_name")} AS file_date,
       CAST(CAST(timezone('UTC', p.first_received) AS DATE) - {_SQL_FILE_DATE.replace("file_name", "p.file_name")} AS INTEGER) AS days_late,
       coalesce(d.data_lines, 0) AS data_lines,
       c.min_n = p.deliveries AS identical
FROM (SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received,
             max(received_at) AS last_received FROM feed_lines GROUP BY file_name) p
LEFT JOIN (SELECT l.file_name, count(*) FILTER (WHERE l.line_no > 1) AS data_lines FROM feed_lines l
           JOIN (SELECT file_name, min(received_at) AS r FROM feed_lines GROUP BY file_name) f
             ON f.file_name = l.file_name AND f.r = l.received_at
           GROUP BY l.file_name) d ON d.file_name = p.file_name
LEFT JOIN (SELECT file_name, min(n) AS min_n FROM (
             SELECT file_name, line_no, line, count(DISTINCT received_at) AS n FROM feed_lines GROUP BY 1, 2, 3) x
           GROUP BY file_name) c ON c.file_name = p.file_name
"""

_SQL_FEED_ORDER = " ".join(f"WHEN '{feed}' THEN {i}" for i, feed in enumerate(FEEDS))

BRONZE_LOAD_SQL = f"""
WITH deliveries AS (
  SELECT {_SQL_FEED} AS feed, {_SQL_FILE_DATE} AS file_date, file_name, max(received_at) AS received_at
  FROM feed_lines GROUP BY 1, 2, 3),
snapshot AS (
  SELECT d.* FROM deliveries d
  JOIN (SELECT feed, max(file_date) AS file_date FROM deliveries GROUP BY feed) n
    ON n.feed = d.feed AND n.file_date = d.file_date),
bound AS (
  SELECT feed, {_SQL_REASON} AS reason FROM (
    SELECT l.* FROM ({_SQL_DATA_LINES}) l
    JOIN snapshot s ON s.file_name = l.file_name AND s.received_at = l.received_at) j),
feeds AS (SELECT * FROM (VALUES {", ".join(f"('{feed}', {i})" for i, feed in enumerate(FEEDS))}) v(feed, ord)),
counts AS (
  SELECT f.feed, f.ord, count(b.feed) FILTER (WHERE b.reason IS NULL) AS rows,
         count(b.feed) FILTER (WHERE b.reason IS NOT NULL) AS rejected
  FROM feeds f LEFT JOIN bound b ON b.feed = f.feed GROUP BY f.feed, f.ord),
flagged AS (
  SELECT *, coalesce(max(CASE WHEN rejected > {DEFAULT_MAX_ERRORS} THEN 1 ELSE 0 END)
                     OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed_before
  FROM counts)
SELECT feed,
       CASE WHEN failed_before = 1 THEN 'skipped' WHEN rejected > {DEFAULT_MAX_ERRORS} THEN 'failed' ELSE 'ok' END AS status,
       CASE WHEN failed_before = 0 AND rejected <= {DEFAULT_MAX_ERRORS} THEN rows END AS rows,
       CASE WHEN failed_before = 0 THEN rejected END AS rejected
FROM flagged
"""


def _sql_typed(i: int, field: T.StructField) -> str:
    raw = f"fields[{i}]"
    t = f"trim({raw}, ' ')"
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        return f"CASE WHEN {raw} != '' THEN {raw} END"
    if isinstance(dtype, T.LongType):
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


def sql_first_delivery_rows(feed: str) -> str:
    """Reference SQL: accepted, typed data lines of a feed from each file's first delivery."""
    schema = RAW_TABLES[FEEDS[feed]]
    typed = ", ".join(f"{_sql_typed(i, f)} AS {f.name}" for i, f in enumerate(schema.fields, start=1))
    return f"""
SELECT file_name, file_date, line_no, received_at, {", ".join(column_names(schema))} FROM (
  SELECT d.file_name, d.file_date, d.line_no, d.received_at, {typed}, {_sql_reason(schema)} AS reason
  FROM ({_SQL_DATA_LINES}) d
  JOIN (SELECT file_name, min(received_at) AS first_received FROM feed_lines GROUP BY file_name) f
    ON f.file_name = d.file_name AND f.first_received = d.received_at
  WHERE d.feed = '{feed}') b
WHERE reason IS NULL
"""
