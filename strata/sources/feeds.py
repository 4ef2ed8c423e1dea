"""Binding delivered CSV lines to the raw tables' typed columns.

The drop zone is a table of lines (file name, line number, arrival time,
text).  A file name ends in ``<feed>_<YYYYMMDD>.<ext>``; the feed names the
raw table the lines bind to.  Line 1 is the header.  A data line loses one
trailing carriage return; blank lines are skipped; fields split on every
comma with no quoting and bind by position; an empty field is NULL.

A line is rejected, in this order of reasons, when its field count differs
from the table's column count (``field_count``), when a non-empty field
(spaces trimmed) is not a literal of its column type (``conversion``:
optionally signed digits in range for integers, a decimal number for
doubles, ``yyyy-MM-dd`` for dates), or when a text field is longer than the
sources' 50-character limit (``too_long``).

Everything is column expressions over the line, so parsing is one
projection that runs inside whole-stage code generation, never a Python
function per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import FEEDS, RAW_TABLES, TEXT_LIMIT

FILE_PATTERN = r"([^/]+)_([0-9]{8})\.[^/.]*$"
INTEGER_LITERAL = r"^[+-]?[0-9]+$"
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_LITERAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BYTE_ORDER_MARK = "\ufeff"

REJECT_FIELD_COUNT = "field_count"
REJECT_CONVERSION = "conversion"
REJECT_TOO_LONG = "too_long"


def feed_of(file_name: str | Column) -> Column:
    """Feed stem of a delivered file name (``cust_info``, ``CUST_AZ12``, ...)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, FILE_PATTERN, 1)


def file_date_of(file_name: str | Column) -> Column:
    """The ``YYYYMMDD`` date in a delivered file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, FILE_PATTERN, 2), "yyyyMMdd")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def strip_one_cr(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Add ``feed`` and ``file_date`` from the file name."""
    return lines.withColumn("feed", feed_of("file_name")).withColumn("file_date", file_date_of("file_name"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header, carriage return dropped, blank lines skipped.

    Adds ``body`` (the cleaned text) and ``fields`` (split on every comma).
    """
    body = strip_one_cr(F.col("line"))
    out = lines.where(F.col("line_no") > 1).withColumn("body", body).where(F.col("body") != F.lit(""))
    return out.withColumn("fields", F.split(F.col("body"), ",", -1))


def _field(i: int) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def typed_value(raw: Column, dtype: T.DataType) -> Column:
    """The field converted to ``dtype``; NULL when empty or not convertible."""
    if isinstance(dtype, T.StringType):
        return F.when(raw != F.lit(""), raw)
    t = F.trim(raw)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(t.rlike(INTEGER_LITERAL), t.try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(t.rlike(DATE_LITERAL), F.try_to_date(t, "yyyy-MM-dd"))
    raise TypeError(f"unsupported column type {dtype}")


def _conversion_failed(raw: Column, dtype: T.DataType, value: Column) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return (F.trim(raw) != F.lit("")) & value.isNull()


def _too_long(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.length(raw) > F.lit(TEXT_LIMIT)
    return F.lit(False)


def reject_reason_for(schema: T.StructType, bound: bool = False) -> Column:
    """Reject reason of a data line bound to ``schema``; NULL when it binds.

    With ``bound``, the typed columns are there already and are not parsed again.
    """
    n = len(schema.fields)
    conversion = F.lit(False)
    too_long = F.lit(False)
    for i, f in enumerate(schema.fields):
        value = F.col(f.name) if bound else typed_value(_field(i), f.dataType)
        conversion = conversion | _conversion_failed(_field(i), f.dataType, value)
        too_long = too_long | _too_long(_field(i), f.dataType)
    return (
        F.when(F.size("fields") != F.lit(n), F.lit(REJECT_FIELD_COUNT))
        .when(conversion, F.lit(REJECT_CONVERSION))
        .when(too_long, F.lit(REJECT_TOO_LONG))
    )


def reject_reason() -> Column:
    """Reject reason of a data line of any known feed (by its ``feed`` column)."""
    expr = None
    for feed, table in FEEDS.items():
        cond = F.col("feed") == F.lit(feed)
        reason = reject_reason_for(RAW_TABLES[table])
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def bind(lines: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of one feed with their typed columns and ``reason``.

    ``lines`` must carry ``feed`` (see ``with_file_parts``).  Columns in
    ``keep`` (such as ``file_name`` and ``line_no``) come first.
    """
    schema = RAW_TABLES[FEEDS[feed]]
    d = data_lines(lines.where(F.col("feed") == F.lit(feed)))
    typed = d.select(*keep, "fields", *[typed_value(_field(i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
    return typed.withColumn("reason", reject_reason_for(schema, bound=True)).drop("fields")


def expected_header(feed: str) -> str:
    return ",".join(f.name for f in RAW_TABLES[FEEDS[feed]].fields)
