"""Reading the raw tables.

Raw tables are Parquet files named after the table inside one folder.  They
are read with their declared schema's column order and types, so a reader
sees the same columns whatever wrote the files; Catalyst still prunes the
scan to the columns a job uses and pushes its filters into the reader.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import FEED_LINES, RAW_TABLES
from strata.session import checkpoint_dir, shuffle_partitions


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the six raw tables, conformed to its declared schema."""
    return conform(spark.read.parquet(table_path(source_dir, name)), RAW_TABLES[name])


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw CSV drop zone: one row per delivered line."""
    return conform(spark.read.parquet(table_path(source_dir, "feed_lines")), FEED_LINES)


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in RAW_TABLES}


def stored(df: DataFrame) -> DataFrame:
    """Write a table to a new folder under the session's checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """Like stored(), in buckets of a key, so that joins on the key don't shuffle the table again."""
    spark, name = df.sparkSession, f"table_{uuid.uuid4().hex}"
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}"
    df.write.format("parquet").bucketBy(shuffle_partitions(spark), key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    table.schema  # resolved before its name is given up; the files stay
    spark.sql(f"DROP TABLE {name}")
    return table
