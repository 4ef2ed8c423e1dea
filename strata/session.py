"""Session helpers: a local session for tests and tools, and shared folders.

Jobs never pick a machine-local folder on their own.  Folders they need for
lineage cuts come from the session's ``spark.checkpoint.dir`` (the shared
folder a cluster names); folders for stored tables come from the caller.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def local_session(
    app: str = "strata",
    cores: int = 8,
    shuffle_partitions: int | None = None,
    scratch_dir: str | None = None,
) -> SparkSession:
    """A local session configured the way the jobs expect a cluster to be.

    AQE stays on (runtime coalescing and skew-join splitting), ANSI mode stays
    on, timestamps are read in UTC, and the web UI is off.  ``scratch_dir``
    becomes the checkpoint and warehouse folder when given.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("STRATA_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if scratch_dir:
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch_dir, "warehouse"))
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch_dir, "checkpoints"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if scratch_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(scratch_dir, "checkpoints"))
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    When neither is set, as in a bare local session, it falls back to a
    ``_checkpoints`` folder under the session's warehouse directory, which is
    the shared table location of a cluster, and registers it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from threads; each result or its exception, by name.

    Spark schedules jobs submitted from several threads side by side, so
    small independent jobs do not wait for each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    out: dict[str, object] = {}
    for name, future in futures.items():
        try:
            out[name] = future.result()
        except Exception as exc:
            out[name] = exc
    return out
