"""Count sketches: per-task counter arrays of a fixed size, added up over all tasks.

A key's counter is chosen by its hash, so it holds at least the key's number of
occurrences. The array's size is fixed by the caller, whatever the input, so the
merged sketch can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Counters in one row of a stored sketch.
PART = 1 << 14

COUNTS_SCHEMA = "part int, counts binary"


def count_rows(counts: np.ndarray) -> pa.RecordBatch:
    """A task's counters as rows that merge_counts() adds up; counters end at 65,535."""
    parts = np.minimum(counts, 65535).astype(np.uint16).reshape(-1, min(PART, len(counts)))
    used = np.flatnonzero(parts.any(axis=1))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(used.astype(np.int32)),
            pa.array([parts[i].tobytes() for i in used], pa.binary()),
        ],
        ["part", "counts"],
    )


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            own = np.frombuffer(counts, np.uint16).astype(np.uint32)
            totals[part] = np.minimum(totals[part] + own, 65535) if part in totals else own
    counts = [x.astype(np.uint16).tobytes() for x in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array([*totals], pa.int32()), pa.array(counts, pa.binary())], ["part", "counts"])


def merge_counts(rows: DataFrame, size: int) -> np.ndarray:
    """Counters of all tasks added up: size values, at most 65,535 each."""
    merged = rows.select("part", "counts").repartition("part").mapInArrow(_added, "part int, counts binary")
    out = np.zeros((max(1, size // PART), min(PART, size)), np.uint16)
    for row in merged.collect():
        out[row["part"]] = np.frombuffer(row["counts"], np.uint16)
    return out.reshape(-1)


def key_filter(keys: DataFrame, size: int) -> np.ndarray:
    """Which of size cells hold a key of a one-column table of 64-bit hashes; see cells()."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts[cells(batch.column(0).to_numpy().view(np.uint64), size)] = 1
        yield count_rows(counts)

    return merge_counts(keys.mapInArrow(run, COUNTS_SCHEMA), size) > 0


def cells(hashes: np.ndarray, size: int) -> np.ndarray:
    """The counter of each hash, for a power of two as size: its highest bits."""
    return (hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)
