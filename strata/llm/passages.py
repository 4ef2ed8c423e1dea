"""Removing passages that an earlier document already holds.

A window is a run of consecutive words. Most windows occur once, and a first pass tells
which ones may occur again: every window is represented by the least hash among its
shorter word runs, which neighbouring windows mostly share. Each task counts these in a
count-min sketch, and the merged sketch never counts too few. A second pass sends only the
windows that may be repeated. They are range-partitioned and sorted by window, then by
document, so the first occurrence comes first.

The sketch grows with the text, so that it stays sparse and tells windows apart at any
size. What would not fit in a task's memory is cut into ranges of hashes, and the second
pass goes through the texts once for each range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import SPACED, Words, blocks, buffers, find_words, mix
from strata.session import shuffle_partitions

#: Bytes of text for each cell of a row. More text per cell only sends more windows.
BYTES_PER_CELL = 32
#: Most cells of a row that a task holds at once, in two rows of one bit each: 64 MB.
MOST_CELLS = 1 << 28
#: Cells in one part of a stored sketch row.
PART = 1 << 16
#: Word numbers take the lower bits of a place, a text's mark the upper ones.
PLACE_BITS = 40


@dataclass(frozen=True)
class Sketch:
    """Two rows of cells, a power of two each, for every range of hashes."""

    cells: int
    ranges: int

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's range, and its cell in both rows; the second row's cells follow the first one's."""
        own = (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(self.ranges)).astype(np.int64)
        spread = mix(hashes)
        low = (spread & np.uint64(self.cells - 1)).astype(np.int64)
        high = (spread >> np.uint64(32)).astype(np.int64) & (self.cells - 1)
        return own, np.stack([low, high + self.cells])


def sketch_for(texts: DataFrame) -> Sketch:
    """A sketch as large as the texts need."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = size // BYTES_PER_CELL + 1
    cells = min(max(1 << wanted.bit_length(), PART), MOST_CELLS)
    return Sketch(cells, -(-wanted // cells))


def window_marks(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of every window, and the least hash of its runs of two fifths its width."""
    windows, at = words.runs(width)
    short = max(1, 2 * width // 5)
    runs, where = words.runs(short)
    least = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
    least[where] = runs
    span, have = width - short + 1, 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    return windows, at, least[at] if len(at) else np.empty(0, np.uint64)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each part that all tasks together count twice or more, as bits."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
            own = np.minimum(np.bincount(np.frombuffer(cells, np.uint16), minlength=PART), 2).astype(np.uint8)
            counts[part] = np.minimum(counts[part] + own, 2) if part in counts else own
    bits = [np.packbits(x > 1).tobytes() for x in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.int32()), pa.array(bits, pa.binary())], ["part", "bits"])


def repeated_cells(texts: DataFrame, width: int, sketch: Sketch) -> DataFrame:
    """Which of the sketch's cells count two or more: (part, bits), the ranges one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.empty(0, np.int64)]
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            for a, b in blocks(offsets):
                _, at, least = window_marks(find_words(data, offsets[a : b + 1], SPACED), width)
                new = np.ones(len(at), bool)
                new[1:] = (least[1:] != least[:-1]) | (np.diff(at) > 1)
                own, place = sketch.places(least[new])
                found.append((place + own * 2 * sketch.cells).ravel())
        cells, times = np.unique(np.concatenate(found), return_counts=True)
        cells = np.sort(np.concatenate([cells, cells[times > 1]]))
        used, first = np.unique(cells // PART, return_index=True)
        parts = pa.array([(own % PART).astype(np.uint16).tobytes() for own in np.split(cells, first[1:])[: len(used)]], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), parts], ["part", "cells"])

    return texts.mapInArrow(run, "part int, cells binary").repartition("part").mapInArrow(_bitmaps, "part int, bits binary")


def _bitmap(repeated: DataFrame, sketch: Sketch, number: int) -> np.ndarray:
    """One range's cells that count two or more, as bits."""
    parts = 2 * sketch.cells // PART
    bitmap = np.zeros((parts, PART // 8), np.uint8)
    for row in repeated.filter((F.col("part") >= number * parts) & (F.col("part") < (number + 1) * parts)).toLocalIterator():
        bitmap[row["part"] - number * parts] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def suspects(texts: DataFrame, width: int) -> DataFrame:
    """The windows that the sketch counts twice or more, and few others: (win, id, place)."""
    sketch = sketch_for(texts)
    repeated = stored(repeated_cells(texts, width, sketch))
    return reduce(DataFrame.union, [_suspects_of_range(texts, width, sketch, repeated, i) for i in range(sketch.ranges)])


def _suspects_of_range(texts: DataFrame, width: int, sketch: Sketch, repeated: DataFrame, number: int) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(repeated, sketch, number))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            marks = batch.column("mark").to_numpy()
            for a, b in blocks(offsets):
                words = find_words(data, offsets[a : b + 1], SPACED)
                windows, at, least = window_marks(words, width)
                own, (low, high) = sketch.places(least)
                bits = shared.value
                maybe = (bits[low >> 3] >> (7 - (low & 7)) & bits[high >> 3] >> (7 - (high & 7)) & 1).astype(bool) & (own == number)
                windows, at = windows[maybe], at[maybe]
                if len(at):
                    row = np.searchsorted(words.first, at, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(windows.view(np.int64)), batch.column("id").take(pa.array(row + a)), pa.array((marks[row + a] << PLACE_BITS) + at - words.first[row])],
                        ["win", "id", "place"],
                    )

    found = stored(texts.mapInArrow(run, "win long, id long, place long"))
    shared.destroy()
    return found


def _later_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted windows, those after a batch's first document with them.

    A batch's first and last window may go on in other batches, so the rows of their first
    documents pass undecided.
    """
    for batch in batches:
        windows, ids = batch.column("win").to_numpy(), batch.column("id").to_numpy()
        first = np.flatnonzero(np.concatenate([[True], windows[1:] != windows[:-1]]))
        size = np.diff(np.append(first, len(windows)))
        later = ids > np.repeat(ids[first], size)
        edge = np.zeros(len(first), bool)
        edge[0] = edge[-1] = True
        edge = np.repeat(edge, size) & ~later
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edge)], ["win", "id", "place", "undecided"]).filter(pa.array(edge | later))


def repeated_windows(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """First words of the windows that a document with a smaller id holds too: (id, mark, starts) per document.

    ``mark`` tells apart texts of rows with equal ids, see text_mark().
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), text_mark(text_col).alias("mark"))
    windows = suspects(texts.filter("id IS NOT NULL AND text IS NOT NULL"), width)
    ordered = windows.repartitionByRange(shuffle_partitions(docs.sparkSession), "win", "id").sortWithinPartitions("win", "id")
    judged = stored(ordered.mapInArrow(_later_ones, "win long, id long, place long, undecided boolean"))
    rest = judged.filter("undecided").drop("undecided")
    earliest = rest.groupBy("win").agg(F.min("id").alias("least"))
    late = rest.join(earliest, "win").filter("id > least")
    found = judged.filter("NOT undecided").select("id", "place").union(late.select("id", "place"))
    start = F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    return found.groupBy("id", F.shiftright("place", PLACE_BITS).alias("mark")).agg(F.collect_list(start).alias("starts"))


def text_mark(text_col: str) -> Column:
    return F.pmod(F.xxhash64(text_col), F.lit(1 << 22))


def _with_starts(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    found = repeated_windows(docs, width, id_col, text_col)
    own = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id"), text_mark(text_col).alias("mark"))
    return own.join(found, ["id", "mark"], "left")


def covered(n_words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which words the windows that begin at starts cover."""
    edges = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + width, minlength=n_words + 1)
    return np.cumsum(edges)[:n_words] > 0


def drop_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of width words that also occurs in a document with a smaller id.

    Words are runs without white space, compared unchanged. Windows are judged on the input,
    not on what is left. A removed word goes with the white space after it. All rows and
    columns are kept; null and empty texts and texts of fewer words stay as they are. Rows
    without id are neither searched nor changed. Rows with equal ids are one document.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, starts, strict=True):
            if text is None or own is None:
                out.append(text)
                continue
            data, offsets = buffers(pa.array([text]))
            words = find_words(data, offsets, SPACED)
            keep = np.flatnonzero(~covered(len(words.hash), np.asarray(own), width))
            ends = np.append(words.start[1:], len(data))
            out.append((data[: words.start[0]].tobytes() + b"".join(data[words.start[i] : ends[i]].tobytes() for i in keep)).decode())
        return pd.Series(out, dtype=object)

    marked = _with_starts(docs, width, id_col, text_col)
    return marked.select(*[(cut(F.col("doc")[name], "starts") if name == text_col else F.col("doc")[name]).alias(name) for name in docs.columns])


def repeated_passage_report(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What drop_repeated_passages() does to each document: its id, n_words, n_removed, and kept_sha256.

    The digest is of the words left, joined by single spaces. A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, digests = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    gone = covered(len(words), starts.values.to_numpy(), width)
                    words = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                n_removed.append(n_words[-1] - len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())], [id_col, "n_words", "n_removed", "kept_sha256"])

    marked = _with_starts(docs.select(id_col, text_col), width, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = marked.select(F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"), "starts")
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_words long, n_removed long, kept_sha256 string")
