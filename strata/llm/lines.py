"""Dropping lines that many documents share.

Lines are compared by 64-bit hashes of their keys: the line without white space at
its ends, A-Z lower-cased. A document sends one row per key with its line numbers.
Rows are range-partitioned and sorted by key, then by document, latest first, so a
pass over each partition meets a key's documents in order: the first one keeps the
line. A key may fill many partitions; each partition therefore learns from a small
table how its first and last key go on outside. What comes back to a document is a
compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import FOLD, SPACED, blocks, buffers, span_hashes
from strata.session import shuffle_partitions

NEWLINE = 10


def find_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines of texts: each text's first line, and all lines' start and end bytes. An empty text is one line."""
    low, high = int(offsets[0]), int(offsets[-1])
    breaks = np.flatnonzero(data[low:high] == NEWLINE) + low
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    return first, start, end


def line_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the number of characters of each line's key."""
    if not len(start):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    low, high = int(start[0]), int(end[-1])
    part = data[low:high]
    solid = np.flatnonzero(SPACED[part]) + low
    if not len(solid):
        return np.zeros(len(start), np.uint64), np.zeros(len(start), np.int64)
    after = np.searchsorted(solid, start)
    before = np.searchsorted(solid, end) - 1
    blank = before < after
    a = np.where(blank, low, solid[np.minimum(after, len(solid) - 1)]) - low
    b = np.where(blank, low, solid[before] + 1) - low
    chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
    return span_hashes(FOLD[part], a, b), chars[b] - chars[a]


def _keys(texts: DataFrame, least_chars: int) -> DataFrame:
    """One row per document row and key, with the numbers of the key's lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            for a, b in blocks(offsets):
                first, start, end = find_lines(data, offsets[a : b + 1])
                keys, chars = line_keys(data, start, end)
                row = np.repeat(np.arange(b - a), np.diff(first))
                at = np.flatnonzero(chars >= least_chars)
                at = at[np.lexsort((at, keys[at], row[at]))]
                if not len(at):
                    continue
                new = np.flatnonzero(np.concatenate([[True], (keys[at][1:] != keys[at][:-1]) | (row[at][1:] != row[at][:-1])]))
                rows = pa.array(row[at[new]] + a)
                lines = pa.array((at - first[row[at]]).astype(np.int32))
                ends = pa.array(np.concatenate([new, [len(at)]]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at[new]].view(np.int64)), batch.column("id").take(rows), batch.column("row").take(rows), pa.ListArray.from_arrays(ends, lines)],
                    ["line_key", "id", "row", "lines"],
                )

    return texts.mapInArrow(run, "line_key long, id long, row long, lines array<int>")


def _first_occurrences(least_docs: int):
    """The rows of each key after a batch's first document with it, if the key has enough documents.

    A batch's first and last key may go on in other batches. If such a key has enough documents
    here, the first one's row passes undecided, else all its rows do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column("line_key").to_numpy(), batch.column("id").to_numpy()
            new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
            new_doc = new_key | np.concatenate([[True], ids[1:] != ids[:-1]])
            group = np.cumsum(new_key) - 1
            docs = np.bincount(group[new_doc])
            nth = np.cumsum(new_doc)
            nth -= nth[np.flatnonzero(new_key)][group]
            enough = docs[group] >= least_docs
            drop = (nth > 0) & enough
            undecided = ((group == 0) | (group == group[-1])) & ~drop
            columns = [*batch.columns, pa.array(undecided), pa.array(enough)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "undecided", "enough"]).filter(pa.array(undecided | drop))

    return run


def _masks(lines: pa.Array) -> pa.Array:
    """Compressed bitmaps of the lines to keep, from lists of the lines to drop; later lines are kept."""
    out = []
    for drop in lines:
        drop = np.asarray(drop.values)
        keep = np.ones(8 * (int(drop.max()) // 8 + 1), bool)
        keep[drop] = False
        out.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pa.array(out, pa.binary())


def keep_bitmaps(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines stay in each document that loses any: (row, keep).

    ``row`` is row_key() of the document; ``keep`` is for kept_lines(). See
    drop_shared_lines() for the rule.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    keys = _keys(texts.filter("id IS NOT NULL"), least_chars)
    order = ["line_key", F.col("id").desc()]
    judged = keys.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    judged = stored(judged.mapInArrow(_first_occurrences(least_docs), "line_key long, id long, row long, lines array<int>, undecided boolean, enough boolean"))
    rest = judged.filter("undecided").select("line_key", "id", "row", "lines", "enough")
    documents = rest.groupBy("line_key", "id").agg(F.max("enough").alias("enough"))
    spread = documents.groupBy("line_key").agg((F.max("enough") | (F.count("*") >= least_docs)).alias("frequent"), F.max("id").alias("last"))
    late = rest.join(spread.filter("frequent"), "line_key").filter("id < last").select("row", "lines")
    dropped = judged.filter("NOT undecided").select("row", "lines").union(late)
    lists = dropped.groupBy("row").agg(F.flatten(F.collect_list("lines")).alias("lines"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _masks(batch.column(1))], ["row", "keep"])

    return lists.mapInArrow(run, "row long, keep binary")


def row_key(id_col: str, text_col: str) -> Column:
    """Tells document rows apart by id and text."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def kept_lines(text: str, keep: bytes | None) -> tuple[str, int, int]:
    """A text without the lines that its bitmap drops, its number of lines before, and how many went."""
    if keep is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    drop = set(np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)) == 0).tolist())
    return "\n".join(x for i, x in enumerate(lines) if i not in drop), len(lines), len(drop)


def _with_bitmaps(docs: DataFrame, least_chars: int, least_docs: int, id_col: str, text_col: str) -> DataFrame:
    keep = keep_bitmaps(docs, least_chars, least_docs, id_col, text_col)
    return docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row")).join(keep, "row", "left")


def drop_shared_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines that occur in many documents from all but the one with the largest id.

    Texts are split at line feeds. A line's key is the line without white space at its
    ends, A-Z lower-cased. Keys of at least least_chars characters found in at least
    least_docs documents lose all their lines except in the largest id holding them.
    The other lines stay as they are, joined by line feeds.

    All rows and columns are kept. Null texts stay null, texts without such lines stay
    unchanged. Rows without id are neither counted nor changed. Rows with equal ids are
    one document.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, keep: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else kept_lines(t, k)[0] for t, k in zip(texts, keep, strict=True)], dtype=object)

    marked = _with_bitmaps(docs, least_chars, least_docs, id_col, text_col)
    text = F.when(F.col("keep").isNull(), F.col("doc")[text_col]).otherwise(cut(F.col("doc")[text_col], "keep"))
    return marked.select(*[(text if name == text_col else F.col("doc")[name]).alias(name) for name in docs.columns])


def shared_line_report(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What drop_shared_lines() does to each document: its id, n_lines, n_dropped and kept_sha256 of the text left.

    A null text counts as an empty one, which is one empty line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, digests = [], [], []
            for text, keep in zip(batch.column(1), batch.column(2), strict=True):
                left, lines, dropped = kept_lines(text.as_py() or "", keep.as_py())
                n_lines.append(lines)
                n_dropped.append(dropped)
                digests.append(hashlib.sha256(left.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(digests, pa.string())], [id_col, "n_lines", "n_dropped", "kept_sha256"])

    marked = _with_bitmaps(docs.select(id_col, text_col), least_chars, least_docs, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return marked.select(F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"), "keep").mapInArrow(run, f"`{id_col}` {kind}, n_lines long, n_dropped long, kept_sha256 string")
