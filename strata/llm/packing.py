"""Packing tokenized documents into as few training sequences as possible.

Only a histogram of lengths is needed to decide where every document goes, so the plan's
size depends on the sequence length, not on the corpus:

1. Large lengths are sorted and dealt into groups of equally many documents, and rounded
   up to the longest of their group. That leaves few sizes.
2. Configurations of these sizes that fill a sequence best are chosen one after the
   other, each for as many sequences as its sizes last.
3. Actual documents take the places of their group; what they leave free is known from
   the histogram.
4. Small documents, longest first, go to the sequences with the least room that is enough.

The plan says for each length which ranks go to which sequences. A document's rank among
those of its length comes from counts per task, so no task sees all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.tokens import part_tokenizer
from strata.llm.words import blocks, buffers

#: Groups of large lengths, and the part of a sequence from which a length is large.
GROUPS, LARGE = 2000, 1 / 3


def best_filling(capacity: int, sizes: list[int], left: list[int], first: int) -> list[int]:
    """How many of each size fill a sequence best, the first size at least once."""
    room = capacity - sizes[first]
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            wider = (reach | reach << sizes[i]) & mask
            if wider == reach:
                break
            steps.append((i, reach))
            reach = wider
    at, used = reach.bit_length() - 1, [0] * len(sizes)
    used[first] = 1
    for i, before in reversed(steps):
        if not before >> at & 1:
            used[i] += 1
            at -= sizes[i]
    return used


class PackingPlan:
    """Places for documents, given how many there are of each length up to the capacity."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.rows: list[tuple[int, int, int, int, int]] = []  # length, first rank, count, first sequence, offset
        self.next_rank = dict.fromkeys(counts, 0)
        self.room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, count)
        least = max(1, int(capacity * LARGE))
        self._place_large({x: n for x, n in counts.items() if x >= least})
        for length in sorted((x for x in counts if x < least), reverse=True):
            self._place_small(length, counts[length])
        order = np.array(sorted(self.rows), np.int64).reshape(-1, 5)
        self.length, self.rank, self.count, self.sequence, self.offset = order.T

    def _take(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.rows.append((length, self.next_rank[length], count, sequence, offset))
        self.next_rank[length] += count

    def _place_large(self, counts: dict[int, int]) -> None:
        total, groups = sum(counts.values()), []
        share = max(1, -(-total // GROUPS))
        for length in sorted(counts, reverse=True):  # a group: [rounded size, [(length, count), ...]]
            n = counts[length]
            while n:
                if not groups or groups[-1][2] == share:
                    groups.append([length, [], 0])
                part = min(n, share - groups[-1][2])
                groups[-1][1].append([length, part])
                groups[-1][2] += part
                n -= part
        sizes, left = [g[0] for g in groups], [g[2] for g in groups]
        for first in range(len(sizes)):
            while left[first]:
                used = best_filling(self.capacity, sizes, left, first)
                times = min(left[i] // n for i, n in enumerate(used) if n)
                runs = [(self.sequences, times, 0)]  # first sequence, count, tokens used
                self.sequences += times
                for i, n in enumerate(used):
                    left[i] -= n * times
                    for _ in range(n):
                        runs = self._fill(runs, groups[i][1])
                for sequence, count, tokens in runs:
                    self.room.setdefault(self.capacity - tokens, []).append((sequence, count))

    def _fill(self, runs: list[tuple[int, int, int]], documents: list[list[int]]) -> list[tuple[int, int, int]]:
        """Give each sequence of the runs the group's next document; runs end where lengths change."""
        out = []
        for sequence, count, tokens in runs:
            while count:
                length, n = documents[0]
                part = min(n, count)
                self._take(length, part, sequence, tokens)
                out.append((sequence, part, tokens + length))
                sequence, count = sequence + part, count - part
                documents[0][1] -= part
                if not documents[0][1]:
                    documents.pop(0)
        return out

    def _place_small(self, length: int, count: int) -> None:
        free = sorted(x for x in self.room if x >= length)
        for room in free:
            while count and self.room.get(room):
                sequence, n = self.room[room].pop()
                each = min(room // length, -(-count // n))
                used = min(n, count // each)
                for i in range(each):
                    self._take(length, used, sequence, self.capacity - room + i * length)
                count -= used * each
                self.room.setdefault(room - each * length, []).append((sequence, used))
                if n > used:
                    self.room[room].append((sequence + used, n - used))
            if not count:
                return
        each = min(self.capacity // length, count)
        for n, per in ((count // each, each), (1, count % each)):
            if n and per:
                for i in range(per):
                    self._take(length, n, self.sequences, i * length)
                self.room.setdefault(self.capacity - per * length, []).append((self.sequences, n))
                self.sequences += n

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and offset of documents, given their lengths and ranks among equal lengths."""
        scale = int(max(self.rank.max(initial=0), rank.max(initial=0))) + 1
        row = np.searchsorted(self.length * scale + self.rank, length * scale + rank, side="right") - 1
        return self.sequence[row] + rank - self.rank[row], self.offset[row]


def _pieces(texts: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = part_tokenizer(tokenizer_path)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            for a, b in blocks(offsets):
                ids, begins = tokenizer.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                rows: list[tuple] = []
                for i in range(b - a):
                    own = np.append(ids[begins[i] : begins[i + 1]], np.uint32(end_id)).astype("<u4")
                    cut = len(own) - capacity * ((len(own) - 1) // capacity)
                    for piece, start in enumerate([0, *range(cut, len(own), capacity)]):
                        part = own[start : cut + piece * capacity]
                        rows.append((a + i, piece, start, len(part), zlib.crc32(part.tobytes()), int(seen[len(part)]), part.astype(np.int32) if with_ids else None))
                        seen[len(part)] += 1
                row, piece, start, length, crc, rank, tokens = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        *[pa.array(x, pa.int64()) for x in (start, length, crc, rank)],
                        pa.array(np.full(len(rows), task, np.int32)),
                        pa.array(tokens, pa.list_(pa.int32())),
                    ],
                    ["id", "piece", "start", "length", "ids_crc32", "rank", "task", "ids"],
                )

    return texts.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, rank long, task int, ids array<int>")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and lay them out in sequences of at most capacity tokens.

    Each document is its token ids and end_id. Only documents longer than a sequence are
    cut, into pieces of capacity tokens; the first piece may be shorter.

    Returns one row per piece: the id column, piece (from 0), start (the document's ids
    before it), length, ids_crc32 (CRC-32 of its ids as little-endian unsigned 32-bit
    numbers), sequence_id, offset (its place in the sequence, without gaps from 0) and,
    if with_ids, ids. Null and empty texts are end_id alone. Repeated rows and rows
    without id are packed like any other; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(_pieces(texts, tokenizer_path, capacity, end_id, with_ids))
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(PackingPlan(counts, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(per_task.select("length", "task", before.alias("before")), ["length", "task"])
    names = ["id", "piece", "start", "length", "ids_crc32", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.value.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*[batch.column(x) for x in names], pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    kind = texts.schema["id"].dataType.simpleString()
    placed = ranked.select(*names, (F.col("rank") + F.col("before")).alias("rank")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>, sequence_id long, offset long"
    )
    out = placed.withColumnRenamed("id", id_col)
    return out.select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)
