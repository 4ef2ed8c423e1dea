"""Finding and removing benchmark passages in training text.

The benchmark's items become one generalised suffix automaton over word hashes.
Every training word moves the automaton on, which tells the longest run of words
ending there that also occurs in an item. Where the run is as long as a window,
its words are hit, and the items that hold the window are known.

Nearly all training text shares no two consecutive words with a benchmark. These
stretches keep the automaton at its start, so they are skipped by a lookup of word
pairs, and only the others are stepped through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import ALNUM, FOLD, Words, blocks, buffers, find_words

#: Words of benchmark text in one automaton; a larger benchmark is read in several passes.
AUTOMATON_WORDS = 2_000_000


class SuffixAutomaton:
    """All runs of words that occur in any of the added items.

    A state stands for runs that end at the same places. ``length`` is its longest
    run, ``link`` the state of the longest suffix that ends at more places.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[int]] = [set()]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        return len(self.next) - 1

    def _split(self, at: int, word: int, child: int) -> int:
        copy = self._state(self.length[at] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = copy
        while at >= 0 and self.next[at].get(word) == child:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def add(self, words: list[int], item: int) -> None:
        last, ends = 0, []
        for word in words:
            child = self.next[last].get(word)
            if child is not None:
                last = child if self.length[child] == self.length[last] + 1 else self._split(last, word, child)
            else:
                new, at = self._state(self.length[last] + 1, {}, 0), last
                while at >= 0 and word not in self.next[at]:
                    self.next[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    child = self.next[at][word]
                    self.link[new] = child if self.length[child] == self.length[at] + 1 else self._split(at, word, child)
                last = new
            ends.append(last)
        for state in ends:
            self.items[state].add(item)

    def finish(self) -> None:
        """Pass each state's items on to its suffixes, longest runs first."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.items[self.link[state]] |= self.items[state]

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends with it."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Benchmark:
    """The windows of benchmark items: runs of width words, or a whole shorter item."""

    def __init__(self, items: list[tuple[object, str | None]], width: int) -> None:
        self.width, self.names = width, [str(name) for name, _ in items]
        data, offsets = buffers(pa.array([text for _, text in items], pa.string()))
        words = find_words(data, offsets, ALNUM, FOLD)
        self.automaton, self.short = SuffixAutomaton(), {}
        for i in range(len(items)):
            own = words.hash[words.first[i] : words.first[i + 1]].tolist()
            self.automaton.add(own, i)
            if 0 < len(own) < width:
                self.short.setdefault(tuple(own), set()).add(i)
        self.automaton.finish()
        self.short_lengths = sorted({len(x) for x in self.short})
        self.long_items = {i for i in range(len(items)) if words.first[i + 1] - words.first[i] >= width}
        self.least = min([*self.short_lengths, width])
        self.vocabulary = np.unique(words.hash)
        self.pairs = np.unique(words.runs(2)[0])

    def _stretches(self, words: Words) -> Iterator[tuple[int, int]]:
        """Runs of words in which a window may occur, as word indexes."""
        if self.least == 1:
            known, extra = np.isin(words.hash, self.vocabulary), 0
            begin = np.arange(len(known))
        else:
            pairs, begin = words.runs(2)
            known, extra = np.isin(pairs, self.pairs), 1
        begin = begin[known]
        if not len(begin):
            return
        text = np.searchsorted(words.first, begin, side="right")
        breaks = np.flatnonzero((np.diff(begin) > 1) | (np.diff(text) > 0)) + 1
        for run in zip(np.concatenate([[0], breaks]), np.concatenate([breaks, [len(begin)]]), strict=True):
            low, high = int(begin[run[0]]), int(begin[run[1] - 1]) + 1 + extra
            if high - low >= self.least:
                yield low, high

    def find(self, words: Words) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words are inside a window, and the items found, by text."""
        edges, found = np.zeros(len(words.hash) + 1, np.int64), {}
        for low, high in self._stretches(words):
            run, text = words.hash[low:high].tolist(), int(np.searchsorted(words.first, low, side="right")) - 1
            for i, (state, length) in enumerate(self.automaton.matches(run)):
                if length >= self.width:
                    while self.automaton.length[self.automaton.link[state]] >= self.width:
                        state = self.automaton.link[state]
                    edges[low + i + 1 - self.width] += 1
                    edges[low + i + 1] -= 1
                    found.setdefault(text, set()).update(self.automaton.items[state] & self.long_items)
                for n in self.short_lengths:
                    if n > length:
                        break
                    if items := self.short.get(tuple(run[i + 1 - n : i + 1])):
                        edges[low + i + 1 - n] += 1
                        edges[low + i + 1] -= 1
                        found.setdefault(text, set()).update(items)
        return np.cumsum(edges[:-1]) > 0, found


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, str | None]]]:
    """The benchmark's items in lists of bounded size; an item of more words makes a list of its own."""
    rows, size = [], 0
    for row in benchmark.select(item_col, text_col).toLocalIterator():
        n = len(row[1] or "") // 2 + 1
        if rows and size + n > AUTOMATON_WORDS:
            yield rows
            rows, size = [], 0
        rows.append((row[0], row[1]))
        size += n
    yield rows


def _parts(benchmark: DataFrame, item_col: str, text_col: str, width: int) -> Iterator[tuple[Benchmark, bool]]:
    """Automata for the benchmark's parts, each with whether it is the last one."""
    held = None
    for items in _passes(benchmark, item_col, text_col):
        if held is not None:
            yield Benchmark(held, width), False
        held = items
    yield Benchmark(held or [], width), True


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Count the words of each document that are inside a passage of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. A
    window is any width consecutive words of an item; an item of fewer words is one
    window, an item without words has none. A word is hit if it is inside any
    occurrence of a window in the document.

    Returns one row per document: the id column, n_words, n_hit, n_items (items with
    windows that occur), items_sha256 (SHA-256 of their ids, sorted as text and joined
    by commas) and contaminated. Null and empty texts have no words. Repeated rows and
    rows without id are judged like any other; other columns are ignored. Items that
    repeat count once per id.

    A benchmark of more than AUTOMATON_WORDS words is looked for in several passes,
    which hand on the words hit so far.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    frame = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))
    for known, last in _parts(benchmark, item_col, item_text_col, width):
        frame = frame.mapInArrow(_marking(docs.sparkSession.sparkContext.broadcast(known), last), f"id {kind}, text string, n_words long, n_hit long, hit binary, items array<string>")
        frame = frame if last else stored(frame)
    items = F.array_sort(F.array_distinct("items"))
    return frame.select(
        F.col("id").alias(id_col),
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _marking(known: Broadcast, last: bool):
    """Mark the words hit in a batch of texts, beside those hit before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            masks, names = batch.column("hit").to_pylist(), batch.column("items").to_pylist()
            n_words, n_hit = [], []
            for a, b in blocks(offsets):
                words = find_words(data, offsets[a : b + 1], ALNUM, FOLD)
                hit, found = known.value.find(words)
                n_words += words.counts.tolist()
                for i in range(b - a):
                    own = hit[words.first[i] : words.first[i + 1]]
                    if masks[a + i]:
                        own = own | np.unpackbits(np.frombuffer(masks[a + i], np.uint8), count=len(own)).astype(bool)
                    masks[a + i] = None if last else np.packbits(own).tobytes()
                    n_hit.append(int(own.sum()))
                    names[a + i] += [known.value.names[k] for k in found.get(i, ())]
            text = pa.nulls(len(batch), pa.string()) if last else batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), text, pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(masks, pa.binary()), pa.array(names, pa.list_(pa.string()))],
                ["id", "text", "n_words", "n_hit", "hit", "items"],
            )

    return run


def remove_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_share: float = 0.5,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Cut benchmark passages out of documents, and drop documents that mostly consist of them.

    Passages are runs of words hit as in benchmark_hits(), cut from the first word's
    start to the last one's end. A document whose hit words are more than max_share of
    its words is dropped. All columns are kept, the other documents unchanged, null and
    empty texts and repeated rows included.

    A larger benchmark is looked for in several passes, as in benchmark_hits(); texts are
    cut in the last one, when all words hit are known.
    """
    column, schema = docs.columns.index(text_col), docs.schema
    hit = "hit" + "_" * max(len(name) for name in docs.columns)  # longer than any name in use
    frame = docs.select("*", F.lit(None).cast("binary").alias(hit))
    marked = frame.schema
    for known, last in _parts(benchmark, item_col, item_text_col, width):
        shared = docs.sparkSession.sparkContext.broadcast(known)
        frame = frame.mapInArrow(_cutting(shared, column, max_share, last), schema if last else marked)
        frame = frame if last else stored(frame)
    return frame


def _cutting(known: Broadcast, column: int, max_share: float, last: bool):
    """Mark the words hit in the last column, beside those hit before; in the last pass, cut them out instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(column))
            masks = batch.column(batch.num_columns - 1).to_pylist()
            keep, changed = np.ones(len(batch), bool), {}
            for a, b in blocks(offsets):
                words = find_words(data, offsets[a : b + 1], ALNUM, FOLD)
                hit, found = known.value.find(words)
                for i in range(b - a):
                    if i not in found and masks[a + i] is None:
                        continue
                    low, high = words.first[i], words.first[i + 1]
                    own = hit[low:high]
                    if masks[a + i] is not None:
                        own = own | np.unpackbits(np.frombuffer(masks[a + i], np.uint8), count=len(own)).astype(bool)
                    if not last:
                        masks[a + i] = np.packbits(own).tobytes()
                        continue
                    keep[a + i] = own.sum() <= max_share * (high - low)
                    own = np.concatenate([[False], own, [False]])
                    edges = np.flatnonzero(own[1:] != own[:-1])
                    cuts = [(words.start[low + x], words.end[low + y - 1]) for x, y in zip(edges[::2], edges[1::2], strict=True)]
                    ends = [offsets[a + i], *[y for _, y in cuts]], [*[x for x, _ in cuts], offsets[a + i + 1]]
                    changed[a + i] = b"".join(data[x:y].tobytes() for x, y in zip(*ends, strict=True)).decode()
            columns, names = list(batch.columns), batch.schema.names
            if not last:
                columns[-1] = pa.array(masks, columns[-1].type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)
                continue
            if changed:
                texts = columns[column].to_pylist()
                for row, text in changed.items():
                    texts[row] = text
                columns[column] = pa.array(texts, columns[column].type)
            yield pa.RecordBatch.from_arrays(columns[:-1], names[:-1]).filter(pa.array(keep))

    return run
