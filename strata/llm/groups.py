"""Exact links between texts that candidate groups bring together.

A near-duplicate search first finds groups in which every two similar texts meet. The
functions here confirm links on whole sets of word n-grams and connect what belongs
together, without forming all pairs of a group:

1. A row first meets only the group with which it has most in common. Groups are cut into
   blocks of bounded size, and a task multiplies one block's incidence matrix with its transpose.
2. Groups whose rows are all connected by then need no comparison; the others are multiplied whole.
3. Only in groups of several blocks, rows that are not yet connected with the group's first row
   are multiplied with the other blocks too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.sketch import cells, key_filter
from strata.llm.storage import stored, stored_by
from strata.llm.words import FOLD, SPACED, blocks, buffers, find_words, mix

#: Cells of the filter that tells which documents' sets are wanted.
FILTER = 1 << 23
ID_SHIFT = 41
#: Rows and n-grams that one task multiplies at once.
BLOCK_ROWS, BLOCK_GRAMS = 1024, 1 << 20
#: Columns of the incidence matrix multiplied at a time.
COLUMNS = 2048


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; a shorter text is one n-gram, an empty one has none."""
    for a, b in blocks(offsets):
        words = find_words(data, offsets[a : b + 1], SPACED, FOLD)
        runs, at = words.runs(width)
        cut = np.searchsorted(at, words.first)
        for i in range(b - a):
            if cut[i] < cut[i + 1]:
                yield np.unique(runs[cut[i] : cut[i + 1]])
            else:
                few = words.hash[words.first[i] : words.first[i + 1]]
                value = np.uint64(len(few))
                for h in few:
                    value = mix(np.array([value ^ h], np.uint64))[0]
                yield np.array([value] if len(few) else [], np.uint64)


def set_key(grams: np.ndarray) -> int:
    """A hash of a whole set, as a signed 64-bit number."""
    total = mix(np.array([mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(grams))], np.uint64))
    return int(total.view(np.int64)[0])


def least_overlap(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap of sets of sizes n and m with 100 * overlap >= percent * union."""
    return -(-percent * (n + m) // (100 + percent))


def lists(sets: list[np.ndarray]) -> pa.ListArray:
    """Sets as one Arrow column."""
    at = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)))


def _full_sets(texts: DataFrame, width: int, wanted: DataFrame) -> DataFrame:
    """The whole sets of the wanted (key, id) rows, one for each key.

    A filter of fixed size keeps most others from being sent, further documents of the same set included.
    """
    # keys are hashes; the id's lowest bits are mixed into the highest ones, which choose the cell
    holder = F.col("key").bitwiseXOR(F.shiftleft(F.coalesce("id", F.lit(0).cast("long")), ID_SHIFT))
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(key_filter(wanted.select(holder), FILTER)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            ids = batch.column(0).fill_null(0).to_numpy() << ID_SHIFT
            keys, found = [], []
            for row, grams in enumerate(shingle_sets(data, offsets, width)):
                key = set_key(grams)
                cell = int(cells(np.array([key ^ int(ids[row])], np.int64).view(np.uint64), FILTER)[0])
                if len(grams) and shared.value[cell >> 3] >> (7 - (cell & 7)) & 1:
                    keys.append(key)
                    found.append(grams)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), lists(found)], ["key", "grams"])

    sets = texts.mapInArrow(run, "key long, grams array<long>")
    return sets.join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"])


def linked_rows(sets: list[np.ndarray], percent: int, left: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all similar sets of a block; with left, only pairs that hold such a row count.

    Overlaps are added up over blocks of columns. Columns of one row add nothing and
    are left out. A pair is dropped once its remaining columns can't lift it to its bound.
    """
    size = np.array([len(x) for x in sets], np.int64)
    if len(sets) == 2:
        same = len(np.intersect1d(*sets, assume_unique=True)) >= least_overlap(size[0], size[1], percent)
        return np.zeros(int(same), np.int64), np.ones(int(same), np.int64)
    grams, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    need = least_overlap(size[:, None], size[None, :], percent)
    overlap = np.zeros(need.shape, np.int64)
    left_over = np.bincount(row, minlength=len(sets))
    alive = (np.minimum(left_over[:, None], left_over[None, :]) >= need) & (need > 0)
    np.fill_diagonal(alive, False)
    if left is not None:
        alive &= left[:, None] | left[None, :]
    for begin in range(0, int(shared.sum()), COLUMNS):
        rows = np.flatnonzero(alive.any(axis=1))
        if not len(rows):
            break
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - begin] = 1
        part = part[rows]
        overlap[np.ix_(rows, rows)] += (part @ part.T).astype(np.int64)
        left_over = left_over - np.bincount(row[a:b], minlength=len(sets))
        alive &= overlap + np.minimum(left_over[:, None], left_over[None, :]) >= need
    alive &= overlap >= need
    # a few links are enough to connect what belongs together: each row's link to its first partner in a search
    from_rows, to_rows, seen = [], [], np.zeros(len(sets), bool)
    for start in range(len(sets)):
        if seen[start]:
            continue
        seen[start], queue = True, [start]
        while queue:
            at = queue.pop()
            new = np.flatnonzero(alive[at] & ~seen)
            seen[new] = True
            from_rows += [at] * len(new)
            to_rows += new.tolist()
            queue += new.tolist()
    return np.array(from_rows, np.int64), np.array(to_rows, np.int64)


def _multiply(members: DataFrame, sets: DataFrame, by: list[str], percent: int) -> DataFrame:
    """Links within each group of members; at most one fewer than its rows."""

    def run(table: pa.Table) -> pa.Table:
        keys, first = table["key"].to_numpy(), table["first"].to_numpy()
        order = np.argsort(~first, kind="stable")
        order = order[np.sort(np.unique(keys[order], return_index=True)[1])]
        grams = table["grams"].combine_chunks()
        ends, values = grams.offsets.to_numpy(), grams.values.to_numpy().view(np.uint64)
        a, b = linked_rows([values[ends[i] : ends[i + 1]] for i in order], percent, first[order] if first.any() else None)
        return pa.table({"a": keys[order][a], "b": keys[order][b]})

    return members.join(sets, "key").groupBy(*by).applyInArrow(run, "a long, b long")


def _every_part() -> Column:
    """One row for each block of a group."""
    return F.explode(F.sequence(F.lit(0), F.col("parts") - 1))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Number each group's blocks; a group's first row belongs to all of them and has no part of its own."""
    rows, grams = F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_GRAMS)
    parts = members.filter("key != head").groupBy("head", "grade").agg(F.greatest(rows, grams).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("key", "head"), F.col("parts")).cast("int")
    return stored(members.drop("n").join(parts, ["head", "grade"]).withColumn("part", F.when(F.col("key") != F.col("head"), part)))


def _links_in_blocks(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between rows of the same block, the group's first row included."""
    heads_too = placed.filter("part IS NULL").withColumn("part", _every_part())
    single = placed.filter("part IS NOT NULL").unionByName(heads_too).withColumn("first", F.lit(False))
    return stored(_multiply(single, sets, ["head", "grade", "part"], percent))


def _with_connection(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add whether a row is not yet connected with its group's first row, as ``first``."""
    own = members.join(labels.withColumnsRenamed({"node": "key", "label": "own"}), "key", "left")
    both = own.join(labels.withColumnsRenamed({"node": "head", "label": "theirs"}), "head", "left")
    return both.withColumn("first", ~F.coalesce(F.col("own") == F.col("theirs"), F.lit(False))).drop("own", "theirs")


def connect_groups(texts: DataFrame, members: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Label every linked set with the smallest key it is connected to: (node, label).

    texts has id and text. classes has one row per distinct set: key, n (its size) and least (the
    smallest id that holds it). members has the groups' rows: head and grade name the group, head
    is its smallest key, and grams says how much the row has in common with the group. Every two
    similar sets must meet in a group.
    """
    most = F.max_by(F.struct("head", "grade"), F.struct("grams", "grade", "head"))
    groups = members.groupBy("key").agg(most.alias("nearest"), F.collect_list(F.struct("head", "grade")).alias("groups"))
    rows = stored(groups.join(classes.select("key", "n", F.col("least").alias("id")), "key"))
    sets = stored_by(_full_sets(texts, width, rows.select("key", "id")), "key")

    nearest = rows.select("nearest.head", "nearest.grade", "key", "n").filter("key != head")
    heads = nearest.select("head", "grade", F.col("head").alias("key"), F.lit(0).cast("long").alias("n")).distinct()
    labels = stored(connected_components(_links_in_blocks(_in_blocks(nearest.union(heads)), sets, percent), "a", "b"))

    # one label for a whole group tells that nothing is left to compare in it
    label = F.coalesce("label", "key").alias("label")
    named = rows.join(labels.withColumnRenamed("node", "key"), "key", "left").select("key", "n", label, F.explode("groups").alias("group"))
    apart = named.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    unsettled = named.join(apart.select("group"), "group", "left_semi").select("group.head", "group.grade", "key", "n")
    placed = _in_blocks(unsettled)
    links = _links_in_blocks(placed, sets, percent)
    labels = stored(connected_components(labels.union(links), "node", "label"))
    split = stored(_with_connection(placed.filter("parts > 1 AND part IS NOT NULL"), labels))
    apart = split.filter("first")
    left = apart.withColumn("other", _every_part()).filter("part != other").select("head", "grade", "key", "part", "other", "first")
    sides = apart.select("head", "grade", F.col("part").alias("side")).distinct()
    right = split.join(sides, ["head", "grade"]).filter("part != side")
    right = right.select("head", "grade", "key", F.col("side").alias("part"), F.col("part").alias("other"), F.lit(False).alias("first"))
    more = stored(_multiply(left.unionByName(right), sets, ["head", "grade", "part", "other"], percent))
    if not more.isEmpty():
        labels = stored(connected_components(labels.union(more), "node", "label"))
    return labels


def name_groups(rows: DataFrame, classes: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """One row per document (id, n, key): its id, n_shingles and component_id, the smallest id of its group."""
    named = classes.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    least = named.groupBy("label").agg(F.min("least").alias("component_id"))
    groups = named.join(least, "label").select("key", "component_id")
    out = rows.withColumn("key", F.when(F.col("n") > 0, F.col("key"))).join(groups, "key", "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
