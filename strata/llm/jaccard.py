"""Near-duplicate texts by the exact Jaccard similarity of their word n-grams.

Documents are rows and n-grams are columns of a sparse incidence matrix; the
product of the matrix with its transpose holds every pair's overlap. The join
works on blocks of that product and never forms pairs that cannot be similar:

1. Documents with the same set of n-grams become one row, named by a hash of the set.
2. The n-grams of a row are put in one order for all rows, rare ones first. Two
   similar rows share an n-gram among the first few of each, as many as may differ
   at the row's size. Rows that share none are never compared.
3. Rows of similar size that share such an n-gram meet in a group. A row leaves the groups
   with which it shares the least, as long as it still meets every similar row in another.
   Groups are cut into blocks of bounded size. A task multiplies one block, adds up overlaps column block by
   column block, and drops pairs whose overlap is below the bound that their sizes set.
4. A row first meets only the group with which it shares most of these n-grams. Groups
   whose rows are all connected with the group's first row by then need no comparison;
   the others are multiplied whole.
5. Only in groups of several blocks, rows that are not yet connected with the group's
   first row are multiplied with the other blocks too.
6. Connected components of the links found name the groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.groups import connect_groups, lists, name_groups, set_key, shingle_sets
from strata.llm.sketch import COUNTS_SCHEMA, cells, count_rows, merge_counts
from strata.llm.storage import stored
from strata.llm.words import buffers

#: Counters that estimate how many documents hold an n-gram, to put rare ones first.
COUNTERS = 1 << 21

def _summaries(texts: DataFrame, width: int) -> DataFrame:
    """Per document its number of n-grams and its set's key; per task the n-gram counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            sizes, keys, found, held = [], [], [], 0
            for grams in shingle_sets(data, offsets, width):
                sizes.append(len(grams))
                keys.append(set_key(grams))
                found.append(cells(grams, COUNTERS))
                held += len(grams)
                if held > COUNTERS:
                    counts += np.bincount(np.concatenate(found), minlength=COUNTERS)
                    found, held = [], 0
            if held:
                counts += np.bincount(np.concatenate(found), minlength=COUNTERS)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                ["id", "n", "key", "part", "counts"],
            )
        rows = count_rows(counts)
        none = pa.nulls(rows.num_rows, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, *rows.columns], ["id", "n", "key", "part", "counts"])

    return texts.mapInArrow(run, f"id long, n long, key long, {COUNTS_SCHEMA}")


def common_grams(n, percent: int):
    """How many of their first n-grams similar sets share, if each takes so many more than differ at its size n."""
    return 1 + n * (100 - percent) // 400


def _rare_grams(texts: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per row its first n-grams, rare ones first, of which a similar row shares some; see common_grams()."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            keys, sizes, found = [], [], []
            for grams in shingle_sets(data, offsets, width):
                key, n = set_key(grams), len(grams)
                if not n or key in done:
                    continue
                done.add(key)
                need = n - -(-percent * n // 100) + common_grams(n, percent)
                level = shared.value[cells(grams, COUNTERS)]
                # whole levels from the rarest on, then the smallest hashes of the last one
                last = int(np.searchsorted(np.cumsum(np.bincount(level)), need))
                first, rest = grams[level < last], grams[level == last]
                keys.append(key)
                sizes.append(n)
                found.append(np.concatenate([first, rest[: need - len(first)]]))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), lists(found)], ["key", "n", "grams"])

    return texts.mapInArrow(run, "key long, n long, grams array<long>")


def needed_groups(shares: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The groups (head, grade) that each row must stay in, so that every two similar rows still meet in one.

    shares says how many n-grams a row has in common with a group. All groups are put in one order,
    those that share the fewest n-grams a row first. Similar rows have a certain number of these
    n-grams in common, so a row can leave the first groups of that order as long as it shares fewer
    with them. A row that shares too few with all groups of its size has no similar row and leaves all.
    """
    closeness = shares.groupBy("head", "grade").agg(F.avg("grams").alias("closeness"))
    so_far = F.sum("grams").over(Window.partitionBy("key", "grade").orderBy("closeness", "head").rowsBetween(Window.unboundedPreceding, 0))
    smallest_partner = F.ceil(F.col("n") * percent / 100)
    ranked = shares.join(closeness, ["head", "grade"]).join(sizes, "key").withColumn("so_far", so_far)
    return ranked.filter(F.col("so_far") >= 1 + F.floor(smallest_partner * (100 - percent) / 400)).select("head", "grade", "key", "grams")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents connected by links between texts of similar word n-grams.

    Words are runs without white space, A-Z lower-cased. A document's set holds its
    distinct n-grams of width words; a text with fewer words is one n-gram of them
    all. Two documents are linked when 100 * overlap >= percent * union. All texts
    are compared whole, and no link between different texts is lost.

    Returns one row per input row: the id column, n_shingles (the set's size) and
    component_id (the smallest id reachable by links, itself included). Null, empty
    and blank texts have no n-grams and are linked with nothing; each keeps its own id.
    Rows that repeat are rows of the same group. A row without id is compared and
    gets its group's smallest id, if any. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    summaries = stored(_summaries(texts, width))
    rows = summaries.filter("part IS NULL").select("id", "n", "key")
    counts = merge_counts(summaries.filter("part IS NOT NULL"), COUNTERS).astype(np.float64)
    levels = np.clip(2 * np.log2(np.maximum(counts, 1) / max(1.0, float(np.median(counts)))), 0, 63).astype(np.int64)

    classes = rows.filter("n > 0").groupBy("key").agg(F.min("id").alias("least"), F.min("n").alias("n"))

    # Rows of a size class and of the next smaller one are similar enough in size to be linked.
    grade = F.floor(F.log("n") / float(np.log(100 / percent)) + 1e-9).cast("int")
    rare = stored(_rare_grams(texts, width, percent, levels))
    grams = rare.select("key", grade.alias("grade"), F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low != high").select("gram")
    slots = stored(grams.join(common, "gram").distinct()).select("gram", "key", F.posexplode(F.array("grade", F.col("grade") + 1)).alias("up", "grade"))
    # two rows that are both of the next smaller class meet in their own class already
    heads = slots.groupBy("gram", "grade").agg(F.min("key").alias("head"), F.max("key").alias("high"), F.min("up").alias("up"))
    heads = heads.filter("head != high AND up = 0").select("gram", "grade", "head")
    shares = stored(slots.join(heads, ["gram", "grade"]).groupBy("head", "grade", "key").agg(F.count("*").alias("grams")))
    members = stored(needed_groups(shares, classes.select("key", "n"), percent))

    return name_groups(rows, classes, connect_groups(texts, members, classes, width, percent), id_col)
