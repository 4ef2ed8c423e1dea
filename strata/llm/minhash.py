"""Near-duplicate texts by b-bit MinHash signatures.

The share of equal minima of two sets under many hash functions estimates their Jaccard
similarity. Whole minima are needed only to find candidates: some are joined into bands, and
texts that agree in a band meet in a group. For comparing texts, two low bits of each minimum
are enough. They are packed into bit planes, so that two signatures are compared by counting
bits, and the count is corrected for low bits that are equal by chance.

A group is split into parts within which estimates allow similar texts, and links within a part
are confirmed on whole sets. The estimate's margin is five standard deviations, and all bands
together miss a pair right at the threshold of 0.85 with a chance of about one in two million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import connect_groups, name_groups, set_key, shingle_sets
from strata.llm.storage import stored
from strata.llm.words import buffers, mix

#: Minima in a signature, bits kept of each, and minima in a band.
HASHES, BITS, BAND = 128, 2, 5
#: N-grams hashed at a time.
GRAMS = 1 << 15
#: Larger groups are not split by estimates; their links are confirmed all the same.
GROUP_ROWS = 1024

FACTORS = (mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32).reshape(2, HASHES)
FACTORS[0] |= 1


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each set of 64-bit n-gram hashes under every hash function, one row per set."""
    grams = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((HASHES, len(sets)), np.uint32)
    for i in range(HASHES):
        np.minimum.reduceat(grams * FACTORS[0, i] + FACTORS[1, i], starts, out=out[i])
    return out.T


def bands(least: np.ndarray) -> np.ndarray:
    """A hash of each band of minima, different for every band."""
    whole = least[:, : HASHES // BAND * BAND].reshape(len(least), -1, BAND).astype(np.uint64)
    value = np.broadcast_to(np.arange(1, whole.shape[1] + 1, dtype=np.uint64), whole.shape[:2])
    for i in range(BAND):
        value = mix(value ^ whole[:, :, i])
    return value


def signatures(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima as bit planes, one row of bytes per set."""
    return np.concatenate([np.packbits(least >> i & 1, axis=1) for i in range(BITS)], axis=1)


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarities of one signature and others."""
    differ = np.bitwise_or.reduce((one ^ others).reshape(len(others), BITS, HASHES // 8), axis=1)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / HASHES
    chance = 0.5**BITS
    return (equal - chance) / (1 - chance)


def least_estimate(percent: int) -> float:
    """What sets of this similarity are estimated at least, but for five standard deviations."""
    chance = 0.5**BITS
    equal = chance + (1 - chance) * percent / 100
    return percent / 100 - 5 * (equal * (1 - equal) / HASHES) ** 0.5 / (1 - chance)


def _summaries(texts: DataFrame, width: int) -> DataFrame:
    """Per document its set's size and key; with the first document of a set in a task also its signature and bands."""
    names = ["id", "n", "key", "signature", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            sizes, keys, signed, banded, new, held = [], [], [], [], [], 0

            def sign() -> None:
                nonlocal new, held
                least = minima([grams for _, grams in new])
                for (row, _), signature, band in zip(new, signatures(least), bands(least).view(np.int64), strict=True):
                    signed[row], banded[row] = signature.tobytes(), band
                new, held = [], 0

            for row, grams in enumerate(shingle_sets(*buffers(batch.column(1)), width)):
                sizes.append(len(grams))
                keys.append(set_key(grams))
                signed.append(None)
                banded.append(None)
                if len(grams) and keys[-1] not in done:
                    done.add(keys[-1])
                    new.append((row, grams))
                    held += len(grams)
                    if held > GRAMS:
                        sign()
            if new:
                sign()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(signed, pa.binary()), pa.array(banded, pa.list_(pa.int64()))], names
            )

    return texts.mapInArrow(run, "id long, n long, key long, signature binary, bands array<long>")


def likely_parts(found: np.ndarray, least: float) -> np.ndarray:
    """Number the parts of a group that estimates of least or more connect; -1 for rows without such a partner."""
    part = np.full(len(found), -1)
    for start in range(len(found)):
        if part[start] >= 0:
            continue
        queue, size = [start], 0
        part[start] = start
        while queue:
            own, near = found[queue.pop()], np.flatnonzero(part < 0)
            near = near[estimates(own, found[near]) >= least]
            part[near] = start
            queue += near.tolist()
            size += len(near)
        if not size:
            part[start] = len(found)  # alone, and never anyone's partner
    return np.where(part == len(found), -1, part)


def _split_groups(shares: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The likely parts of all groups, each named by its smallest key."""
    least = least_estimate(percent)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        found = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
        part = likely_parts(found, least)
        keep = np.flatnonzero(part >= 0)
        return pa.table({"head": table["key"].take(pa.array(part[keep])), "key": table["key"].take(pa.array(keep)), "grams": table["grams"].take(pa.array(keep))})

    sizes = shares.groupBy("head").agg(F.count("*").alias("rows"))
    large = shares.join(sizes.filter(F.col("rows") > GROUP_ROWS), "head", "left_semi")
    small = shares.join(sizes.filter(F.col("rows") <= GROUP_ROWS), "head", "left_semi").join(signed, "key")
    parts = small.groupBy("head").applyInArrow(run, "head long, key long, grams long")
    return parts.union(large.select("head", "key", "grams")).groupBy("head", "key").agg(F.sum("grams").alias("grams"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 85) -> DataFrame:
    """Group documents connected by links between texts of similar word n-grams, and keep one of each group.

    Words are runs without white space, A-Z lower-cased. A document's set holds its distinct
    n-grams of width words; a text with fewer words is one n-gram of them all. Documents are
    linked when 100 * overlap >= percent * union, which whole sets confirm.

    Returns one row per input row: the id column, n_shingles (the set's size), component_id (the
    smallest id reachable by links, itself included) and kept (whether that is the row's own id).
    Null, empty and blank texts have no n-grams, are linked with nothing and kept. Rows that repeat
    an id share its group, and all of them are kept or none. A row without id is compared; it is
    kept only if its group has no id. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    summaries = stored(_summaries(texts, width))
    rows = summaries.select("id", "n", "key")
    classes = rows.filter("n > 0").groupBy("key").agg(F.min("id").alias("least"), F.min("n").alias("n"))

    slots = summaries.select("key", F.explode("bands").alias("band"))
    heads = slots.groupBy("band").agg(F.min("key").alias("head"), F.max("key").alias("high")).filter("head != high").drop("high")
    shares = stored(slots.join(heads, "band").groupBy("head", "key").agg(F.count("*").alias("grams")))
    signed = summaries.filter("signature IS NOT NULL").select("key", "signature").dropDuplicates(["key"])
    members = stored(_split_groups(shares, signed, percent).withColumn("grade", F.lit(0)))

    named = name_groups(rows, classes, connect_groups(texts, members, classes, width, percent), id_col)
    return named.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
