"""A manifest of hash trees that proves which rows a dataset holds.

Each row's digest is a leaf. Within a group of rows, and then over the groups, runs of
a few consecutive digests become their parent's digest until one is left. A parent's
children are spread into as many columns as a run has slots, one conditional aggregate
for each. Hashing all columns gives the parent; leaving out a child's own column gives
its siblings. These siblings, level by level, are the proof that the row belongs to the
dataset with the published root: fold_proof() needs nothing else.

Leaves are numbered by range partitions and their sizes, so a group of any size is
spread over tasks, and tasks that hash runs see a few rows of a key at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.operators.joins import sized
from strata.session import shuffle_partitions

#: The lower bits of a row's position count within its partition.
POSITION_BITS = 33
NOTHING = b""


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def digest_text(digest: Column) -> Column:
    """A digest as lowercase hexadecimal text."""
    return F.lower(F.hex(digest))


def row_digest(*columns: Column) -> Column:
    """The SHA-256 digest of a row: each value as text after its number of UTF-8 bytes and a colon, null as '-'."""
    texts = [c.cast("string") for c in columns]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _joined(digests: list[Column]) -> Column:
    return F.concat(*[F.coalesce(d, F.lit(NOTHING)) for d in digests])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: _digest(digest_text(F.concat(level["before"], node, level["after"]))))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, from the leaf's level up and from left to right."""
    siblings = F.transform(proof, lambda level: digest_text(F.concat(level["before"], level["after"])))
    return _digest(F.array_join(siblings, ""))


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's place in its group (from 0), the group's number of rows n, and its tree, a number that ascends with the group."""
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranged = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *by).sortWithinPartitions(*by)
    ranged = ranged.withColumn("position", F.monotonically_increasing_id())
    tagged = stored(ranged.withColumn("part", F.shiftright("position", POSITION_BITS)))
    # one row for each group and partition that holds some of it
    runs = tagged.groupBy("part", group).agg(F.count("*").alias("size"), F.min("position").alias("first"))
    own = Window.partitionBy(group)
    before = F.coalesce(F.sum("size").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(
        F.col("part").alias("run_part"), F.col(group).alias("run_group"), "first",
        before.alias("earlier"), F.sum("size").over(own).alias("n"), F.min("first").over(own).alias("tree"),
    )
    same = (F.col("part") == F.col("run_part")) & F.col(group).eqNullSafe(F.col("run_group"))
    placed = tagged.join(sized(stored(runs)), same)
    return placed.select("tree", (F.col("position") - F.col("first") + F.col("earlier")).alias("place"), "n", *rows.columns)


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level's parents with their children in columns, lowest level first, and the roots.

    Nodes have tree, place, n and node, a struct that holds the digest. A tree that is down
    to one node passes it on unchanged.
    """
    most, levels = nodes.agg(F.max("n")).first()[0] or 0, []
    slots = [f"slot{i}" for i in range(fanout)]
    while most > 1 or not levels:
        slot = F.col("place") % fanout
        spread = [F.max(F.when(slot == i, F.col("node"))).alias(name) for i, name in enumerate(slots)]
        parents = stored(nodes.groupBy("tree", "n", F.floor(F.col("place") / fanout).alias("parent")).agg(*spread))
        levels.append(parents)
        children = [F.col(name)["digest"] for name in slots]
        digest = F.when(F.col("n") == 1, children[0]).otherwise(_digest(digest_text(_joined(children))))
        nodes = parents.select("tree", F.col("parent").alias("place"), F.ceil(F.col("n") / fanout).alias("n"), F.struct(digest.alias("digest")).alias("node"))
        most = -(-most // fanout)
    return levels, nodes


def _descend(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """All leaves with their proofs. Roots have tree, place 0, the proof above them, and columns that all leaves get."""
    slots = [F.col(f"slot{i}") for i in range(fanout)]
    kept = [c for c in roots.columns if c not in ("tree", "place", "proof")]
    for parents in reversed(levels):
        both = parents.join(roots.withColumnRenamed("place", "parent"), ["tree", "parent"])
        children = []
        for i, own in enumerate(slots):
            sides = F.struct(_joined([F.lit(NOTHING), *[s["digest"] for s in slots[:i]]]).alias("before"), _joined([F.lit(NOTHING), *[s["digest"] for s in slots[i + 1 :]]]).alias("after"))
            proof = F.when(F.col("n") == 1, F.col("proof")).otherwise(F.concat(F.array(sides), "proof"))
            children.append(F.when(own.isNotNull(), F.struct((F.col("parent") * fanout + i).alias("place"), own.alias("node"), proof.alias("proof"))))
        child = both.select("tree", *kept, F.explode(F.array(*children)).alias("child")).filter("child IS NOT NULL")
        roots = child.select("tree", "child.place", "child.proof", *kept, *([F.col("child.node")] if parents is levels[0] else []))
    return roots


def dataset_manifest(rows: DataFrame, group: str, order: list[str], digest: str, fanout: int = 3) -> DataFrame:
    """Prove every row's place in a tree of digests: one tree for each group, and one over the groups' roots.

    digest names a binary column with the rows' digests, see row_digest(). Rows are ordered by
    the order columns, nulls first, then by their digest; groups by their value, null first and
    text by its UTF-8 bytes. Each run of fanout digests, the last one with fewer, becomes one
    parent while several are left; a group of one row has the row's digest as its root.

    Returns all columns of rows with subroot (the group's root), root, and proof: for each level
    from the leaf up, the siblings before and after the own node. Equal rows stay apart, each
    with its own proof. Columns of rows with these three names are replaced. An empty table
    gives an empty manifest.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    node = F.struct(F.col(digest).alias("digest"), F.struct(*kept).alias("row"))
    # stored first, because range partitioning reads its input twice
    leaves = stored(rows.select(F.col(group).alias("group"), F.struct(*order, digest).alias("by"), node.alias("node")))
    levels, subroots = _climb(_numbered(leaves, "group", ["by"]).drop("group", "by"), fanout)

    trees = subroots.select(F.lit(0).alias("all"), F.col("tree").alias("own"), F.struct("node.digest", F.col("tree").alias("own")).alias("node"))
    upper, root = _climb(_numbered(trees, "all", ["own"]).drop("all", "own"), fanout)
    top = root.select("tree", "place", F.array().cast("array<struct<before:binary,after:binary>>").alias("proof"), F.col("node.digest").alias("root"))
    above = _descend(upper, top, fanout)
    starts = above.select(F.col("node.own").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node.digest").alias("subroot"), "root")
    proved = _descend(levels, stored(starts), fanout)
    return proved.select(*[F.col("node.row")[c].alias(c) for c in kept], "subroot", "root", "proof")
