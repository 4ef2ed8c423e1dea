"""The dataset manifest against a plain hash tree on small made-up rows."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import dataset_manifest, digest_text, fold_proof, proof_digest, row_digest

ROWS = [(i, f"host{i % 2}", f"text é {i}\n") for i in range(23)]
ROWS += [(40, "alone", None), (41, None, "a"), (42, None, ""), (43, "", "b"), (7, "again", "x"), (7, "again", "x"), (6, "again", "y"), (None, "again", "z"), (44, "É", "c")]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and each node's siblings from its own level up, joined."""
    paths, own, fanout = [""] * len(nodes), list(range(len(nodes))), 3
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = range(at - at % fanout, min(len(nodes), at - at % fanout + fanout))
            paths[i] += "".join(nodes[k] for k in run if k != at)
        own = [at // fanout for at in own]
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def plain(rows: list[tuple]) -> list[tuple]:
    leaf = {row: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)) for row in rows}
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf[r]))
    groups = [list(g) for _, g in itertools.groupby(order, key=lambda r: r[1])]
    trees = [tree([leaf[r] for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return sorted((str(r), leaf[r], sub, root, sha(path + up)) for g, (sub, paths), up in zip(groups, trees, above) for r, path in zip(g, paths))


def manifest(frame):
    leaves = frame.withColumn("digest", row_digest(F.col("id"), F.col("host"), F.col("text")))
    return dataset_manifest(leaves, "host", ["id"], "digest")


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:4]])
def test_manifest_equals_a_plain_tree(spark, rows):
    proved = manifest(spark.createDataFrame(rows, "id long, host string, text string").repartition(4))
    got = proved.select("id", "host", "text", *[digest_text(F.col(c)) for c in ("digest", "subroot", "root")], digest_text(proof_digest(F.col("proof")))).collect()
    assert sorted((str(tuple(r[:3])), *r[3:]) for r in got) == plain(rows)


def test_proofs_hold_for_kept_rows_and_fail_for_changed_ones(spark):
    proved = manifest(spark.createDataFrame(ROWS, "id long, host string, text string"))
    changed = row_digest(F.col("id"), F.col("host"), F.concat("text", F.lit("!")))
    good, bad = proved.select((fold_proof(F.col("digest"), F.col("proof")) == F.col("root")).alias("a"), (fold_proof(changed, F.col("proof")) == F.col("root")).alias("b")).agg(F.bool_and("a"), F.bool_or(F.coalesce("b", F.lit(False)))).first()
    assert good
    # a null text stays null when changed, so its row is still the same
    assert proved.filter("text IS NOT NULL").select((fold_proof(changed, F.col("proof")) == F.col("root")).alias("b")).filter("b").isEmpty()
    assert bad


def test_an_empty_table_has_an_empty_manifest(spark):
    assert manifest(spark.createDataFrame([], "id long, host string, text string, root string")).collect() == []
