"""MinHash groups against all pairs of small made-up texts, and estimates against true similarities."""

import random
import re

import numpy as np
import pytest

from strata.llm import minhash
from strata.llm.minhash import estimates, likely_parts, minima, signatures, similar_texts
from strata.llm.words import mix


def texts() -> list[tuple]:
    """Made-up documents: chains of ever more changed copies, copies, short, null and blank texts."""
    rng = random.Random(7)
    rows = []
    for start in range(0, 300, 50):
        text = [str(rng.randint(0, 500)) for _ in range(150)]
        for i in range(40):
            rows.append((start + i, " ".join(text)))
            if i % 3:
                text = list(text)
                text[rng.randint(0, 149)] = "new" + str(rng.randint(0, 10**6))
    rows += [(45, None), (46, " \t"), (47, "Short one"), (48, "short ONE"), (49, rows[3][1].upper()), (0, rows[0][1]), (None, rows[60][1] + " end"), (None, "alone")]
    return rows


@pytest.mark.parametrize("group_rows", [1024, 5])
def test_groups_are_the_components_of_all_similar_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(minhash, "GROUP_ROWS", group_rows)
    rows, sets = texts(), []
    for _, text in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = []
    for (i, _), own, g in zip(rows, sets, group):
        ids = [r[0] for r, other in zip(rows, group) if other == g and r[0] is not None]
        expected.append((i, len(own), min(ids, default=None), i == min(ids, default=None)))
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, expected))


def test_an_empty_table_has_no_groups(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string, kept int")).collect() == []


def test_estimates_are_corrected_for_chance():
    numbers = mix(np.arange(1, 200_001, dtype=np.uint64)).reshape(100, 2000)
    for share in (0.0, 0.5, 0.85):
        n = int(2000 * 2 * share / (1 + share))
        off = [estimates(signatures(minima([a]))[0], signatures(minima([np.concatenate([a[:n], b[n:]])])))[0] - share for a, b in zip(numbers[::2], numbers[1::2])]
        assert abs(np.mean(off)) < 0.03
        assert np.std(off) < 0.08


def test_groups_split_into_likely_parts():
    a, b = (signatures(minima([mix(np.arange(k, k + 500, dtype=np.uint64))])) for k in (1, 1000))
    assert likely_parts(np.concatenate([a, b, a, b[:, ::-1], b]), 0.7).tolist() == [0, 1, 0, -1, 1]
