"""The sketch that tells which passages may be repeated."""

from __future__ import annotations

import random

import pytest

from strata.llm import passages


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts of random words, 20 of which hold the same passage of 60 words."""
    rng = random.Random(5)

    def word():
        return "".join(rng.choices("abcdefghij", k=rng.randint(3, 8)))

    shared = [word() for _ in range(60)]
    rows = [(i, " ".join([word() for _ in range(300)] + shared * (i % 75 == 0)), i) for i in range(1500)]
    return spark.createDataFrame(rows, "id long, text string, mark long").repartition(3)


def starts_of(texts):
    found = passages.repeated_windows(texts, id_col="id").collect()
    return {(r["id"], r["mark"], tuple(sorted(r["starts"]))) for r in found}


def test_a_small_sketch_still_sends_few_windows(texts, monkeypatch):
    whole = starts_of(texts)
    assert {i for i, *_ in whole} == set(range(75, 1500, 75))
    monkeypatch.setattr(passages, "MOST_CELLS", passages.PART)
    sketch = passages.sketch_for(texts)
    assert sketch.cells == passages.PART and sketch.ranges > 1
    sent = passages.suspects(texts, 50)
    windows = 1500 * 251 + 20 * 60
    assert 20 * 11 <= sent.count() < windows / 20
    assert sent.groupBy("win").count().filter("count = 20").count() == 11
    assert starts_of(texts) == whole


def test_no_text_needs_one_range(texts):
    assert passages.sketch_for(texts.limit(0)) == passages.Sketch(passages.PART, 1)
    assert passages.repeated_windows(texts.limit(0), id_col="id").count() == 0
