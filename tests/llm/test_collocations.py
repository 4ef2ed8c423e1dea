"""Collocations against plain counting on small made-up texts, and filters as exact round trips."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import collocations as module
from strata.llm.collocations import collocations, pack_filter, unmix, unpack_filter
from strata.llm.words import mix


def texts() -> list[tuple]:
    """Made-up texts of a few words with uneven chances, so that phrases repeat; odd rows included."""
    rng = random.Random(4)
    vocabulary = ["a", "B", "é", "dd", "e-e", "longer" * 8, "g g", "h"]
    rows = []
    for i in range(120):
        words = rng.choices(vocabulary, [9, 8, 5, 4, 3, 3, 2, 1], k=rng.randint(0, 60))
        rows.append((rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", " ", "\t ", ". ", "\n", "!"]) for w in words), i))
    return rows + [(None, None, 1), ("en", "", 2), ("xx", " .\n", 3), ("yy", "once only", 4)] + rows[:5]


def plain(rows, longest, least, overlap, top) -> list[tuple]:
    f, n = Counter(), Counter()
    for lang, text, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    phrases = [p for p in f if len(p) > 2 and f[p] >= least]
    for lang, *words in phrases:
        a = f[(lang, *words)]
        if any(p[0] == lang and len(p) - 1 > len(words) and any(list(p[i : i + len(words)]) == words for i in range(1, len(p))) and 100 * f[p] >= overlap * a for p in phrases):
            continue
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, own in found.items() for i, (s, a, p, l, r) in enumerate(sorted(own)[:top]))


@pytest.mark.parametrize(("longest", "dictionary", "top"), [(3, 1 << 20, 2000), (3, 3, 9), (4, 5, 2000), (2, 0, 2000)])
def test_collocations_equal_plain_counts(spark, monkeypatch, longest, dictionary, top):
    docs = spark.createDataFrame(texts(), "lang string, text string, n int").repartition(5)
    monkeypatch.setattr(module, "SHARD_GRAMS", 500)
    got = collocations(docs, longest=longest, least=10, overlap=50, top=top, dictionary=dictionary).collect()
    assert sorted(tuple(r) for r in got) == plain(texts(), longest, 10, 50, top)


def test_words_spelled_like_languages_count_on_their_own(spark):
    rows = [("en", "en es one", 1), ("es", "en es dos", 2), ("de", "de es en", 3)] * 12  # made-up texts
    got = collocations(spark.createDataFrame(rows, "lang string, text string, n int")).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 3, 10, 50, 2000)


def test_tables_without_phrases_give_nothing(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).collect() == []


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(0, 2**63 - 1), st.integers(1, 2**40), min_size=1, max_size=50), st.integers(0, 9))
def test_filters_give_back_what_they_hold(counts, shard_bits):
    keys = np.sort(mix(np.array(list(counts), np.uint64)))
    times = np.array([counts[k] for k in unmix(keys).tolist()], np.int64)
    got = {}
    shards = (keys >> np.uint64(64 - shard_bits)).astype(int) if shard_bits else np.zeros(len(keys), int)
    for shard in np.unique(shards).tolist():
        own = shards == shard
        numbers, n = unpack_filter(shard, shard_bits, *pack_filter(keys[own], times[own], shard_bits))
        got |= dict(zip(unmix(numbers).tolist(), n.tolist()))
    assert got == counts
