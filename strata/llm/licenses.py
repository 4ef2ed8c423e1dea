"""Finding licence notices in text by templates with optional and replaceable parts.

A template is a notice's wording in lower case. ``[...]`` marks words that may be left
out, ``<n>`` a place for up to n words of any kind, such as a name or a year. All other
words are mandatory. A template becomes an automaton over word hashes; it accepts a run
of words only if the mandatory wording matches exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import ALNUM, FOLD, Words, blocks, buffers, find_words

#: Phrases that name a licence, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Labels and wordings of common notices. Each begins with a mandatory word.
TEMPLATES = [
    ("mit", "released under [the terms of] the mit license"),
    ("mit", "licensed under [the terms of] the mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files [the software] to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions",
    ),
    ("apache-2.0", "licensed under the apache license version 2 0 [the license]"),
    ("gpl-notice", "licensed under the [terms of the] gnu general public license [version <2>]"),
    (
        "gpl-notice",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
        "foundation either version <2> of the license or [at your option] any later version",
    ),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("cc-by-nc", "licensed under [a] [creative commons] cc by nc [<2>]"),
    ("cc-by-sa", "licensed under [a] [creative commons] cc by sa [<2>]"),
    ("copyright-line", "copyright [c] <6> all rights reserved"),
]


def word_hashes(texts: list[str]) -> list[list[int]]:
    data, offsets = buffers(pa.array(texts, pa.string()))
    words = find_words(data, offsets, ALNUM, FOLD)
    return [words.hash[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


class TokenAutomaton:
    """A compiled template: states are positions in the wording, moves read one word or none."""

    def __init__(self, wording: str) -> None:
        parts = re.findall(r"[a-z0-9]+|<\d+>|\[|\]", wording)
        self.words: list[dict[int, int]] = [{}]  # word -> next state
        self.any: list[int | None] = [None]  # next state after any word
        self.free: list[list[int]] = [[]]  # next states without a word
        opened: list[int] = []
        for part in parts:
            if part == "[":
                opened.append(len(self.words) - 1)
            elif part == "]":
                self.free[opened.pop()].append(len(self.words) - 1)
            elif part[0] == "<":
                first = len(self.words) - 1
                for at in range(first, first + int(part[1:-1])):
                    self.any[at] = self._state()
                for state in range(first, len(self.words) - 1):
                    self.free[state].append(len(self.words) - 1)
            else:
                at = len(self.words) - 1
                self.words[at][word_hashes([part])[0][0]] = self._state()
        self.first = next(iter(self.words[0]))
        self.last = len(self.words) - 1

    def _state(self) -> int:
        self.words.append({})
        self.any.append(None)
        self.free.append([])
        return len(self.words) - 1

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def accepts(self, words: list[int]) -> bool:
        """Whether some run that begins with the first word follows the template."""
        states = self._closed({0})
        for word in words:
            states = {x for s in states for x in (self.words[s].get(word), self.any[s]) if x is not None}
            states = self._closed(states)
            if self.last in states:
                return True
            if not states:
                return False
        return False


class LicenseRules:
    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]) -> None:
        self.phrases = list(zip(word_hashes(list(phrases)), phrases.values(), strict=True))
        self.templates = [(label, TokenAutomaton(wording)) for label, wording in templates]
        self.firsts = np.unique(np.array([x.first for _, x in self.templates], np.uint64))
        self.longest = max((len(x.words) for _, x in self.templates), default=0)

    def places(self, words: Words) -> Iterator[tuple[np.ndarray, str]]:
        """Where each phrase's words stand consecutively in one text, with its label."""
        text = np.repeat(np.arange(len(words.first) - 1), words.counts)
        for phrase, label in self.phrases:
            at = np.flatnonzero(words.hash[: max(0, len(words.hash) - len(phrase) + 1)] == np.uint64(phrase[0]))
            for i, word in enumerate(phrase):
                at = at[words.hash[at + i] == np.uint64(word)]
            yield at[text[at] == text[at + len(phrase) - 1]], label

    def notices(self, words: Words) -> Iterator[tuple[int, str]]:
        """Texts and labels of the templates that they follow."""
        for at in np.flatnonzero(np.isin(words.hash, self.firsts)):
            text = int(np.searchsorted(words.first, at, side="right")) - 1
            run = words.hash[at : min(int(words.first[text + 1]), at + self.longest)].tolist()
            for label, automaton in self.templates:
                if run[0] == automaton.first and automaton.accepts(run):
                    yield text, label


def license_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Label documents with the licences that they name or whose notices they hold.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.

    Returns one row per document: the id column, n_words, n_base (places where a phrase's
    words stand consecutively), first_word and last_word (the smallest and largest of these
    places, counted in words from 0; null without one), base_labels (of the phrases), labels
    (those of the templates too), both distinct, sorted and joined by commas, and score: 1
    if a whole template matches, 0.5 if only a phrase does, else 0. Null and empty texts
    have no words. Repeated rows and rows without id are scanned like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenseRules(phrases, templates))
    fields = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            rows: list[tuple] = []
            for a, b in blocks(offsets):
                words = find_words(data, offsets[a : b + 1], ALNUM, FOLD)
                found: dict[int, tuple[list[int], set[str], set[str]]] = {}
                for at, label in shared.value.places(words):
                    for place, text in zip(at.tolist(), (np.searchsorted(words.first, at, side="right") - 1).tolist(), strict=True):
                        own = found.setdefault(text, ([], set(), set()))
                        own[0].append(place - int(words.first[text]))
                        own[1].add(label)
                for text, label in shared.value.notices(words):
                    found.setdefault(text, ([], set(), set()))[2].add(label)
                for i, n in enumerate(words.counts.tolist()):
                    at, base, more = found.get(i, ((), (), ()))
                    rows.append((n, len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted({*base, *more})), 1.0 if more else 0.5 if at else 0.0))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]], fields)

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(
        run, f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    return found.withColumnRenamed("id", id_col)
