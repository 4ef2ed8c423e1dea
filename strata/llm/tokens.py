"""Token ids of many texts with a byte-level BPE tokenizer.

The tokenizer splits text into pieces before it encodes them, and a piece's ids don't
depend on its neighbours. Texts are cut at places that always separate two pieces; each
distinct part is encoded once and looked up afterwards. Tokens that were added to the
tokenizer, such as <|endoftext|>, are found before that split and are never cut.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from strata.llm.words import span_hashes

#: Parts remembered by one Python worker before it starts afresh.
REMEMBERED = 1_000_000

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
ASCII_OTHER = np.zeros(256, bool)
ASCII_OTHER[0:128] = True
ASCII_OTHER &= ~LETTER
#: Bytes that surely belong to no white space: visible ASCII characters.
VISIBLE = np.zeros(256, bool)
VISIBLE[33:127] = True


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where parts begin, text starts included: places that separate two pieces in any context.

    These are the end of a run of ASCII letters before another ASCII character, and a single
    space or line feed between visible ASCII characters; a line feed is a part of its own.
    """
    if len(data) < 2:
        return np.unique(offsets[:-1])
    before, here = data[:-1], data[1:]
    starts = np.zeros(len(data) + 1, bool)
    cut = starts[1:-1]
    np.logical_and(LETTER[before], ASCII_OTHER[here], out=cut)
    alone = VISIBLE[data[:-2]] & VISIBLE[data[2:]]
    cut[:-1] |= alone & ((data[1:-1] == 32) | (data[1:-1] == 10))
    cut[1:] |= alone & (data[1:-1] == 10)
    starts[offsets[:-1]] = True
    return np.flatnonzero(starts)


class PartTokenizer:
    """Encodes texts part by part. Special tokens that a text spells out become their own ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values() if token.content]
        self.forget()

    def forget(self) -> None:
        self.known, self.entry = np.empty(0, np.uint64), np.empty(0, np.int64)  # hashes in order, and where each part is kept
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.start, self.length = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where parts begin; an added token stays in one part with the characters beside it."""
        start, text = part_starts(data, offsets), data.tobytes()
        cut = np.ones(len(start), bool)
        for token in self.added:
            at = text.find(token)
            while at >= 0:
                cut[np.searchsorted(start, at) : np.searchsorted(start, at + len(token), side="right")] = False
                at = text.find(token, at + 1)
        return start if cut.all() else np.unique(np.concatenate([start[cut], offsets[:-1]]))

    def _learn(self, parts: list[str]) -> None:
        found = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(length.sum()))
        at, used = len(self.known), self.used
        end, self.used = at + len(found), used + len(ids)
        while self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while end > len(self.start):
            self.start, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.length))
        self.ids[used : self.used] = ids
        self.start[at:end], self.length[at:end] = used + np.cumsum(length) - length, length

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin; offsets start at 0."""
        begins = np.zeros(len(offsets), np.int64)
        if not len(data):
            return np.empty(0, np.uint32), begins
        if len(self.known) > REMEMBERED:
            self.forget()
        start = self._starts(data, offsets)
        start = start[start < len(data)]
        end = np.append(start[1:], len(data))
        hashes, first, part = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        held = place < len(self.known)
        held[held] = self.known[place[held]] == hashes[held]
        new = np.flatnonzero(~held)
        if len(new):
            text = data.tobytes()
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
            self._learn([text[a:b].decode() for a, b in spans])
            self.entry = np.insert(self.entry, place[new], np.arange(len(new)) + len(self.known))
            self.known = np.insert(self.known, place[new], hashes[new])
            place = np.searchsorted(self.known, hashes)
        entry = self.entry[place][part]
        length = self.length[entry]
        sums = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.start[entry] - sums[:-1], length) + np.arange(sums[-1])]
        begins[:] = sums[np.searchsorted(start, offsets)]
        return ids, begins


@lru_cache(maxsize=1)
def part_tokenizer(path: str) -> PartTokenizer:
    """The tokenizer of a file, kept with what it remembers for a worker's later tasks."""
    return PartTokenizer(path)
