"""Token ids by parts against the tokenizer itself, and the work done for each new part."""

from __future__ import annotations

import cProfile
import os
import pstats

import numpy as np
from tokenizers import Tokenizer

from strata.llm.tokens import PartTokenizer


def test_many_new_parts_are_learned_together():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", *[" ".join(f"w{i * 7919 % 100_003}x" for i in range(k, k + 20_000)) for k in (0, 20_000)], "", "é ü\n\n a"]
    data = [x.encode() for x in texts]
    offsets = np.cumsum([0, *map(len, data)])
    parts, profile = PartTokenizer(path), cProfile.Profile()
    ids, begins = profile.runcall(parts.encode, np.frombuffer(b"".join(data), np.uint8), offsets)
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert ids[begins[i] : begins[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(parts.known) > 30_000
    assert pstats.Stats(profile).total_calls < 3 * len(parts.known)
