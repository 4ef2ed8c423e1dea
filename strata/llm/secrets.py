"""Finding credentials in text.

Known forms are found by pattern. Other secrets are random strings: a Markov model of
characters in random strings and one of those in ordinary identifiers each give a
candidate's likelihood, and the logarithm of their ratio decides.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b64encode
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import buffers

#: Kind, pattern, group of the secret and its least length, in the order of the output.
KNOWN = [
    ("assign", re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(rb"[0-9a-f]+"), 0, 32),
]
#: Maximal runs of 32 or more hexadecimal digits, which a scan finds faster than all runs.
LONG_HEX = re.compile(rb"[0-9a-f]{32,}")
#: Strings that the models judge: one unbroken run of letters, digits and signs, with a digit.
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
DIGIT = re.compile(rb"[0-9]")
#: Public identifiers that are random by design.
UUID = re.compile(rb"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])")

CLASSES = np.zeros(256, np.int64)
for _i, _c in enumerate(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-.", start=1):
    CLASSES[_c] = _i
N_CLASSES = int(CLASSES.max()) + 1

#: Mean log-likelihood ratio per character from which a candidate is a secret.
THRESHOLD = 0.6


def transitions(samples: Iterable[str]) -> np.ndarray:
    """Log-probabilities of each character after another; after rare ones, of the character alone counts more."""
    counts = np.zeros((N_CLASSES, N_CLASSES))
    for text in samples:
        codes = CLASSES[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    alone = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * N_CLASSES)
    return np.log((counts + 10 * alone) / (counts.sum(axis=1, keepdims=True) + 10))


class SecretModel:
    """Log-likelihood ratios of character pairs: random strings against ordinary ones."""

    def __init__(self, secrets: Iterable[str], ordinary: Iterable[str]) -> None:
        self.ratio = transitions(secrets) - transitions(ordinary)

    def score(self, text: bytes) -> float:
        codes = CLASSES[np.frombuffer(text, np.uint8)]
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def random_strings(n: int) -> list[str]:
    """Random hexadecimal and base-64 strings, the same ones each time."""
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(n)]
    return [x.hex() if i % 2 else b64encode(x).decode() for i, x in enumerate(digests)]


def identifiers(a: str, b: str) -> list[str]:
    """Ways in which two words become names, some with dates and numbers; each pair has its own."""
    n = crc32(f"{a} {b}".encode())
    year, month, day, serial = 1990 + n % 40, 1 + n // 40 % 12, 1 + n // 480 % 28, n // 13440 % 1000000
    plain = (f"{a}_{b}", f"{a}{b.title()}", f"{a}-{b}", f"/{a}/{b}", f"{a}{n % 100}", a + b)[n % 6]
    dated = (
        f"{a}_{year}{month:02}{day:02}_{serial:06}", f"/{year}/{month:02}/{day:02}/{a}-{b}", f"{year}-{month:02}-{day:02}--{year + 1}-{month:02}-{day:02}",
        f"{n % 90 + 10}-{n % 900 + 100}-{serial:06}-{n % 7000 + 1000}", f"{a.upper()}-{serial:06}-{year}", f"{serial % 1000}" + "0" * 12,
    )[n // 6 % 6]
    return [plain, dated]


def ordinary_identifiers(docs: DataFrame, text_col: str = "text", sample: int = 2000, pairs: int = 40) -> list[str]:
    """Identifiers made of neighbouring words: pairs of them from anywhere in each of about sample random texts.

    Copies of a text count once, null texts not at all.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")).filter("text IS NOT NULL")
    total = max(1, texts.select("hash").distinct().count())
    some = texts.filter(F.pmod("hash", F.lit(1 << 30)) < min(1.0, sample / total) * (1 << 30))
    words = some.select("hash", F.regexp_extract_all("text", F.lit(r"\b([A-Za-z]{2,24})\b"), F.lit(1)).alias("words")).filter("size(words) > 1")
    places = F.transform(F.sequence(F.lit(1), F.lit(pairs)), lambda i: F.pmod(F.xxhash64("hash", i), F.size("words") - 1).cast("int") + 1)
    rows = words.select("hash", F.transform(places, lambda at: F.slice("words", at, 2)).alias("pairs")).distinct().collect()
    return [name for row in sorted(rows) for a, b in row["pairs"] for name in identifiers(a, b)]


def _spans(data: bytes, model: SecretModel) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Known spans and further ones found by the model, as (start, number of kind, end) in bytes."""
    known = []
    for kind, (_, pattern, group, least) in enumerate(KNOWN):
        for m in (LONG_HEX if pattern.pattern == rb"[0-9a-f]+" else pattern).finditer(data):
            if m.end(group) - m.start(group) >= least:
                known.append((m.start(), kind, m.end()))
    more = []
    for m in CANDIDATE.finditer(data):
        a, b = m.span()
        judged = UUID.sub(b"", m[0])
        if len(judged) < 20 or not DIGIT.search(judged) or any(x < b and a < y for x, _, y in known):
            continue
        if model.score(judged) >= THRESHOLD:
            more.append((a, len(KNOWN), b))
    return sorted(known), more


def secret_spans(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the credentials in each document's whole text.

    ``assign`` is a password, secret, token or API key with its value of 8 or more
    characters; ``access`` an access key id that begins with AKIA, of 16 or more; ``hex`` 32
    or more hexadecimal digits; ``random`` another string of 20 or more characters, UUIDs left out, that the model
    finds random and that overlaps none of these. Known forms of different kinds may overlap.

    Returns one row per document: the id column, n_assign, n_access, n_hex, n_random,
    base_sha256 (SHA-256 of the known spans as kind:start:end, joined by commas, by start,
    then kind) and spans (all of them, joined likewise). Positions count characters, ends
    are exclusive. Null and empty texts have none. Repeated rows and rows without id are
    scanned like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [kind for kind, *_ in KNOWN] + ["random"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            counts, digests, spans = np.zeros((len(batch), len(names)), np.int64), [], []
            for i in range(len(batch)):
                own = data[offsets[i] : offsets[i + 1]]
                known, more = _spans(own.tobytes(), shared.value)
                chars = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)]) if known or more else None
                said = [",".join(f"{names[k]}:{chars[a]}:{chars[b]}" for a, k, b in found) for found in (known, sorted(known + more))]
                for _, kind, _ in known + more:
                    counts[i, kind] += 1
                digests.append(hashlib.sha256(said[0].encode()).hexdigest())
                spans.append(said[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(counts[:, k]) for k in range(len(names))], pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["id", *[f"n_{x}" for x in names], "base_sha256", "spans"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"n_{x} long" for x in names)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(run, f"id {kind}, {columns}, base_sha256 string, spans string")
    return found.withColumnRenamed("id", id_col).select(id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")
