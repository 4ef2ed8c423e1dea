"""Language identification with bitmask filters of character n-grams.

One Bloom filter per language is stored bit-sliced: a cell holds one bit for each
language, so a lookup of an n-gram's cells returns all languages that contain it.
Each language's bits are added up over a text. A filter also answers yes for some
n-grams that it doesn't hold; the expected number of these is taken off before the
sums are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import blocks, buffers, mix

#: Bytes in an n-gram.
GRAM = 5
#: Cells of the filters, and lookups for each n-gram.
CELLS, LOOKUPS = 1 << 20, 3
#: Different labelled texts per language to learn from, about: a random share of them is read.
SAMPLE = 1000
#: A language holds an n-gram that this share of its sampled texts contain, two at least.
LEAST_SHARE = 0.004
#: With fewer sampled texts than this, one that contains the n-gram is enough.
FEW = 10

#: Letters lower-cased, other ASCII characters turned into spaces.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = 32
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)


def grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first and last row, n-gram hashes, and each text's first n-gram.

    Texts begin and end with two spaces, so short words have n-grams too.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    edge, nothing = pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string())
    data, offsets = buffers(pc.binary_join_element_wise(edge, column, edge, nothing))
    for a, b in blocks(offsets):
        low, high = int(offsets[a]), int(offsets[b])
        part = LETTERS[data[low:high]].astype(np.uint64)
        packed = part[: len(part) - GRAM + 1].copy() if len(part) >= GRAM else np.empty(0, np.uint64)
        for i in range(1, GRAM):
            packed |= part[i : len(part) - GRAM + 1 + i] << np.uint64(8 * i)
        own = offsets[a : b + 1] - low
        inside = np.ones(len(packed), bool)
        for i in range(1, GRAM):
            edge = own[1:-1] - i
            inside[edge[(edge >= 0) & (edge < len(packed))]] = False
        inside &= packed != np.uint64(0x2020202020)
        first = np.concatenate([[0], np.cumsum(inside)])[np.minimum(own, len(inside))]
        yield a, b, mix(packed[inside]), first


def _lookups(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(LOOKUPS):
        yield (hashes >> np.uint64(21 * i)).astype(np.int64) & (CELLS - 1)


@dataclass
class LanguageFilters:
    languages: list[str]
    cells: np.ndarray  # one row per 8 languages
    false_rate: np.ndarray

    @classmethod
    def build(cls, known: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters for languages, most frequent first, from the hashes of their n-grams."""
        cells = np.zeros((max(1, -(-len(known) // 8)), CELLS), np.uint8)
        for k, hashes in enumerate(known.values()):
            for at in _lookups(hashes):
                cells[k // 8][at] |= np.uint8(1 << k % 8)
        filled = [float((cells[k // 8] >> np.uint8(k % 8) & 1).mean()) for k in range(len(known))]
        return cls(list(known), cells, np.array(filled) ** LOOKUPS)

    def judge(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the best language's number and its share of the text's n-grams."""
        at, counts = list(_lookups(hashes)), np.diff(first)
        hits = np.zeros((len(counts), len(self.languages)))
        for group, cells in enumerate(self.cells):
            found = cells[at[0]]
            for more in at[1:]:
                found &= cells[more]
            for k in range(8 * group, min(8 * group + 8, len(self.languages))):
                sums = np.concatenate([[0], np.cumsum(found >> np.uint8(k % 8) & 1, dtype=np.int64)])
                hits[:, k] = sums[first[1:]] - sums[first[:-1]]
        share = (hits / np.maximum(counts, 1)[:, None] - self.false_rate) / (1 - self.false_rate)
        best = share.argmax(axis=1)
        return best, np.clip(share[np.arange(len(best)), best], 0, 1)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageFilters:
    """Learn every language of lang_col from about sample random texts each.

    Copies of a text count once. Rows without text or language are ignored. Without any labelled text there is no
    language, and every text is undetermined.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))]) if languages else None
    if share is None:
        return LanguageFilters([], np.zeros((1, CELLS), np.uint8), np.zeros(0))
    chosen = stored(rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).distinct())
    sampled = {row["lang"]: row["count"] for row in chosen.groupBy("lang").count().collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).to_pylist()
            for a, b, hashes, first in grams(batch.column(0)):
                found: dict[str, list[np.ndarray]] = {}
                for i in range(b - a):
                    found.setdefault(names[a + i], []).append(np.unique(hashes[first[i] : first[i + 1]]))
                for lang, sets in found.items():
                    gram, texts = np.unique(np.concatenate(sets), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram.view(np.int64)), pa.array(texts)], ["lang", "gram", "texts"])

    counted = chosen.mapInArrow(run, "lang string, gram long, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    least = F.create_map(*[F.lit(x) for lang, n in sampled.items() for x in (lang, max(1.0 if n < FEW else 2.0, LEAST_SHARE * n))])[F.col("lang")]
    kept: dict[str, list[int]] = {lang: [] for lang in languages}
    for row in counted.filter(F.col("texts") >= least).select("lang", "gram").collect():
        kept[row["lang"]].append(row["gram"])
    return LanguageFilters.build({lang: np.array(found, np.int64).view(np.uint64) for lang, found in kept.items()})


def identify_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents, from their whole text alone.

    ``score`` is the share of the text's n-grams that the language holds. Null texts and
    texts without a letter are ``und`` with score 0. Equal shares go to the language with
    more labelled texts. Other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<best:int,score:double>")
    def judge(texts: pa.Array) -> pa.Array:
        best, score = [np.empty(0, np.int64)], [np.empty(0)]
        for _, _, hashes, first in grams(texts):
            x, y = shared.value.judge(hashes, first)
            best.append(x)
            score.append(y)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(best).astype(np.int32)), pa.array(np.concatenate(score))], ["best", "score"])

    text = F.col(text_col)
    if not filters.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    judged = F.when(has_letter(text), judge(text))
    names = F.array(*[F.lit(x) for x in filters.languages])
    return docs.withColumn("lang_pred", judged).withColumns(
        {"score": F.coalesce(F.col("lang_pred.score"), F.lit(0.0)), "lang_pred": F.coalesce(F.get(names, F.col("lang_pred.best")), F.lit("und"))}
    )


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
