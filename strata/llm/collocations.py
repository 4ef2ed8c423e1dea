"""Phrases whose words keep company more often than chance, by exact counts.

Counting all phrases of a corpus takes far more room than its frequent ones need, so
counts travel in a compact form, the counting quotient filter:

1. Frequent words are numbered, and a phrase is its words' numbers packed into 63 bits.
2. An invertible permutation spreads these numbers evenly. The upper bits of a spread
   number choose its shard, the next ones (the quotient) its slot, and only the remainder
   is stored, whole. Nothing is lost: a filter's entries can be turned back into words.
3. Every task sends one sorted filter for each shard, with its own counts. A shard's
   filters are merged as sorted runs, and the phrases that reach the least count leave it.

The dictionary of numbered words is bounded. Phrases with a frequent word outside it are
counted as text, in a pass of their own that is skipped when there is no such word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.sketch import cells, key_filter
from strata.llm.storage import stored
from strata.llm.words import FOLD, Words, blocks, buffers, find_words, mix, span_hashes, word_bytes

#: Words that the dictionary holds at most, and the bytes that such a word has at most.
DICTIONARY, WORD_BYTES = 1 << 20, 32
#: Words whose counts a task holds before it sends them.
HELD_WORDS = 1 << 17
#: Cells of the filter of frequent words. With more words per cell, more phrases are counted as text.
FILTER = 1 << 24
#: Phrase occurrences counted in one shard, and those that a task holds before it sends its filters.
SHARD_GRAMS, HELD_GRAMS = 1 << 22, 1 << 23

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
INSIDE = word_bytes(b" \t" + PIECE_ENDS)
ENDS = np.zeros(256, bool)
ENDS[np.frombuffer(PIECE_ENDS, np.uint8)] = True

FILTER_SCHEMA = "shard int, entries int, quotients binary, remainders binary, counts binary, large binary"


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that mix() spread."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        step = x
        for _ in range(64 // shift):
            step = x ^ (step >> np.uint64(shift))
        x = step * np.uint64(pow(factor, -1, 1 << 64))
    return x


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their added counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")  # quick on runs that are sorted already
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def pack_filter(spread: np.ndarray, counts: np.ndarray, shard_bits: int) -> tuple[int, bytes, bytes, bytes, bytes]:
    """One shard's sorted numbers and their counts as a filter.

    Quotients are written in unary: a one for every entry and a zero for every slot. Counts
    from 255 on stand apart.
    """
    n, free = len(spread), 64 - shard_bits
    width = min(max(0, -(-(free - n.bit_length()) // 8)), free // 8)
    local = spread & np.uint64((1 << free) - 1)
    quotients = (local >> np.uint64(8 * width)).astype(np.int64)
    slots = np.zeros(n + (1 << (free - 8 * width)), bool)
    slots[quotients + np.arange(n)] = True
    remainders = local.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width]
    return n, np.packbits(slots).tobytes(), remainders.tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes()


def unpack_filter(shard: int, shard_bits: int, n: int, quotients: bytes, remainders: bytes, counts: bytes, large: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted numbers and counts that pack_filter() wrote."""
    free, width = 64 - shard_bits, len(remainders) // n
    slots = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8))) - np.arange(n)
    whole = np.zeros((n, 8), np.uint8)
    whole[:, :width] = np.frombuffer(remainders, np.uint8).reshape(n, width)
    numbers = whole.view("<u8").reshape(n) | slots.astype(np.uint64) << np.uint64(8 * width)
    if shard_bits:
        numbers = numbers | np.uint64(shard) << np.uint64(free)
    times = np.frombuffer(counts, np.uint8).astype(np.int64)
    times[times == 255] = np.frombuffer(large, "<i8")
    return numbers, times


def _spoken(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list, Words, np.ndarray, np.ndarray]]:
    """Blocks of texts: bytes, each text's language, words, their hashes within the language, and their pieces."""
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        names, at = buffers(batch.column("lang"))
        # spread once more: a word may be spelled like a language, and equal hashes would cancel out
        marks, langs = mix(span_hashes(names, at[:-1], at[1:])), batch.column("lang").to_pylist()
        for a, b in blocks(offsets):
            words = find_words(data, offsets[a : b + 1], INSIDE, FOLD)
            text = np.repeat(np.arange(a, b), words.counts)
            ends = np.flatnonzero(ENDS[data[offsets[a] : offsets[b]]]) + offsets[a]
            yield data, langs[a:b], words, mix(words.hash ^ marks[text]), np.searchsorted(ends, words.start) + text


def _text(data: np.ndarray, words: Words, first: int, n: int = 1) -> str:
    return b" ".join(FOLD[data[words.start[i] : words.end[i]]].tobytes() for i in range(first, first + n)).decode()


def _word_counts(texts: DataFrame) -> DataFrame:
    """All words of each language with their hash and number of occurrences."""
    names = ["lang", "phrase", "hash", "f"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for data, langs, words, hashes, _ in _spoken(batches):
            distinct, at, times = np.unique(hashes, return_index=True, return_counts=True)
            row = np.searchsorted(words.first, at, side="right") - 1
            for h, i, k, n in zip(distinct.view(np.int64).tolist(), at.tolist(), row.tolist(), times.tolist(), strict=True):
                if h in found:
                    found[h][3] += n
                else:
                    found[h] = [langs[k], _text(data, words, i), h, n]
            if len(found) > HELD_WORDS:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in found.values()], schema)
                found = {}
        yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in found.values()], schema)

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("hash", pa.int64()), ("f", pa.int64())])
    return texts.mapInArrow(run, "lang string, phrase string, hash long, f long").groupBy("lang", "phrase", "hash").agg(F.sum("f").alias("f"))


@dataclass
class Dictionary:
    """Frequent words numbered from 1, in the order of their hashes."""

    hashes: np.ndarray
    lang: pa.Array
    word: pa.Array
    longest: int

    @property
    def bits(self) -> int:
        return 63 // self.longest

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number, 0 for words outside."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.uint64)
        distinct, back = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        return np.where(self.hashes[at] == distinct, at + 1, 0).astype(np.uint64)[back]

    def phrases(self, packed: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Language and text of packed phrases."""
        places = [np.uint64(self.bits * (self.longest - 1 - i)) for i in range(self.longest)]
        numbers = [(packed >> p & np.uint64((1 << self.bits) - 1)).astype(np.int64) - 1 for p in places]
        words = [pc.take(self.word, pa.array(x, mask=x < 0)) for x in numbers]
        return pc.take(self.lang, pa.array(numbers[0])), pc.binary_join_element_wise(*words, " ", null_handling="skip")


def _dictionary(frequent: DataFrame, longest: int, size: int) -> Dictionary:
    size = min(size, (1 << 63 // longest) - 1)
    most = frequent.filter(F.octet_length("phrase") <= WORD_BYTES).orderBy(F.desc("f"), "hash").limit(size)
    table = most.select("hash", "lang", "phrase").toArrow()
    hashes = table["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    lang, word = (table[c].take(pa.array(order)).combine_chunks() for c in ("lang", "phrase"))
    return Dictionary(hashes[order], lang, word, longest)


def _within(piece: np.ndarray, n: int) -> np.ndarray:
    """First words of all runs of n words within a piece."""
    return np.flatnonzero(piece[: len(piece) - n + 1] == piece[n - 1 :]) if len(piece) >= n else np.empty(0, np.int64)


def _phrase_filters(texts: DataFrame, dictionary, longest: int, shard_bits: int) -> DataFrame:
    """Each task's counts of all phrases of numbered words."""

    def filters(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, 1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits) if shard_bits else np.empty(0, np.uint64)
        cut = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        for shard in np.flatnonzero(np.diff(cut)).tolist():
            a, b = cut[shard], cut[shard + 1]
            values = (shard, *pack_filter(keys[a:b], counts[a:b], shard_bits))
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int32()) for v in values], FILTER_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, bits = dictionary.value, dictionary.value.bits
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        new, held = [], 0
        for _, _, _, hashes, piece in _spoken(batches):
            numbers = words_of.numbers(hashes)
            for n in range(2, longest + 1):
                at = _within(piece, n)
                packed, known = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
                for i in range(n):
                    packed |= numbers[at + i] << np.uint64(bits * (longest - 1 - i))
                    known &= numbers[at + i] > 0
                new.append(mix(packed[known]))
                held += len(new[-1])
            if held > HELD_GRAMS // 4:
                own, times = np.unique(np.concatenate(new), return_counts=True)
                keys, counts = summed(np.concatenate([keys, own]), np.concatenate([counts, times]))
                new, held = [], 0
                if len(keys) > HELD_GRAMS:
                    yield from filters(keys, counts)
                    keys, counts = keys[:0], counts[:0]
        if new:
            own, times = np.unique(np.concatenate(new), return_counts=True)
            keys, counts = summed(np.concatenate([keys, own]), np.concatenate([counts, times]))
        yield from filters(keys, counts)

    return texts.mapInArrow(run, FILTER_SCHEMA)


FILTER_NAMES = [part.split()[0] for part in FILTER_SCHEMA.split(", ")]


def _merged_phrases(filters: DataFrame, dictionary, shard_bits: int, least: int) -> DataFrame:
    """Phrases that all filters together count least times or more."""

    def frequent(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        total, times = summed(np.concatenate(keys), np.concatenate(counts))
        total, times = total[times >= least], times[times >= least]
        return pa.RecordBatch.from_arrays([*dictionary.value.phrases(unmix(total)), pa.array(times)], ["lang", "phrase", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts, held = None, [], [], 0
        for batch in batches:
            for own, *parts in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if own != shard and keys:
                    yield frequent(keys, counts)
                    keys, counts, held = [], [], 0
                shard = own
                numbers, times = unpack_filter(own, shard_bits, *parts)
                keys.append(numbers)
                counts.append(times)
                held += len(numbers)
                if held > 2 * SHARD_GRAMS:
                    merged, times = summed(np.concatenate(keys), np.concatenate(counts))
                    keys, counts, held = [merged], [times], 0
        if keys:
            yield frequent(keys, counts)

    ordered = filters.repartition(1 << shard_bits, "shard").sortWithinPartitions("shard")
    return ordered.mapInArrow(run, "lang string, phrase string, f long")


def _other_phrases(texts: DataFrame, dictionary, frequent: DataFrame, longest: int) -> DataFrame:
    """Counts of the phrases of frequent words of which one at least is outside the dictionary."""
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(key_filter(frequent.select("hash"), FILTER)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, langs, words, hashes, piece in _spoken(batches):
            outside, cell, found = dictionary.value.numbers(hashes) == 0, cells(hashes, FILTER), []
            rare = shared.value[cell >> 3] >> (7 - (cell & 7)) & 1 == 0
            for n in range(2, longest + 1):
                at = _within(piece, n)
                at = at[np.any([outside[at + i] for i in range(n)], axis=0) & ~np.any([rare[at + i] for i in range(n)], axis=0)]
                key = np.full(len(at), n, np.uint64)
                for i in range(n):
                    key = mix(key ^ hashes[at + i])
                _, first, times = np.unique(key, return_index=True, return_counts=True)
                at = at[first]
                row = np.searchsorted(words.first, at, side="right") - 1
                found += [(langs[k], _text(data, words, i, n), f) for k, i, f in zip(row.tolist(), at.tolist(), times.tolist(), strict=True)]
            lang, phrase, f = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array(f, pa.int64())], ["lang", "phrase", "f"])

    return texts.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_phrases(texts: DataFrame, longest: int, least: int, dictionary: int = DICTIONARY) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to longest words with least or more occurrences (lang, phrase, f), and each language's number of words (lang, n)."""
    words = stored(_word_counts(texts))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.filter(F.col("f") >= least)
    occurrences, known = words.agg(F.sum("f"), F.count_if(F.col("f") >= least)).first()
    chosen = _dictionary(frequent, longest, dictionary)
    shared = texts.sparkSession.sparkContext.broadcast(chosen)
    shard_bits = max(0, ((occurrences or 0) * (longest - 1) // SHARD_GRAMS).bit_length())
    phrases = _merged_phrases(_phrase_filters(texts, shared, longest, shard_bits), shared, shard_bits, least)
    if known > len(chosen.hashes):
        phrases = phrases.union(_other_phrases(texts, shared, frequent, longest).filter(F.col("f") >= least))
    return stored(frequent.select("lang", "phrase", "f").union(phrases)), totals


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10, overlap: int = 50, top: int = 2000, dictionary: int = DICTIONARY
) -> DataFrame:
    """The phrases of each language whose words occur together most exclusively.

    Texts are lower-cased (A-Z), cut into pieces at .,;:!? and line ends, and into words at
    spaces and tabs. A phrase is 2 to longest consecutive words of a piece that occur least times
    or more, counted over all texts of a language (null: ``und``). Cutting it in two parts gives
    a score of a million times a * a / (l * r), rounded down, for the numbers of occurrences of
    the phrase and its parts; the cut with the lowest score counts, the first one of equals.
    A phrase is left out when a longer one holds it in overlap percent of its occurrences.

    Returns each language's first ``top`` phrases by score, occurrences and text: lang, rank, phrase,
    a, l, r, n (the language's number of words), score. Null and blank texts have no words. Repeated
    rows count each time. Other columns are ignored; without phrases the result is empty. At most
    ``dictionary`` words are numbered; phrases with others are counted as text.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts, totals = frequent_phrases(texts, longest, least, dictionary)
    phrases = counts.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1)

    def part(begin, size):
        return F.array_join(F.slice("words", begin, size), " ")

    size = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select("lang", "phrase", F.col("f").alias("a"), "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for name, value in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(value)), ["lang", name])
    # products pass 64 bits
    score = F.expr("1000000 * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)) div (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    held = phrases.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    own = scored.join(held, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < overlap * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
