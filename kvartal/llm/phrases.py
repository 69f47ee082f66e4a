"""Collocations: phrases that occur far more often than their parts suggest.

Every shard of texts gets an index over word numbers: places sorted by the words
that follow, and the word before each place (a Burrows-Wheeler transform). All
phrases of one length are runs of neighbouring places; putting the preceding word
in front of every place turns them into the phrases that are a word longer. So a
shard lists its phrases up to a given length, with their counts, in a few passes
over arrays, and counts are summed across shards.

A phrase is as rare as its rarest part. Words are counted first, then pairs of
frequent words, then longer phrases of frequent pairs. What is frequent travels as
a bit table of fixed size: it may let rare phrases through, never hold back a
frequent one, and the sums decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.staging import staged
from kvartal.llm.words import IS_SPACE, U64, Words, find_words, mix, slices, text_bytes

BREAKS = b".,;:!?\n\x0b\x0c\r"
ORDERED = 4  # words by which an index sorts places; phrases may be one longer
TABLE_BITS = 27
SHARD_BYTES = 1 << 23

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[list(BREAKS)] = 10


class PhraseIndex:
    """Places of a word sequence, sorted by their next words; 0 separates pieces and must come last."""

    def __init__(self, sequence: np.ndarray):
        rank, step = sequence.astype(np.int64), 1
        while step < ORDERED:
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
            self.places = np.argsort(key, kind="stable").astype(np.int32)
            key = key[self.places]
            rank[self.places] = np.cumsum(np.r_[False, key[1:] != key[:-1]])
            step *= 2
        self.first = sequence[self.places]
        self.before = sequence[self.places - 1]
        # rows in the order of their places one word earlier
        self.earlier = np.argsort(self.before, kind="stable").astype(np.int32)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every length from 2: the length, a place of each phrase, and how often it occurs."""
        interval = np.cumsum(np.r_[False, self.first[1:] != self.first[:-1]], dtype=np.int32)
        whole = self.first != 0
        word = self.before[self.earlier]
        for length in range(2, longest + 1):
            inner = interval[self.earlier]
            edges = np.r_[True, (word[1:] != word[:-1]) | (inner[1:] != inner[:-1])]
            whole = whole[self.earlier] & (word != 0)
            starts = np.flatnonzero(edges)
            counts = np.diff(np.append(starts, len(word)))
            starts, counts = starts[whole[starts]], counts[whole[starts]]
            yield length, self.places[self.earlier[starts]] - 1, counts
            interval = np.cumsum(edges, dtype=np.int32)


def extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Fingerprint of a phrase with one more word."""
    return mix(phrase * U64(0xD1342543DE82EF95) + word)


def found_words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of ``text``, the text of each, its fingerprint within the language, and whether it continues a piece."""
    data, offsets = text_bytes(batch.column("text"))
    folded = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data])])
    words = find_words(folded)
    text = np.repeat(np.arange(batch.num_rows), words.counts)
    prints = mix(words.hashes() + np.asarray(batch.column("lang_print")).view(U64)[text])
    breaks = np.cumsum(words.data == 10)[words.starts] if len(text) else text
    continues = np.zeros(len(text), bool)
    continues[1:] = (breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1])
    return words, text, prints, continues


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word), its fingerprint ``print`` and count ``n``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            words, text, prints, _ = found_words(batch)
            if len(text):
                prints, first, counts = np.unique(prints, return_index=True, return_counts=True)
                filled = np.append(~IS_SPACE[words.data], False)
                ends = np.flatnonzero(filled[:-1] & ~filled[1:]) + 1  # of runs of filled bytes
                stops = np.minimum(ends[np.searchsorted(ends, words.starts[first], "right")], words.begins[text[first] + 1])
                data = words.data.tobytes()
                found = [data[a:b] for a, b in zip(words.starts[first].tolist(), stops.tolist())]
                yield pa.record_batch([batch.column("lang").take(pa.array(text[first])), pa.array(found, pa.binary()).cast(pa.string()),
                                       pa.array(prints.view(np.int64)), pa.array(counts)], ["lang", "phrase", "print", "n"])

    return docs.mapInArrow(emit, "lang string, phrase string, print long, n long").groupBy("lang", "phrase", "print").agg(
        F.sum("n").alias("n"))


def bit_table(prints: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every ``print``; 16 MB, whatever their number."""
    slot = F.shiftrightunsigned("print", 64 - TABLE_BITS)
    filled = prints.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(print, {64 - TABLE_BITS}) & 63 AS INT))")).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), U64)
    table[np.asarray(filled["at"])] = np.asarray(filled["bits"]).view(U64)
    return table


def in_table(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slot = prints >> U64(64 - TABLE_BITS)
    return (table[(slot >> U64(6)).astype(np.int64)] >> (slot & U64(63))) & U64(1) != 0


def frequent_pieces(batch: pa.RecordBatch, words: np.ndarray, pairs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and shard-wide numbers of words that stand next to frequent ones, 0 around every piece."""
    _, _, prints, joined = found_words(batch)
    frequent = in_table(words, prints)
    joined[1:] &= frequent[1:] & frequent[:-1]
    if pairs is not None:
        at = np.flatnonzero(joined)
        joined[at] = in_table(pairs, extended(prints[at - 1], prints[at]))
    kept = joined.copy()
    kept[:-1] |= joined[1:]
    prints, joined = prints[kept], joined[kept]
    place = np.arange(len(prints)) + np.cumsum(~joined)
    spread = np.zeros(len(prints) + np.count_nonzero(~joined) + 1, U64)
    spread[place] = prints
    sequence = np.zeros(len(spread), np.int32)
    sequence[place] = np.unique(prints, return_inverse=True)[1] + 1
    return spread, sequence


def phrase_counts(docs: DataFrame, words: np.ndarray, pairs: np.ndarray | None, lengths: range, least: int) -> DataFrame:
    """Phrases of some lengths that occur ``least`` times or more.

    Only frequent ``words`` count and, if given, only frequent ``pairs`` of them.
    Returns ``length``, the fingerprints ``prefix`` (all but the last word),
    ``last`` (that word) and ``print`` (the phrase), and the count ``n``.
    """
    tables = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            spread, sequence = frequent_pieces(batch, *tables.value)
            for length, at, counts in PhraseIndex(sequence).phrases(lengths[-1]):
                if length in lengths:
                    prefix = spread[at]
                    for i in range(1, length - 1):
                        prefix = extended(prefix, spread[at + i])
                    yield pa.record_batch([pa.array(np.full(len(at), length, np.int32)), pa.array(prefix.view(np.int64)),
                                           pa.array(spread[at + length - 1].view(np.int64)), pa.array(counts)],
                                          ["length", "prefix", "last", "n"])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, last = (np.asarray(batch.column(name)).view(U64) for name in ("prefix", "last"))
            yield batch.append_column("print", pa.array(extended(prefix, last).view(np.int64)))

    shape = "length int, prefix long, last long, n long"
    summed = docs.mapInArrow(emit, shape).groupBy("length", "prefix", "last").agg(F.sum("n").alias("n"))
    return summed.where(F.col("n") >= least).mapInArrow(named, shape + ", print long")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than chance has it.

    Texts are split into pieces at punctuation and line ends, pieces into words;
    A-Z count as lower case. A phrase has 2 to ``longest`` words (5 at most) and
    occurs ``least`` times. Of its cuts into two parts the least surprising one
    counts: ``score`` is the whole part of 1000 * a * n / (l * r), for ``a``
    occurrences of the phrase, ``l`` and ``r`` of the parts and ``n`` words of
    the language. Phrases that always stand within one longer phrase are left
    out. Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``; ties go to the more frequent phrase, then in byte order.

    A null language is ``und``; null and empty texts have no words; repeated
    rows count each time; other columns are ignored. ``docs`` is read three times.
    """
    if not 2 <= longest <= ORDERED + 1:
        raise ValueError(f"phrases have 2 to {ORDERED + 1} words")
    lang = F.coalesce(F.col(lang_column), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_print"), F.col(text_column).alias("text"))
    vocabulary = staged(word_counts(texts), "words")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    words = vocabulary.where(F.col("n") >= least)
    frequent = bit_table(words)
    pairs = staged(phrase_counts(texts, frequent, None, range(2, 3), least), "pairs")
    longer = None
    if longest > 2:
        longer = staged(phrase_counts(texts, frequent, bit_table(pairs), range(3, longest + 1), least), "phrases")

    known = [words]
    last_word = words.select(F.col("print").alias("last"), F.col("phrase").alias("word"))
    for length in range(2, longest + 1):
        counted = (pairs if length == 2 else longer.where(F.col("length") == length)).select("prefix", "last", "print", "n")
        prefix = known[-1].select("lang", F.col("phrase").alias("start"), F.col("print").alias("prefix"))
        known.append(staged(counted.join(prefix, "prefix").join(last_word, "last").select(
            "lang", F.concat_ws(" ", "start", "word").alias("phrase"), "print", "n"), "named"))
    return ranked(known, totals, top)


def ranked(known: list[DataFrame], totals: DataFrame, top: int) -> DataFrame:
    """Score phrases by their weakest cut; ``known`` has a table for every length from 1."""
    phrases = []
    for length, table in enumerate(known[1:], 2):
        cuts = F.array(*[F.struct(
            F.lit(k).cast("long").alias("k"), F.substring_index("phrase", " ", k).alias("left"),
            F.substring_index("phrase", " ", k - length).alias("right")) for k in range(1, length)])
        phrases.append(table.select("lang", "phrase", F.lit(length).alias("length"), F.col("n").alias("a"), F.inline(cuts)))
    cut = phrases[0]
    counts = known[0].select("lang", "phrase", "n")
    for more, table in zip(phrases[1:], known[1:]):
        cut, counts = cut.union(more), counts.union(table.select("lang", "phrase", "n"))
    # a phrase is no more frequent than its parts; where it equals one, that part never stands alone
    outer = cut.where(F.col("length") > 2)
    inside = outer.where(F.col("k") == F.col("length") - 1).select("lang", F.col("left").alias("phrase"), "a").union(
        outer.where("k = 1").select("lang", "right", "a"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cut.join(inside.distinct(), ["lang", "phrase", "a"], "left_anti")
              .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumns({"above": 1000 * wide("a") * wide("total"), "below": wide("l") * wide("r")})
              .withColumn("score", F.expr("above div below")))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
