"""Remove long word sequences that occur more than once.

Comparing every window of the corpus is not needed. The positions of a
difference cover meet for any shift between two texts: whenever two windows are
equal, some position inside both belongs to the cover on either side. Hashing
short anchors at those positions alone therefore finds every candidate. Around
anchors that repeat, whole windows are compared, which extends each match to its
exact length.

Hashes are dealt by value and compared with their neighbours in sort order, so
no group is ever gathered. What repeats within one slice of texts is settled
there and travels once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.exact_dedup import elect
from kvartal.llm.staging import row_numbers, staged
from kvartal.llm.words import U64, find_words, mix, slices

# every difference modulo 21 is one between two members
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
PLACES = "hash long, row long, at int, known boolean"


def sequence_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of ``length`` words from every start."""
    total = np.zeros(len(starts), U64)
    for k in range(length):
        total = total * U64(0x9E3779B97F4A7C15) + words[starts + k]
    return mix(total)


def places(rows: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows for ``repeated_places``; all but one of equal hashes get a value of their own."""
    _, first, inverse, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    known = times[inverse] > 1
    others = known.copy()
    others[first] = False
    hashes = np.where(others, mix(hashes + mix(rows.astype(U64) * U64(1 << 20) + at.astype(U64))), hashes)
    return pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(rows), pa.array(at.astype(np.int32)),
                            pa.array(known)], ["hash", "row", "at", "known"])


def repeated_places(found: DataFrame) -> DataFrame:
    """Places whose hash occurs more than once, as a list per row."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, before = None, None  # the last place waits for what follows it
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
            hashes = np.asarray(table.column(0))
            same = hashes[1:] == hashes[:-1]
            hit = np.asarray(table.column(3).to_numpy(zero_copy_only=False)).copy()
            hit[1:] |= same
            hit[:-1] |= same
            hit[0] |= hashes[0] == before
            yield table.select(["row", "at"]).filter(pa.array(np.append(hit[:-1], False)))
            before = hashes[-2] if len(hashes) > 1 else before
            rest = table.slice(len(hashes) - 1)
        if rest is not None and (rest.column(3)[0].as_py() or rest.column(0)[0].as_py() == before):
            yield rest.select(["row", "at"])

    dealt = found.repartition("hash").sortWithinPartitions("hash")
    return dealt.mapInArrow(mark, "row long, at int").groupBy("row").agg(F.collect_list("at").alias("places"))


def covered(counts: np.ndarray, first: np.ndarray, lists: pa.Array, before: int, after: int) -> np.ndarray:
    """Mark words from ``before`` before to ``after`` after any listed place of their text."""
    edge = np.zeros(first[-1] + 1, np.int64)
    at = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(counts)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    np.add.at(edge, first[text] + np.maximum(at - before, 0), 1)
    np.add.at(edge, first[text] + np.minimum(at + after, counts[text]), -1)
    return np.cumsum(edge)[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = 35, slice_bytes: int = 1 << 23, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Drop every word covered by a ``window``-word sequence that also starts elsewhere.

    Words are runs without white space; windows never span documents and are
    judged on the input. Returns per row ``doc_id``, ``n_words``, ``n_removed``
    and ``text``, the words left, joined by single spaces. Null and empty texts
    have no words; repeated rows repeat each other's windows. Sequences are told
    apart by 64-bit fingerprints. ``window`` must be larger than PERIOD. ``docs``
    is read more than once and must give its rows in the same order, as a stored
    table does.
    """
    anchor = window - PERIOD + 1
    rows = docs.select(row_numbers(docs).alias("row"), F.coalesce(text_column, F.lit("")).alias("text"))
    digests = staged(docs.select(row_numbers(docs).alias("row"), F.col(id_column).alias("doc_id"),
                                 F.md5(F.coalesce(text_column, F.lit("")).cast("binary")).alias("digest")), "digests")
    # of equal texts only one takes part; all their windows repeat anyway
    groups = elect(digests, "digest", F.struct("row")).select(
        "row", "doc_id", (F.col("row") == F.col("winner.row")).alias("leads"), (F.col("group_size") > 1).alias("copied"))
    texts = rows.join(groups.hint("shuffle_hash"), "row")
    leaders = texts.where("leads").select("row", "text")

    def over(select: Callable) -> Callable:
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 1, slice_bytes):
                words = find_words(batch.column(1))
                length, starts = select(words, batch)
                text = np.searchsorted(words.first, starts, "right") - 1
                fits = starts + length <= words.first[text + 1]
                starts, text = starts[fits], text[fits]
                yield places(np.asarray(batch.column(0))[text], starts - words.first[text],
                             sequence_hashes(words.hashes(), starts, length))
        return emit

    def anchors(words, batch):
        inside = np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts)
        return anchor, np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[inside % PERIOD])

    def windows(words, batch):
        return window, np.flatnonzero(covered(words.counts, words.first, batch.column(2), PERIOD - 1, 1))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, slice_bytes):
            words = find_words(batch.column(1))
            gone = covered(words.counts, words.first, batch.column(3), 0, window)
            gone |= np.repeat(batch.column(2).to_numpy(zero_copy_only=False) & (words.counts >= window), words.counts)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            left = []
            for text, n, a, b in zip(batch.column(1).cast(pa.binary()).to_pylist(), removed.tolist(),
                                     words.first[:-1].tolist(), words.first[1:].tolist()):
                own = text.split()
                left.append(b" ".join(compress(own, (~gone[a:b]).tolist()) if n else own))
            yield pa.record_batch([batch.column(0), pa.array(words.counts), pa.array(removed),
                                   pa.array(left, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "n_removed", "text"])

    seeds = repeated_places(leaders.mapInArrow(over(anchors), PLACES))
    repeats = repeated_places(leaders.join(seeds.hint("shuffle_hash"), "row").mapInArrow(over(windows), PLACES))
    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return (texts.join(repeats.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "copied", "places")
            .mapInArrow(strip, f"doc_id {kind}, n_words long, n_removed long, text string"))
