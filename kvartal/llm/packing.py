"""Pack token sequences into fixed windows with next to no padding.

A task packs its documents in blocks. Full windows are cut off first. What is
left of every document is shorter than a window; combinations of two or three
such lengths that fill a window exactly are enumerated, and non-negative least
squares finds how often to use each so that the histogram of lengths is met.
Rounded down, those counts place most tails uncut. The rest is packed greedily,
longest first, and cut at window ends.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kvartal.llm.words import slices

# how words, numbers and punctuation are separated before byte pairs are merged
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR_ID = 0
# white space beyond which the fast encoder runs out of stack
LONG_SPACE = 500_000


@lru_cache(2)
def _encoder(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: len(merges)})


@lru_cache(2)
def _patient_encoder(definition: bytes):
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(definition)


def encode(ranks: bytes, definition: bytes, text: str) -> list[int]:
    """Token ids of a text; the end-of-text mark is one token, as in the tokenizer's own file.

    Both encoders give the same ids. The slower one takes texts with very long
    runs of white space.
    """
    if len(text) > LONG_SPACE and max(map(len, re.findall(r"\s+", text)), default=0) > LONG_SPACE:
        return _patient_encoder(definition).encode(text, add_special_tokens=False).ids
    if END_OF_TEXT in text:
        return _encoder(ranks).encode(text, allowed_special="all")
    return _encoder(ranks).encode_ordinary(text)


def combinations(histogram: np.ndarray, partners: int = 8) -> np.ndarray:
    """Rows of two or three lengths (0 for none) that occur and fill a window.

    ``histogram[n]`` counts tails of length n; its size is the window. For
    every shortest length, at most ``partners`` triples are spread over the
    possible second lengths.
    """
    window = len(histogram)
    there = np.flatnonzero(histogram)
    pairs = there[(there <= window - there) & (histogram[window - there] > 0)] if len(there) else there
    rows = [np.stack([pairs, window - pairs, np.zeros_like(pairs)], 1)]
    for shortest in there[there <= window // 3]:
        second = there[(there >= shortest) & (there <= (window - shortest) // 2)]
        second = second[histogram[window - shortest - second] > 0]
        if len(second) > partners:
            second = second[np.linspace(0, len(second) - 1, partners).astype(int)]
        rows.append(np.stack([np.full_like(second, shortest), second, window - shortest - second], 1))
    return np.concatenate(rows)


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Counts x >= 0 for which the lengths used come closest to ``target``.

    Row i of ``columns`` lists the lengths that one use of combination i takes;
    length 0 is free. Accelerated projected gradient, so the sparse matrix is
    never formed.
    """
    used = columns > 0
    size, flat = len(target), columns.ravel()
    apply = lambda x: np.bincount(flat, np.repeat(x, columns.shape[1]), size) * (np.arange(size) > 0)
    back = lambda r: (r[columns] * used).sum(1)
    # no eigenvalue of A'A exceeds its largest row sum
    rate = 1 / max(1.0, back(apply(np.ones(len(columns)))).max(initial=1))
    x = ahead = np.zeros(len(columns))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - rate * back(apply(ahead) - target))
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def plan_block(sizes: np.ndarray, window: int) -> np.ndarray:
    """Place documents of the given token counts.

    Returns rows (document, start, length, sequence, offset). Every token is in
    exactly one piece. All sequences are full, but for a few at the end whose
    lengths are powers of two.
    """
    parts = []
    full = sizes // window
    doc = np.repeat(np.arange(len(sizes)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    parts.append(np.stack([doc, nth * window, np.full_like(doc, window), np.arange(len(doc)),
                           np.zeros_like(doc)], 1))
    sequence = len(doc)

    tails = sizes % window
    by_length = np.argsort(tails, kind="stable")
    histogram = np.bincount(tails, minlength=window)
    next_of = np.cumsum(histogram) - histogram
    ends = next_of + histogram
    next_of[0] = ends[0]
    histogram[0] = 0
    ways = combinations(histogram)
    uses = np.floor(non_negative_least_squares(ways, histogram.astype(float)) + 1e-6).astype(int)
    for way in np.argsort(-uses, kind="stable"):
        lengths = ways[way][ways[way] > 0]
        # rounding and the fit may ask for more tails of a length than there are
        count = min(uses[way], *((ends[n] - next_of[n]) // (lengths == n).sum() for n in lengths))
        if count <= 0:
            continue
        offset = 0
        for n in lengths:
            docs = by_length[next_of[n]:next_of[n] + count]
            next_of[n] += count
            parts.append(np.stack([docs, sizes[docs] - n, np.full(count, n), sequence + np.arange(count),
                                   np.full(count, offset)], 1))
            offset += n
        sequence += count

    left = np.concatenate([by_length[next_of[n]:ends[n]] for n in range(window - 1, 0, -1)] or [[]]).astype(int)
    stops = np.cumsum(tails[left])
    total = int(stops[-1]) if len(left) else 0
    lengths = [window] * (total // window)
    lengths += [1 << bit for bit in range(window.bit_length(), -1, -1) if total % window >> bit & 1]
    borders = np.cumsum(lengths, dtype=np.int64)
    cuts = np.union1d(stops, borders)
    begins = np.concatenate([[0], cuts[:-1]]).astype(np.int64)[:len(cuts)]
    if len(left):
        owner = np.searchsorted(stops, begins, "right")
        room = np.searchsorted(borders, begins, "right")
        docs = left[owner]
        inside = begins - (stops[owner] - tails[docs])
        parts.append(np.stack([docs, sizes[docs] - tails[docs] + inside, cuts - begins, sequence + room,
                               begins - (borders[room] - np.asarray(lengths)[room])], 1))
    return np.concatenate(parts).astype(np.int64)


def pack_documents(docs: DataFrame, rank_file: str | None = None, window: int = 1024, with_ids: bool = True,
                   block_bytes: int = 1 << 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts and pack them into sequences of ``window`` tokens.

    Every document is its token ids followed by id 0; a null or empty text is
    that id alone. Returns one row per piece: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence and, if asked for, ``ids``. Repeated rows are packed each
    for itself; other columns are ignored. ``rank_file`` holds the vocabulary as
    ranks, and a file beside it that ends in .json the same tokenizer in full; by
    default it is byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR. A block
    holds about ``block_bytes`` of text and pads nothing.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file, open(os.path.splitext(path)[0] + ".json", "rb") as whole:
        files = docs.sparkSession.sparkContext.broadcast((file.read(), whole.read()))  # the vocabulary's size is fixed
    doc_id = docs.select(id_column).schema[0].dataType.simpleString()
    schema = (f"doc_id {doc_id}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", ids array<int>" * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text", block_bytes):
            ids = [np.array([*encode(*files.value, text.as_py() or ""), SEPARATOR_ID], "<u4")
                   for text in batch.column("text")]
            sizes = np.array([len(x) for x in ids])
            pieces = plan_block(sizes, window)
            pieces = pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))]
            cut = [ids[doc][start:start + length] for doc, start, length in pieces[:, :3].tolist()]
            columns = [batch.column("doc_id").take(pa.array(pieces[:, 0])), pieces[:, 1], pieces[:, 2],
                       np.array([zlib.crc32(x) for x in cut], np.int64), sizes[pieces[:, 0]],
                       sequence + pieces[:, 3], pieces[:, 4]]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(pieces[:, 2])]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(cut).astype(np.int32)))
                names.append("ids")
            sequence += int(pieces[:, 3].max()) + 1
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    chosen = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    return chosen.mapInArrow(pack, schema)
