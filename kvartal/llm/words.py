"""Words of whole texts as numpy arrays, straight from Arrow buffers.

A word is a run of bytes other than the space and the control characters
0x09-0x0D. Every word gets a 64-bit fingerprint: the sum of a random number per
byte times a power of an odd constant, which numpy computes for millions of
bytes at once, followed by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

U64 = np.uint64
_PIECE = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\x0b\x0c\r"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(_SPACES)] = True


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20_240_607).integers(1, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
    if lower:
        values[65:91] = values[97:123]
    values[IS_SPACE] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; grows when a longer word comes."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _PIECE), base, U64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@dataclass(frozen=True)
class Words:
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    begins: np.ndarray  # byte where every text starts, and the end of the last
    first: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def end(self, word: int) -> int:
        """Byte after the last one of a word."""
        stop = self.starts[word + 1] if word + 1 < len(self.starts) else len(self.data)
        return int(self.starts[word]) + len(self.data[self.starts[word]:stop].tobytes().rstrip(_SPACES))

    def prefixes(self, *sizes: int) -> list[np.ndarray]:
        """Fingerprints of the first bytes of every word, A-Z in lower case.

        A shorter word is its own prefix.
        """
        out, total = [], np.zeros(len(self.starts), U64)
        stops = np.append(self.starts[1:], len(self.data))
        inside = np.ones(len(self.starts), bool)
        for k in range(max(sizes)):
            at = self.starts + k
            inside &= at < stops
            own = _VALUES[True][self.data[np.minimum(at, len(self.data) - 1)]] * inside
            inside &= own != 0
            total = total * U64(_BASE) + own
            if k + 1 in sizes:
                out.append(mix(total + U64(k)))
        return out

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Fingerprint of every word; ``lower`` ignores the case of A-Z."""
        out = np.empty(len(self.starts), U64)
        values, inverse = _VALUES[lower], pow(_BASE, -1, 1 << 64)
        at = 0
        while at < len(self.starts):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.starts, begin + _PIECE)))
            stop = self.starts[to] if to < len(self.starts) else len(self.data)
            piece = values[self.data[begin:stop]]
            piece *= _power_table(_BASE, len(piece))[: len(piece)]
            own = self.starts[at:to] - begin
            out[at:to] = np.add.reduceat(piece, own) * _power_table(inverse, int(own[-1]) + 1)[own]
            at = to
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its texts; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    """Locate the words of every text; texts never share a word."""
    data, offsets = text_bytes(texts)
    begins = ~IS_SPACE[data]
    after_space = np.ones(len(data), bool)
    after_space[1:] = ~begins[:-1]
    after_space[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & after_space)
    return Words(data, offsets, np.searchsorted(starts, offsets), starts)


def slices(batches: Iterator[pa.RecordBatch], column: str | int,
           max_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``max_bytes`` at most.

    A longer text is a slice of its own, never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def lockstep(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Walk sequences of these lengths side by side.

    Yields every step with the sequences that still go on, longest first, so
    those of a later step are always the front of those of an earlier one.
    """
    order = np.argsort(-counts, kind="stable")
    rising = counts[order][::-1]
    active = len(counts) - np.searchsorted(rising, np.arange(rising[-1] if len(rising) else 0), "right")
    for step, n in enumerate(active.tolist()):
        yield step, order[:n]


def id_remainder(doc_id: str, modulus: int = 5) -> Column:
    """crc32 of an id written as text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % modulus
