"""Toxicity: a linear-chain conditional random field tags offending words.

A bounded sample of labelled documents names the words, or beginnings of words,
that toxic documents use far more often than clean ones. Tokens with such a
feature are the labelled tokens that the field learns from. Forward-backward
marginals over whole texts give the offending places; their expected number
decides on the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.words import U64, Words, find_words, id_remainder, lockstep, slices

_BITS = 18
SPANS = "array<struct<start: bigint, end: bigint>>"


def features(words: Words) -> np.ndarray:
    """Columns of the weight table for every word: itself and two beginnings."""
    return np.stack([(x >> U64(64 - _BITS)).astype(np.int32)
                     for x in (words.hashes(lower=True), *words.prefixes(4, 5))])


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of the features, for the offending state
    bias: float
    moves: np.ndarray  # log potentials from state to state, 0 clean and 1 offending
    document: np.ndarray  # logistic weights of the aggregates below

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of every word to be offending, given its whole text."""
        return self.marginals_of(features(words), words.first)

    def marginals_of(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The same for words given by their features."""
        lift = np.exp(sum(self.weights[column] for column in found) + self.bias)
        forward, backward = chain_messages(lift, first, np.exp(self.moves))
        both = forward * backward
        return both / (both + (1 - forward) * (1 - backward))

    def score(self, words: Words, marginals: np.ndarray) -> np.ndarray:
        """Probability of every text to be toxic."""
        return 1 / (1 + np.exp(-aggregates(words.first, marginals) @ self.document))


def aggregates(first: np.ndarray, marginals: np.ndarray) -> np.ndarray:
    """What decides on a document: the expected number of offending words, on two scales.

    Only words likelier offending than not count, so the length of a text doesn't.
    """
    total = np.diff(np.concatenate([[0.0], np.cumsum(marginals * (marginals >= 0.5))])[first])
    total = np.maximum(total, 0)
    return np.stack([np.ones_like(total), np.log1p(total), np.minimum(total, 2)], 1)


def chain_messages(lift: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages over texts ``first[i]:first[i + 1]``, side by side.

    ``lift`` is the potential of state 1 at every word where state 0 has 1. A
    message is the share of state 1.
    """
    forward, backward = np.empty(len(lift)), np.empty(len(lift))
    counts = np.diff(first)
    state = np.full(len(counts), 0.0)
    for step, active in lockstep(counts):
        at, now = first[active] + step, state[active]
        one = ((1 - now) * moves[0, 1] + now * moves[1, 1]) * lift[at]
        state[active] = forward[at] = one / (one + (1 - now) * moves[0, 0] + now * moves[1, 0])
    state[:] = 0.5
    for step, active in lockstep(counts):
        at = first[active] + counts[active] - 1 - step
        now = backward[at] = state[active]
        one, zero = now * lift[at], 1 - now
        up, down = moves[1, 0] * zero + moves[1, 1] * one, moves[0, 0] * zero + moves[0, 1] * one
        state[active] = up / (up + down)
    return forward, backward


def runs_of_texts(first: np.ndarray, words: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Split texts into runs of about ``words`` words; a longer text is a run of its own."""
    at = 0
    while at < len(first) - 1:
        to = max(at + 1, int(np.searchsorted(first, first[at] + words, "right")) - 1)
        yield at, to
        at = to


def label_tokens(found: np.ndarray, first: np.ndarray, toxic: np.ndarray, least_docs: int = 3,
                 ratio: float = 30.0) -> np.ndarray:
    """Mark words with a feature that is ``ratio`` times as frequent in toxic documents."""
    size = 1 << _BITS
    strong = np.zeros(found.shape[1], bool)
    for column in found:
        in_toxic, in_clean = np.zeros(size), np.zeros(size)
        for a, b in runs_of_texts(first):
            doc = np.repeat(np.arange(a, b), np.diff(first[a:b + 1]))
            once = np.unique(doc * size + column[first[a]:first[b]])
            in_toxic += np.bincount(once % size, toxic[once // size], size)
            in_clean += np.bincount(once % size, ~toxic[once // size], size)
        odds = in_toxic / max(toxic.sum(), 1) > ratio * (in_clean + 0.5) / max((~toxic).sum(), 1)
        strong |= ((in_toxic >= least_docs) & odds)[column]
    return strong


def fit(texts: pa.Array, toxic: np.ndarray, window: int = 48, epochs: int = 6, seed: int = 5) -> ToxicityModel:
    """Train the field on windows of labelled tokens, then the document weights.

    Texts are read in slices, so little more than their features is in memory.
    """
    parts, counts = [np.zeros((3, 0), np.int32)], [np.zeros(1, np.int64)]
    for batch in slices([pa.record_batch([texts], ["text"])], 0, 1 << 20):
        words = find_words(batch.column(0))
        parts.append(features(words))
        counts.append(words.counts)
    found, text_first = np.concatenate(parts, 1), np.cumsum(np.concatenate(counts))
    del parts
    truth = label_tokens(found, text_first, toxic)
    rng, size = np.random.default_rng(seed), 1 << _BITS
    begins = np.concatenate([np.arange(a, b, window) for a, b in zip(text_first, text_first[1:])] or [[]]).astype(np.int64)
    lengths = np.diff(np.append(begins, len(truth)))
    offending = np.add.reduceat(truth.astype(int), begins) > 0 if len(begins) else np.zeros(0, bool)
    clean = rng.permutation(np.flatnonzero(~offending))[:2 * offending.sum() + 1000]
    windows = np.concatenate([np.flatnonzero(offending), clean])
    model = ToxicityModel(np.zeros(size), -6.0, np.zeros((2, 2)), np.zeros(3))
    seen, seen_moves = np.full(size, 1e-3), np.full((2, 2), 1e-3)
    batches = len(windows) // 512 + 1
    for _ in range(max(epochs, 60 // batches)):  # few windows are read more often
        for rows in np.array_split(rng.permutation(windows), batches):
            if not len(rows):
                continue
            first = np.concatenate([[0], np.cumsum(lengths[rows])])
            at = np.arange(first[-1]) + np.repeat(begins[rows] - first[:-1], lengths[rows])
            lift = np.exp(model.weights[found[:, at]].sum(0) + model.bias)
            moves = np.exp(model.moves)
            forward, backward = (np.stack([1 - x, x]) for x in chain_messages(lift, first, moves))
            chance = forward * backward
            chance = chance[1] / chance.sum(0)
            error = (truth[at] - chance) / len(rows)
            step = sum(np.bincount(column[at], error, size) for column in found)
            seen += step**2
            model.weights += 0.5 * step / np.sqrt(seen)
            left = np.setdiff1d(np.arange(len(at)), first[1:] - 1)  # words with a next one in their window
            into = backward[:, left + 1] * np.stack([np.ones(len(left)), lift[left + 1]])
            pairs = forward[:, None, left] * moves[:, :, None] * into[None]
            state = truth[at].astype(int)
            real = np.bincount(2 * state[left] + state[left + 1], minlength=4).reshape(2, 2)
            turn = (real - (pairs / pairs.sum((0, 1))).sum(2)) / len(at)
            seen_moves += turn**2
            model.moves += 0.05 * turn / np.sqrt(seen_moves)
    x = np.concatenate([aggregates(text_first[a:b + 1] - text_first[a], model.marginals_of(
        found[:, text_first[a]:text_first[b]], text_first[a:b + 1] - text_first[a])) for a, b in runs_of_texts(text_first)])
    for _ in range(30):  # Newton steps of a lightly regularised logistic regression
        p = 1 / (1 + np.exp(-x @ model.document))
        slope = x.T @ (toxic - p) - 0.1 * model.document
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(3), slope)
        model.document = model.document + step / max(1.0, np.abs(step).max() / 2)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 3000, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit a model on labelled documents whose id_remainder is not 0.

    The driver gets about ``max_docs`` texts of either label at most, chosen by
    a hash of the id. Rows without id, label or text are left out.
    """
    known = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label")).where(
        "_label in (0, 1)").where(id_remainder("_id") != 0)
    sizes = dict(known.groupBy("_label").count().collect())
    share = F.lit(1.0)
    for label, count in sizes.items():
        share = F.when(F.col("_label") == label, min(1.0, max_docs / count)).otherwise(share)
    chosen = known.where(F.xxhash64("_id", F.lit(11)) / F.lit(2.0**64) + 0.5 <= share)
    sample = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(
        F.broadcast(chosen), "_id").where(  # about twice max_docs rows
        "_text is not null").select("_text", "_label").toArrow().combine_chunks()
    if not len(sample):
        return fit(pa.array([""]), np.zeros(1, bool))
    return fit(sample["_text"].chunk(0), np.asarray(sample["_label"]) == 1)


def tag_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                 slice_bytes: int = 1 << 24) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to every row.

    Spans are byte ranges of the UTF-8 text where a word is more likely
    offending than not; neighbours are joined. Columns of those two names are
    replaced. Null and empty texts get the score of a text without offending
    words. Texts are read whole, whatever their length.
    """
    kept = docs.drop("toxicity", "toxic_spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the weight table has a fixed size
    at = kept.columns.index(text_column)

    def spans(words: Words, marginals: np.ndarray) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in words.counts]
        hits = np.flatnonzero(marginals >= 0.5)
        begins = words.begins
        for word, doc in zip(hits.tolist(), (np.searchsorted(words.first, hits, "right") - 1).tolist()):
            start, end = int(words.starts[word] - begins[doc]), int(words.end(word) - begins[doc])
            if out[doc] and word - 1 == last:
                out[doc][-1]["end"] = end
            else:
                out[doc].append({"start": start, "end": end})
            last = word
        return out

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, at, slice_bytes):
            words = find_words(batch.column(at))
            marginals = shared.value.marginals(words)
            yield pa.record_batch(
                [*batch.columns, pa.array(shared.value.score(words, marginals)), pa.array(spans(words, marginals), kind)],
                [*batch.schema.names, "toxicity", "toxic_spans"])

    schema = kept.withColumns({"toxicity": F.lit(0.0), "toxic_spans": F.lit(None).cast(SPANS)}).schema
    return kept.mapInArrow(tag, schema)
