"""Score whole texts with a gated recurrent language model.

The output softmax is factored: the network predicts the class of the next
word, and the word's share within its class comes from counts. Classes follow
from how words begin, learned by clustering texts. Clusters, counts and network
all learn from every training text, in tasks whose sums have a fixed size. The
network is trained in numpy by truncated backpropagation with its state carried
from window to window: tasks start a round with equal weights and go on with
the average of theirs. Scoring carries the state through a whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.staging import row_numbers, staged
from kvartal.llm.words import U64, Words, find_words, lockstep, slices, text_bytes

_BITS = 16
_SLOTS = 21
_BAG = 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class GatedNetwork:
    """Gated recurrent unit over symbols, the last of which ends a text, with a softmax over the next one."""

    def __init__(self, symbols: int, hidden: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.hidden = hidden
        # inputs and recurrent weights of update gate, reset gate and candidate, side by side
        self.p = {"input": 0.1 * small(symbols, 3 * hidden), "state": small(hidden, 3 * hidden),
                  "out": 0.1 * small(hidden, symbols), "bias": np.zeros(symbols, np.float32)}

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        n = self.hidden
        x, h = self.p["input"][symbols], state @ self.p["state"]
        gates = _sigmoid(x[:, :2 * n] + h[:, :2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        candidate = np.tanh(x[:, 2 * n:] + reset * h[:, 2 * n:])
        return candidate + update * (state - candidate), (symbols, state, update, reset, candidate, h[:, 2 * n:])

    def log_shares(self, state: np.ndarray) -> np.ndarray:
        """Natural log probability of every next symbol."""
        scores = state @ self.p["out"] + self.p["bias"]
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def gradient(self, symbols: np.ndarray, following: np.ndarray, state: np.ndarray):
        """Mean loss, its gradient and the last state; rows are steps, columns texts.

        Steps whose following symbol is negative don't count.
        """
        memory, states = [], []
        for row in symbols:
            state, kept = self.step(row, state)
            memory.append(kept)
            states.append(state)
        grad = {name: np.zeros_like(value) for name, value in self.p.items()}
        back, loss, n = np.zeros_like(state), 0.0, self.hidden
        texts, kinds = np.arange(symbols.shape[1]), np.arange(len(self.p["input"]))[:, None]
        real = following >= 0
        for (row, before, update, reset, candidate, inner), after, truth, counts in zip(
                reversed(memory), reversed(states), following[::-1], real[::-1]):
            shares = self.log_shares(after)
            loss -= shares[texts, truth] @ counts
            error = np.exp(shares)
            error[texts, truth] -= 1
            error *= counts[:, None]
            grad["out"] += after.T @ error
            grad["bias"] += error.sum(0)
            back = back + error @ self.p["out"].T
            at_candidate = back * (1 - update) * (1 - candidate**2)
            at_update = back * (before - candidate) * update * (1 - update)
            at_reset = at_candidate * inner * reset * (1 - reset)
            grad["input"] += (row == kinds).astype(back.dtype) @ np.hstack([at_update, at_reset, at_candidate])
            at_state = np.hstack([at_update, at_reset, at_candidate * reset])
            grad["state"] += before.T @ at_state
            back = back * update + at_state @ self.p["state"].T
        size = max(real.sum(), 1)
        return loss / size, {k: v / size for k, v in grad.items()}, state

    def train(self, stream: np.ndarray, rate: float = 0.01, texts: int = 512, window: int = 24, least_steps: int = 30):
        """Adam over all of a stream of symbols, cut into parts that are read side by side.

        A short stream has fewer parts than ``texts`` and is read again until
        there were ``least_steps`` steps.
        """
        if not len(stream):
            return
        parts = min(max(len(stream) // (window * least_steps), 8), texts)
        length = -(-len(stream) // parts)
        following = np.full(parts * length, -1, np.int16)
        following[:len(stream)] = stream
        now = np.roll(following, 1)
        now[now < 0] = now[0] = len(self.p["bias"]) - 1
        now, following = (x.reshape(parts, length).T for x in (now, following))
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        t = 0
        while t < least_steps:
            state = np.zeros((parts, self.hidden), np.float32)
            for at in range(0, length, window):
                _, grad, state = self.gradient(now[at:at + window], following[at:at + window], state)
                t += 1
                for k, g in grad.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.p[k] -= rate * mean[k] / (1 - 0.9**t) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)

    def weights(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.p.values()])

    def with_weights(self, weights: np.ndarray) -> GatedNetwork:
        """A network of this shape with other weights."""
        other = GatedNetwork(len(self.p["bias"]), self.hidden)
        ends = np.cumsum([x.size for x in self.p.values()])
        other.p = {k: part.reshape(x.shape).astype(np.float32)
                   for (k, x), part in zip(self.p.items(), np.split(weights, ends[:-1]))}
        return other

    def score(self, symbols: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
        """Log10 probability of every text ``first[i]:first[i + 1]`` with its end."""
        counts = np.diff(first)
        total = np.zeros(len(counts))
        state = np.zeros((len(counts), self.hidden), np.float32)
        last = np.full(len(counts), end)
        for step, active in lockstep(counts + 1):
            new, _ = self.step(last[active], state[active])
            state[active] = new
            inside = step < counts[active]
            truth = np.full(len(active), end)
            truth[inside] = symbols[first[active[inside]] + step]
            total[active] += self.log_shares(new)[np.arange(len(active)), truth]
            last[active] = truth
        return total / np.log(10)


@dataclass
class WordClasses:
    """Class of every word, known or not, from its own fingerprint and its beginnings."""

    table: np.ndarray

    @staticmethod
    def features(words: Words) -> np.ndarray:
        return np.stack([(x >> U64(64 - _BITS)).astype(np.int64)
                         for x in (words.hashes(lower=True), *words.prefixes(3, 5))])

    def of(self, found: np.ndarray) -> np.ndarray:
        """Classes of words given by their features."""
        return sum(self.table[i][column] for i, column in enumerate(found)).argmax(1)

    @classmethod
    def fit(cls, counts: DataFrame, clusters: list[str]) -> WordClasses:
        """Give every word to the cluster of texts that prefers it.

        ``counts`` has ``word``, its ``beginnings`` and how often it is in each
        of the ``clusters``.
        """
        features = F.array(F.shiftrightunsigned("word", 64 - _BITS), F.shiftright("beginnings", _BITS) + (1 << _BITS),
                           F.col("beginnings").bitwiseAND((1 << _BITS) - 1) + (2 << _BITS))
        seen = (counts.select(F.explode(features).alias("feature"), *clusters).groupBy("feature")
                .agg(*(F.sum(c).alias(c) for c in clusters)).toArrow())  # as many rows as the table at most
        table = np.zeros((3 << _BITS, len(clusters)))
        table[np.asarray(seen["feature"])] = np.stack([np.asarray(seen[c]) for c in clusters], 1)
        table = table.reshape(3, 1 << _BITS, -1)
        return cls(np.log((table + 0.1) / (table.sum(1, keepdims=True) + 1)).astype(np.float32))


def summed(rows: DataFrame, measure: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Sum over all tasks of the ``size`` numbers that ``measure`` finds in a task's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(measure(batches), pa.float64())], ["at", "value"])

    found = rows.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[np.asarray(found["at"])] = np.asarray(found["value"])
    return out


def word_bags(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A vector of length one for every text, from the counts of its words; zero without words."""
    doc, n = np.repeat(np.arange(len(words.counts)), words.counts), len(words.counts)
    bags = np.bincount(doc * _BAG + (hashes >> U64(64 - _BITS)).astype(np.int64) % _BAG, minlength=n * _BAG)
    bags = np.sqrt(bags.reshape(n, _BAG), dtype=np.float32)
    return bags / np.maximum(np.linalg.norm(bags, axis=1, keepdims=True), 1e-9)


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(-1, _BAG).astype(np.float32)


def cluster_texts(bags: DataFrame, texts: int, clusters: int, attempts: int = 6, rounds: int = 8) -> np.ndarray:
    """Centres of all ``bags`` by k-means, the best of several starts.

    Only the first centres are drawn from a few texts.
    """
    drawn = bags.where(F.xxhash64("row") / F.lit(2.0**64) + 0.5 <= 1000 / max(texts, 1)).limit(2000).toArrow()
    drawn = np.unique(_vectors(drawn["bag"]), axis=0) if len(drawn) else np.zeros((1, _BAG), np.float32)
    centres = np.stack([drawn[np.random.default_rng(seed).permutation(len(drawn))[:clusters]] for seed in range(attempts)])
    k = centres.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((attempts, k, _BAG + 2))  # with the number of texts and their distance
        for batch in batches:
            points = _vectors(batch.column(0))
            for own, middle in zip(sums, centres):
                away = 1 - 2 * points @ middle.T + (middle**2).sum(1)
                nearest = (away.argmin(1) == np.arange(k)[:, None]).astype(np.float32)
                own[:, :_BAG] += nearest @ points
                own[:, _BAG] += nearest.sum(1)
                own[:, _BAG + 1] += nearest @ away.min(1)
        return sums.ravel()

    for _ in range(rounds):
        sums = summed(bags.select("bag"), assign, attempts * k * (_BAG + 2)).reshape(attempts, k, -1)
        best = sums[:, :, -1].sum(1).argmin()
        moved = sums[:, :, :_BAG] / np.maximum(sums[:, :, _BAG, None], 1)
        centres = np.where(sums[:, :, _BAG, None] > 0, moved, centres).astype(np.float32)
    return centres[best]


def train_network(symbols: DataFrame, network: GatedNetwork, rounds: int = 8) -> GatedNetwork:
    """Train on the ``symbols`` of every text, each in one of the ``rounds``."""
    end = len(network.p["bias"]) - 1
    for turn in range(rounds):
        rate, start = 0.01 * min(1, 2 - 2 * turn / rounds), network

        def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            stream = np.frombuffer(b"".join(x + bytes([end]) for batch in batches for x in batch.column(0).to_pylist()), np.uint8)
            own = start.with_weights(start.weights())
            own.train(stream, rate)
            return np.append(own.weights().astype(float), 1) * len(stream)

        total = summed(symbols.where(F.pmod(F.xxhash64("row"), F.lit(rounds)) == turn).select("symbols"), learn,
                       len(network.weights()) + 1)
        if total[-1]:
            network = network.with_weights(total[:-1] / total[-1])
    return network


def language_scores(docs: DataFrame, train_on: F.Column, classes: int = 6, hidden: int = 16,
                    frequent_words: int = 1 << 16, slice_bytes: int = 1 << 23, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the model and under plain word counts.

    ``train_on`` is a condition on ``docs`` that names the training rows; the
    model learns from all of them. Words are runs without white space, A-Z in
    lower case, then one end per text; null is empty. Returns ``doc_id``,
    ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (counts plus one half over all words) and
    ``score``. Words are told apart by 64-bit fingerprints. There are at most
    250 ``classes``. ``docs`` is read several times.
    """
    spark = docs.sparkSession
    rows = docs.select(row_numbers(docs).alias("row"), F.col(id_column).alias("doc_id"),
                       F.coalesce(train_on, F.lit(False)).alias("trained_on"), F.col(text_column).alias("text"))
    learned = rows.where("trained_on")

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, slice_bytes):
            words = find_words(batch.column(1))
            bags = word_bags(words, words.hashes(lower=True)).astype(np.float16)
            yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in bags], pa.binary())], ["row", "bag"])

    bags = staged(learned.select("row", "text").mapInArrow(bag, "row long, bag binary"), "word-bags")
    texts = bags.count()
    centres = cluster_texts(bags, texts, classes)
    clusters = [f"cluster_{i}" for i in range(len(centres))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, slice_bytes):
            words = find_words(batch.column(0))
            hashes, size = words.hashes(lower=True), len(centres)
            owner = ((centres**2).sum(1) - 2 * word_bags(words, hashes) @ centres.T).argmin(1)
            found, where, same = np.unique(hashes, return_index=True, return_inverse=True)
            times = np.bincount(same * size + np.repeat(owner, words.counts), minlength=len(found) * size).reshape(-1, size)
            short, long = ((x[where] >> U64(64 - _BITS)).astype(np.int64) for x in words.prefixes(3, 5))
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(short << _BITS | long),
                                   *(pa.array(x) for x in times.T)], ["word", "beginnings", *clusters])

    columns = ", ".join(f"{c} long" for c in ("word", "beginnings", *clusters))
    counts = staged(learned.select("text").mapInArrow(count, columns).groupBy("word").agg(
        F.any_value("beginnings").alias("beginnings"), *(F.sum(c).alias(c) for c in clusters))
        .withColumn("times", sum(map(F.col, clusters), F.lit(0))), "word-counts")
    grouping = WordClasses.fit(counts, clusters)
    classes = end = len(clusters)
    shared = spark.sparkContext.broadcast(grouping)  # one fixed-size table

    def class_sizes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sizes = np.zeros((classes, 2))
        for batch in batches:
            word, beginnings, times = map(np.asarray, batch.columns)
            own = shared.value.of(np.stack([(word.view(U64) >> U64(64 - _BITS)).astype(np.int64), beginnings >> _BITS,
                                            beginnings & (1 << _BITS) - 1]))
            sizes += np.stack([np.bincount(own, times, classes), np.bincount(own, minlength=classes)], 1)
        return sizes.ravel()

    totals = summed(counts.select("word", "beginnings", "times"), class_sizes, 2 * classes).reshape(-1, 2)
    # an end is one more distinct word where there is any training text
    all_tokens, all_words = totals[:, 0].sum() + texts, totals[:, 1].sum() + (texts > 0)
    head = counts.select("word", "times").orderBy(F.desc("times"), "word").limit(frequent_words).toArrow()
    keys, logs = np.full(1 << _SLOTS, 0, np.int64), np.zeros(1 << _SLOTS)
    # the most frequent word of a slot comes last and stays; the others are looked up like rare ones
    names = np.asarray(head["word"])[::-1]
    slot = (names.view(U64) >> U64(64 - _SLOTS)).astype(np.int64)
    keys[slot], logs[slot] = names, np.log10(np.asarray(head["times"])[::-1] + 0.5)
    frequent = spark.sparkContext.broadcast((keys, logs))  # one fixed-size table
    unseen = float(np.log10(0.5))
    scale = np.log10(totals[:, 0] + 0.5 * (totals[:, 1] + 1))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = frequent.value
        for batch in slices(batches, 3, slice_bytes):
            words = find_words(batch.column(3))
            group, names = shared.value.of(shared.value.features(words)), words.hashes(lower=True)
            slot = (names >> U64(64 - _SLOTS)).astype(np.int64)
            names = names.view(np.int64)
            known = (keys[slot] == names) & (logs[slot] > 0)
            per_text = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[words.first])
            rare = np.concatenate([[0], np.cumsum(~known)])[words.first].astype(np.int32)
            symbols = pa.Array.from_buffers(pa.binary(), len(words.counts), [
                None, pa.py_buffer(words.first.astype(np.int32)), pa.py_buffer(group.astype(np.uint8))])
            yield pa.record_batch([
                *batch.columns[:3], pa.array(words.counts + 1), pa.array(np.round(per_text(known)).astype(np.int64)),
                pa.array(per_text(np.where(known, logs[slot], unseen))), pa.array(-per_text(scale[group])), symbols,
                pa.ListArray.from_arrays(rare, names[~known])],
                ["row", "doc_id", "trained_on", "n_tokens", "known", "word_logs", "class_logs", "symbols", "rare"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    told = f"row long, doc_id {kind}, trained_on boolean, n_tokens long, known long, word_logs double, class_logs double"
    coded = staged(rows.mapInArrow(look_up, told + ", symbols binary, rare array<long>"), "coded")
    network = GatedNetwork(classes + 1, hidden)
    network.p["bias"] = np.log(np.append(totals[:, 0], texts) + 0.5).astype(np.float32)
    network = train_network(coded.where("trained_on"), network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 7, slice_bytes):
            symbols, first = text_bytes(batch.column(7))
            logs = np.asarray(batch.column(6)) + network.score(symbols, first, end)
            yield pa.record_batch([*batch.columns[:6], pa.array(logs)], batch.schema.names[:7])

    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "times").hint("merge"), "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("times") + 0.5) - unseen).alias("more_logs")))
    word_logs = F.col("word_logs") + F.coalesce("more_logs", F.lit(0.0))
    return coded.drop("rare").mapInArrow(score, told).join(rare, "row", "left").select(
        "doc_id", "trained_on", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(int(all_tokens)).cast("long").alias("train_tokens"),
        (word_logs + float(np.log10(texts + 0.5))
         - F.col("n_tokens") * float(np.log10(all_tokens + 0.5 * (all_words + 1)))).alias("base_score"),
        (word_logs + F.col("class_logs")).alias("score"))
