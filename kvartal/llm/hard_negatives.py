"""Hard negatives: rows of another label that score close to an anchor's positives.

Anchors are clustered. For a cluster, the score of a row with any member is at
most the row's length times the cosine of the smallest angle that the cluster's
width leaves between them. A list of rows is sorted once by this bound, for all
members; each member walks it and stops where the bound certifies that nothing
better can follow.

Components are whole numbers, so scores are exact. Two walks are needed: the
first finds the positives of every anchor, the second searches below each of
them. A bounded sample of rows is walked first and yields scores that any later
row must reach, so that hopeless rows never enter a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.nearest import k_means, top_rows
from kvartal.llm.staging import staged

CHUNK = 1024  # rows of a list that members look at before they ask whether to stop
LARGEST = 2**53  # doubles hold all whole numbers below it


@dataclass
class Members:
    """Anchors of one cluster. Each has slots that collect its ``k`` best rows with a score from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # anchors x slots; rises as better rows are found
    high: np.ndarray
    same_label: bool
    k: int

    def __post_init__(self):
        self.low, self.found = self.low.copy(), [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]

    def look_at(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, active: np.ndarray) -> None:
        """Offer some rows to the ``active`` members."""
        scores = self.vectors[active] @ vectors.T
        allowed = (self.labels[active, None] == labels) == self.same_label
        allowed &= self.ids[active, None] != ids
        slots = self.low.shape[1]
        parts = [self.found]
        for slot in range(slots):
            fits = allowed & (scores >= self.low[active, slot, None]) & (scores <= self.high[active, slot, None])
            at, of = np.nonzero(fits)
            parts.append([active[at] * slots + slot, ids[of], scores[at, of]])
        if sum(len(part[0]) for part in parts[1:]):
            place, row, score = map(np.concatenate, zip(*parts))
            place, row, score = top_rows(place, row, score, row, self.k)
            self.found = [place, row, score]
            full = np.flatnonzero(np.bincount(place, minlength=self.low.size) == self.k)
            last = np.searchsorted(place, full, "right") - 1
            self.low.reshape(-1)[full] = np.maximum(self.low.reshape(-1)[full], score[last])

    def walk(self, bounds: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Walk a list sorted by falling ``bounds``; members leave it when no later row can matter."""
        for start in range(0, len(ids), CHUNK):
            active = np.flatnonzero(self.low.min(1) <= bounds[start])
            if not len(active):
                return
            part = slice(start, start + CHUNK)
            self.look_at(ids[part], labels[part], vectors[part], active)

    def result(self) -> pa.RecordBatch:
        place, row, score = self.found
        slots = self.low.shape[1]
        return pa.record_batch([pa.array(self.ids[place // slots]), pa.array((place % slots).astype(np.int32)), pa.array(row),
                                pa.array(score.astype(np.int64))], ["anchor_id", "slot", "id", "score"])


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of whole numbers from a column of arrays."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def cosines(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cosine of every vector with every unit centre; a zero vector has 1."""
    length = np.sqrt((vectors**2).sum(1))
    return np.where(length[:, None] > 0, np.clip(vectors @ centres.T / np.maximum(length, 1e-300)[:, None], -1, 1), 1.0)


def score_bounds(vectors: np.ndarray, centres: np.ndarray, widths: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """Highest score that a row can have with a member of each cluster."""
    angle = np.maximum(0, np.arccos(cosines(vectors, centres)) - widths - 1e-6)
    length = np.sqrt((vectors**2).sum(1))[:, None] * longest
    # on the far side a short member scores highest, at most zero
    return length * np.maximum(np.cos(angle), 0) + 1e-6 * (1 + length)


def clustered(anchors: DataFrame, count: int, per_cluster: int, sample_rows: int) -> tuple[DataFrame, np.ndarray]:
    """Add ``cluster`` to anchors; the centres come from a bounded sample of them."""
    share = min(1.0, sample_rows / count)
    sample = anchors.where(F.xxhash64("id", F.lit(5)) / F.lit(2.0**64) + 0.5 <= share).limit(2 * sample_rows).toArrow()
    sample = sample if len(sample) else anchors.limit(1).toArrow()
    points = matrix(sample["vector"].combine_chunks())
    points = points / np.maximum(np.sqrt((points**2).sum(1)), 1e-300)[:, None]
    # a sampled anchor stands for others; more clusters than an eighth of the sample would be empty guesses
    centres, _ = k_means(points, max(1, min(count // per_cluster, len(points) // 8)), np.random.default_rng(11))
    centres /= np.maximum(np.sqrt((centres**2).sum(1)), 1e-300)[:, None]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = cosines(matrix(batch.column(2)), centres)
                yield pa.record_batch([*batch.columns, pa.array(near.argmax(1)), pa.array(np.arccos(near.max(1)))],
                                      [*batch.schema.names, "cluster", "angle"])

    return anchors.mapInArrow(assign, "id long, label int, vector array<long>, cluster long, angle double"), centres


def members(rows: pa.RecordBatch, same_label: bool, k: int) -> Members:
    return Members(np.asarray(rows.column("id")), np.asarray(rows.column("label")), matrix(rows.column("vector")),
                   matrix(rows.column("low")), matrix(rows.column("high")), same_label, k)


def best_in_slots(rows: DataFrame, anchors: DataFrame, centres: np.ndarray, sample: tuple[np.ndarray, ...], same_label: bool,
                  k: int, block_rows: int, shard_rows: int) -> DataFrame:
    """The ``k`` best rows for every slot of every anchor: ``anchor_id``, ``slot``, ``id``, ``score``.

    ``anchors`` has ``low`` and ``high``, an array each with a score for every
    slot. Members of a cluster are taken in blocks of about ``block_rows``, and
    lists in shards of about ``shard_rows``, so a task's share is bounded.
    """
    known = rows.sparkSession.sparkContext.broadcast(sample)

    def raised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Raise ``low`` to what the sample offers."""
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                block = members(part, same_label, k)
                block.walk(np.full(len(known.value[0]), np.inf), *known.value)
                offsets = np.arange(part.num_rows + 1, dtype=np.int32) * block.low.shape[1]
                low = pa.ListArray.from_arrays(offsets, block.low.reshape(-1))
                yield part.set_column(part.schema.get_field_index("low"), "low", low)

    anchors = staged(anchors.mapInArrow(raised, anchors.schema), "anchors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # a row for every cluster, and there are no more clusters than sampled anchors
    clusters = anchors.groupBy("cluster").agg(F.count("*"), F.max("angle"), F.max(length), F.min(F.array_min("low"))).toPandas()
    if clusters.empty:
        return rows.sparkSession.createDataFrame([], "anchor_id long, slot int, id long, score long, rank int")
    numbers, sizes, widths, longest, least = (clusters[name].to_numpy() for name in clusters)
    blocks = -(-sizes // block_rows)
    shards = max(1, rows.count() // shard_rows)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put rows on the list of every cluster where they may reach some member's ``low``."""
        for batch in batches:
            if batch.num_rows:
                bounds = score_bounds(matrix(batch.column("vector")), centres[numbers], widths, longest)
                for i, block in ((i, block) for i in range(len(numbers)) for block in range(blocks[i])):
                    of = np.flatnonzero(bounds[:, i] >= least[i])
                    number = lambda value: pa.array(np.full(len(of), value, np.int64))
                    yield pa.record_batch([number(numbers[i]), number(block), pa.array(bounds[of, i]), *batch.take(pa.array(of)).columns],
                                          ["cluster", "block", "bound", *batch.schema.names])

    listed = rows.mapInArrow(lists, "cluster long, block long, bound double, id long, label int, vector array<long>").withColumn(
        "shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)))
    of_cluster = F.create_map(*[F.lit(int(x)) for pair in zip(numbers, blocks) for x in pair])
    asking = anchors.drop("angle").withColumns({
        "block": F.pmod(F.xxhash64("id"), of_cluster[F.col("cluster")]), "bound": F.lit(float("inf")),
        "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})
    keys = ["cluster", "block", "shard"]
    # every group starts with its members, then comes the list
    met = listed.unionByName(asking, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(
        *keys, F.desc("bound"), F.col("low").isNull())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, asked, block = None, [], None
        for batch in batches:
            places = np.stack([np.asarray(batch.column(key)) for key in keys])
            starts = np.flatnonzero(np.r_[True, (places[:, 1:] != places[:, :-1]).any(0)][:batch.num_rows])
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                if here != tuple(places[:, start]):
                    if block:
                        yield block.result()
                    here, asked, block = tuple(places[:, start]), [], None
                part = batch.slice(start, stop - start)
                first = part.num_rows - part.column("low").null_count
                if first:
                    asked.append(part.slice(0, first))
                if first < part.num_rows:
                    block = block or members(pa.Table.from_batches(asked).combine_chunks().to_batches()[0], same_label, k)
                    rest = part.slice(first)
                    block.walk(np.asarray(rest.column("bound")), np.asarray(rest.column("id")),
                               np.asarray(rest.column("label")), matrix(rest.column("vector")))
        if block:
            yield block.result()

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (met.mapInArrow(search, "anchor_id long, slot int, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256, anchors_per_cluster: int = 256,
                        sample_rows: int = 4096, block_rows: int = 1024, shard_rows: int = 1 << 20,
                        id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label") -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a band below the positive's score.

    Components are scaled and rounded down to whole numbers; a score is their
    inner product with the anchor. Positives are the ``positives`` best rows of
    the anchor's label. A negative's score lies between ``low_percent`` and
    ``high_percent`` of the positive's. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    Ties go to the smaller id; a positive without negatives has no row.

    Rows with a null id, label or component, a null vector or one that is not
    finite take no part; zero vectors do. Rows repeated with an anchor's id are
    never its partners. All vectors must have one dimension, and scores must
    stay below 2**53. ``sample_rows`` bounds what is gathered for clusters and
    first scores; results don't depend on it. Other columns are ignored.
    """
    result = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark = vectors.sparkSession
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite, F.lit(False)) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
    rows = staged(vectors.where(usable).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "whole-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, count, longest, least, most = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(square), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not count:
        return spark.createDataFrame([], result)
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} components")
    if longest >= LARGEST:
        raise ValueError("components are too large for exact scores")

    candidates = rows.drop("is_anchor")
    sample = candidates.where(F.xxhash64("id", F.lit(3)) / F.lit(2.0**64) + 0.5 <= min(1.0, sample_rows / size)).limit(
        2 * sample_rows).toArrow().combine_chunks()
    known = (np.asarray(sample["id"]), np.asarray(sample["label"]),
             matrix(sample["vector"].combine_chunks()) if len(sample) else np.zeros((0, most)))
    anchors, centres = clustered(rows.where("is_anchor").drop("is_anchor"), count, anchors_per_cluster, sample_rows)
    infinite = float("inf")
    limit = lambda value: F.array(F.lit(value))
    sizes = (block_rows, shard_rows)
    anchors = staged(anchors.withColumns({"low": limit(-infinite), "high": limit(infinite)}), "anchors")
    nearest = staged(best_in_slots(candidates, anchors, centres, known, True, positives, *sizes), "positives")

    # a slot for every positive, in order of rank; those that an anchor lacks accept no score
    share = lambda score, percent: (score * percent - F.pmod(score * percent, F.lit(100))) / 100
    low, high = -share(-F.col("score"), low_percent), share(F.col("score"), high_percent)
    bands = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(
        F.struct("rank", F.when(low <= high, low).otherwise(infinite).alias("low"), high.alias("high")))).alias("bands"))
    slots = lambda name, missing: F.concat(F.col("bands")[name], F.array_repeat(F.lit(missing), positives - F.size("bands")))
    anchors = anchors.drop("low", "high").join(bands, "id").withColumns(
        {"low": slots("low", infinite), "high": slots("high", -infinite)}).drop("bands")
    found = best_in_slots(candidates, anchors, centres, known, False, negatives, *sizes)
    partners = nearest.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                              F.col("score").alias("positive_score"))
    return found.join(partners, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
