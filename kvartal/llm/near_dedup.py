"""Near duplicates by fast similarity sketching, banding and exact verification.

A sketch has a fixed number of coordinates. Each round throws all shingles of a
text into hashed bins and a coordinate keeps the smallest value of the first
round that reached it; should some stay empty for as many rounds as there are
coordinates, further rounds fill them one by one. So every coordinate is filled
after few passes, and the share of equal coordinates concentrates around the
Jaccard similarity.

Texts that agree in a band of coordinates share a bucket. Buckets are not
expanded into all pairs: everyone is compared with the bucket's hub, the text
that shares most buckets with others, and small buckets also among themselves.
Where a large bucket's texts are still in several components, they are compared
in blocks, so links that miss the hub are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.components import connected_components
from kvartal.llm.exact_dedup import elect
from kvartal.llm.staging import row_numbers, staged
from kvartal.llm.substring_dedup import sequence_hashes
from kvartal.llm.words import U64, find_words, mix, slices

SHINGLE = 5
BANDS, BAND_ROWS = 42, 6
COORDINATES = BANDS * BAND_ROWS
SMALL_BUCKET = 8
BLOCK = 256
BLOCK_SHINGLES = 1 << 17


def lowest_count(least: float) -> float:
    """Equal coordinates that a pair of similarity ``least`` falls short of once in ten thousand times."""
    return (least - 3.7 * (least * (1 - least) / COORDINATES) ** 0.5) * COORDINATES


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of every text, sorted, and where each text's begin."""
    words = find_words(texts)
    hashes, counts = words.hashes(lower=True), words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(hashes))
    whole = starts + SHINGLE <= words.first[text + 1]
    parts, owners = [sequence_hashes(hashes, starts[whole], SHINGLE)], [text[whole]]
    for length in range(1, SHINGLE):  # a shorter text is one shingle
        short = np.flatnonzero(counts == length)
        parts.append(sequence_hashes(hashes, words.first[short], length) + U64(length))
        owners.append(short)
    found, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1))


def sketches(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Similarity sketch of every set ``found[first[i]:first[i + 1]]``; an empty set has no filled coordinate."""
    empty, size = U64(2**64 - 1), COORDINATES
    out = np.full((len(first) - 1, size), empty)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for turn in range(2 * size):
        if not len(found):
            break
        value = mix(found + mix(np.array([turn + 1], U64)))
        place = ((value >> U64(40)) % U64(size)).astype(np.int64) if turn < size else turn - size
        # later rounds have larger values, so they only fill what is empty
        np.minimum.at(out.reshape(-1), owner * size + place, (value & U64((1 << 40) - 1)) | U64(turn << 40))
        open_sets = (out == empty).any(1)
        if not open_sets.all():
            going = open_sets[owner]
            found, owner = found[going], owner[going]
    return out


def sketched(docs: DataFrame, slice_bytes: int = 1 << 23) -> DataFrame:
    """Per (``row``, ``text``): set size, a digest of the set, band keys and one byte per coordinate."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, slice_bytes):
            found, first = shingle_sets(batch.column(1))
            table, sizes = sketches(found, first), np.diff(first)
            total = lambda x: np.diff(np.concatenate([np.zeros(1, U64), np.cumsum(x, dtype=U64)])[first])
            digest = np.stack([total(mix(found)), total(mix(found ^ U64(0x5DEECE66D)))], 1)
            bands = sequence_hashes(table.reshape(-1), np.arange(len(sizes) * BANDS) * BAND_ROWS, BAND_ROWS)
            bands = mix(bands + np.tile(np.arange(BANDS, dtype=U64), len(sizes)))
            yield pa.record_batch([
                batch.column(0), pa.array(sizes), pa.array([x.tobytes() for x in digest], pa.binary()),
                pa.ListArray.from_arrays((np.arange(len(sizes) + 1) * BANDS).astype(np.int32), bands.view(np.int64)),
                pa.array([x.tobytes() for x in table.astype(np.uint8)], pa.binary())],
                ["row", "size", "digest", "bands", "sketch"])

    return docs.mapInArrow(emit, "row long, size long, digest binary, bands array<long>, sketch binary")


def shingled(texts: DataFrame) -> DataFrame:
    """Sorted shingle fingerprints of (``row``, ``text``), eight bytes each."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 21):
            found, first = shingle_sets(batch.column(1))
            sets = pa.array([found[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.record_batch([batch.column(0), sets], ["row", "shingles"])

    return texts.mapInArrow(emit, "row long, shingles binary")


def alike(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Keep pairs (``a``, ``b``) whose set sizes and sketches allow a similarity of ``least``."""
    bar = lowest_count(least)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, COORDINATES)
                              for i in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((one == other).sum(1) >= bar))

    side = lambda name: nodes.select(F.col("row").alias(name), F.col("size").alias(f"{name}_size"),
                                     F.col("sketch").alias(f"{name}_sketch"))
    fitting = F.least("a_size", "b_size") >= least * F.greatest("a_size", "b_size")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(fitting).select(
        "a", "b", "a_sketch", "b_sketch").mapInArrow(estimate, "a long, b long")


def verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have ``percent`` of their union in common."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, 2, 1 << 22), 3, 1 << 22):
            (one, starts), (other, others) = shingle_sets(batch.column(2)), shingle_sets(batch.column(3))
            good = []
            for a, b, c, d in zip(starts, starts[1:], others, others[1:]):
                common = len(np.intersect1d(one[a:b], other[c:d], assume_unique=True))
                good.append(100 * common >= percent * (b - a + d - c - common))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    side = lambda name: docs.select(F.col("row").alias(name), F.col("text").alias(f"{name}_text"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text").mapInArrow(
        check, "a long, b long")


def candidates(buckets: DataFrame) -> DataFrame:
    """Pairs to compare: everyone with the hub of each bucket, and small buckets in full.

    ``buckets`` has a row per ``key`` and member ``row``, with the bucket's ``members``.
    """
    weight = buckets.groupBy("row").agg(F.sum("members").alias("weight"))
    weighed = buckets.join(weight, "row")
    hubs = weighed.groupBy("key").agg(F.max(F.struct("weight", "row"))["row"].alias("hub"))
    stars = buckets.join(hubs.hint("merge"), "key").select(F.col("hub").alias("a"), F.col("row").alias("b"))
    small = buckets.where(F.col("members").between(3, SMALL_BUCKET)).groupBy("key").agg(F.collect_list("row").alias("rows"))
    pairs = small.select("rows", F.explode("rows").alias("a")).select("a", F.explode("rows").alias("b"))
    return stars.union(pairs).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


@dataclass
class Block:
    """Some texts of a bucket: their rows, components, set sizes, sketches and shingles."""

    rows: np.ndarray
    components: np.ndarray
    sizes: np.ndarray
    sketches: np.ndarray
    shingles: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.StructArray) -> Block:
        numbers = [np.array(texts.field(i)) for i in range(3)]
        sketch = np.frombuffer(b"".join(texts.field(3).to_pylist()), np.uint8).reshape(len(texts), -1)
        return cls(*numbers, sketch, [np.frombuffer(x, U64) for x in texts.field(4).to_pylist()])

    def move(self, component: int, into: int) -> None:
        self.components[self.components == component] = into


def joining_links(one: Block, other: Block, percent: int) -> Iterator[tuple[int, int, int, int]]:
    """Links between texts of different components that join these: both rows and both components.

    Once two components are joined, their other pairs are not compared.
    """
    bar = lowest_count(percent / 100)
    for i, shingles in enumerate(one.shingles):
        small, large = np.minimum(one.sizes[i], other.sizes), np.maximum(one.sizes[i], other.sizes)
        fits = np.flatnonzero((one.components[i] != other.components) & (100 * small >= percent * large))
        fits = fits[(one.sketches[i] == other.sketches[fits]).sum(1) >= bar]
        if not len(fits):
            continue
        theirs = np.concatenate([other.shingles[j] for j in fits])
        known = shingles[np.minimum(np.searchsorted(shingles, theirs), len(shingles) - 1)] == theirs
        common = np.add.reduceat(known.astype(np.int64), np.append(0, np.cumsum(other.sizes[fits])[:-1]))
        for j in fits[100 * common >= percent * (one.sizes[i] + other.sizes[fits] - common)]:
            low, high = sorted((int(one.components[i]), int(other.components[j])))
            if low != high:
                one.move(high, low)
                other.move(high, low)
                yield int(one.rows[i]), int(other.rows[j]), low, high


def across_components(buckets: DataFrame, groups: DataFrame, nodes: DataFrame, texts: DataFrame,
                      percent: int) -> DataFrame:
    """Links within large buckets between texts that are still in different components.

    Blocks of a bucket's texts meet each other in tasks of their own. They bring
    their shingles along, so pairs are verified on the spot, and only links that
    join two components leave: texts just below the threshold abound there.
    """
    large = buckets.where(F.col("members") > SMALL_BUCKET).join(
        groups.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    mixed = large.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("key")
    apart = staged(large.join(mixed.hint("merge"), "key"), "apart")
    sets = staged(shingled(texts.join(apart.select("row").distinct(), "row", "left_semi")), "shingles")
    marked = apart.join(nodes.select("row", "size", "sketch"), "row")
    parts = marked.groupBy("key").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).alias("parts"))
    blocks = staged(marked.join(parts.hint("merge"), "key").join(sets, "row")
                    .groupBy("key", F.pmod(F.xxhash64("row"), "parts").alias("block")).agg(
        F.collect_list(F.struct("row", "component", "size", "sketch", "shingles")).alias("texts")), "blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, int] = {}

        def current(component: int) -> int:
            while component in joined:
                component = joined[component]
            return component

        for batch in batches:
            links = []
            for texts, others in zip(batch.column(0), batch.column(1)):
                one, other = Block.of(texts.values), Block.of(others.values)
                for block in (one, other):
                    block.components = np.array([current(x) for x in block.components.tolist()])
                for a, b, low, high in joining_links(one, other, percent):
                    joined[high] = low
                    links.append((min(a, b), max(a, b)))
            if links:
                yield pa.record_batch([*map(pa.array, zip(*links))], ["a", "b"])

    other = blocks.select("key", F.col("block").alias("other"), F.col("texts").alias("others"))
    return blocks.join(other, "key").where("block <= other").select("texts", "others").mapInArrow(
        compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` or more.

    A text's set holds its distinct shingles of five words, A-Z in lower case; a
    shorter text is one shingle. Returns per row ``row`` (its place in
    ``docs``), ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, a null id only where there is no other) and ``kept``,
    true for one row of each component. Texts without words are linked with
    nothing. Equal sets, repeated rows included, always meet; a pair at exactly
    75 percent is found with a probability of 0.9997, more similar ones nearly
    always. ``docs`` is read several times and must give its rows in the same
    order, as a stored table does.
    """
    numbered = docs.select(row_numbers(docs).alias("row"), F.col(id_column).alias("doc_id"),
                           F.col(text_column).alias("text"))
    texts = numbered.select("row", "text")
    sets = staged(sketched(texts), "sketches")
    same = staged(elect(sets.where("size > 0").select("row", "size", "digest"), "digest", F.struct("row"))
                  .select("row", "size", F.col("winner.row").alias("node")), "equal-sets")
    nodes = staged(sets.join(same.where("row = node").select("row"), "row"), "distinct-sets")

    keys = nodes.select("row", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = staged(keys.join(shared.hint("merge"), "key"), "buckets")
    found = staged(alike(candidates(buckets), nodes, percent / 100), "candidates")
    links = staged(verified(found, texts, percent), "verified")
    groups = staged(connected_components(links), "components")
    links = links.union(staged(across_components(buckets, groups, nodes, texts, percent), "links-across"))
    groups = staged(connected_components(links), "components")

    member = same.join(groups, "node", "left").select("row", "size", F.coalesce("component", "node").alias("component"))
    rows = numbered.select("row", "doc_id").join(member, "row", "left").withColumn("component", F.coalesce("component", "row"))
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    return elect(staged(rows, "grouped"), "component", first).select(
        "row", "doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"),
        F.col("winner.doc_id").alias("component_id"), (F.col("row") == F.col("winner.row")).alias("kept"))
