"""Mix sources to target weights along a curriculum.

Every source gets a share of the training tokens and a schedule that says how
its share moves while training goes on. The words of a source form a stream in
pseudo-random document order. A word's place in that stream, put through the
inverse of the schedule's integral, is its position in training.

Streams are never walked in one task: documents fall into about sqrt(n) bins
per source, and running sums over bin totals give every bin its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.staging import row_numbers, staged

WORD = r"[^\x20\x09-\x0D]+"

# weights dealt to the sources in order of their names, and for each the relative
# share at the start and at the end of training
WEIGHTS = (5.0, 2.0, 1.0)
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, schedules=SCHEDULES,
                   epochs: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Words to take from every source, given (source, source_size).

    All targets add up to ``epochs`` times all words, split by weight. No source
    gives more than ``max_repeats`` times its words; what is cut off goes to the
    others by weight. Sorted by cap over weight, the capped sources come first,
    so running sums find the common level without iteration. One row per
    source: windows over this table are small.
    """
    if not epochs <= max_repeats:
        raise ValueError("epochs must not exceed max_repeats")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("_turn") + 1).cast("int"))
    everything = Window.partitionBy(F.lit(0))
    rising = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    table = (sizes.withColumn("_turn", turn)
             .withColumns({"weight": pick(weights), "_cap": F.col("source_size") * F.lit(max_repeats),
                           "_from": pick([s for s, _ in schedules]), "_to": pick([e for _, e in schedules])})
             .withColumn("_ratio", F.col("_cap") / F.col("weight"))
             .withColumn("_level",
                         (F.sum("source_size").over(everything) * F.lit(epochs)
                          - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                         / (F.sum("weight").over(everything)
                            - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
             .withColumn("_rank", F.row_number().over(rising)))
    level = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_rank", "_level"))).over(everything)
    return table.select(
        "source", "source_size", "_from", "_to",
        F.least(F.col("_cap"), F.coalesce(level["_level"], F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _position(share: Column) -> Column:
    """Progress at which a linear schedule has used ``share`` of its tokens."""
    start, end = F.col("_from"), F.col("_to")
    slope = end - start
    return F.when(slope == 0, share).otherwise(
        (F.sqrt(start * start + slope * (start + end) * share) - start) / slope)


def mix_sources(docs: DataFrame, weights=WEIGHTS, schedules=SCHEDULES, epochs: float = 1.5,
                max_repeats: float = 2.0, seed: int = 17, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Decide how many words of each document training takes, and when.

    Returns one row per input row, sorted by training position: ``row`` (its
    place in ``docs``), ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source), ``taken`` (words taken, repeats
    counted) and ``positions`` (progress from 0 to 1 at which each reading of
    the document starts; empty if there is none). Null sources
    form one source; documents without words take nothing. The same rows give
    the same mix again, in whatever order they are read: ties follow the id,
    and equal rows are interchangeable.
    """
    rows = staged(docs.select(row_numbers(docs).alias("row"), F.col(id_column).alias("doc_id"),
                              F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")), "sizes")
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    bins = max(1, int(rows.count() ** 0.5))
    dealt = rows.withColumns({"_order": order, "_key": F.coalesce("source", F.lit("")),
                              "_none": F.col("source").isNull()})
    # the bin is the leading part of the order, so bins follow each other in the stream
    dealt = dealt.withColumn("_bin", F.floor((F.col("_order") / F.lit(2.0 ** 64) + 0.5) * bins))
    totals = dealt.groupBy("_key", "_none", "_bin").agg(F.sum("size").alias("_words"))
    stream = Window.partitionBy("_key", "_none").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_key", "_none", "_bin",
                           F.coalesce(F.sum("_words").over(stream), F.lit(0)).alias("_bin_start"))
    sizes = totals.groupBy("_key", "_none").agg(F.sum("_words").alias("source_size")).select(
        F.when(~F.col("_none"), F.col("_key")).alias("source"), "source_size")
    targets = source_targets(sizes, weights, schedules, epochs, max_repeats).select(
        F.coalesce("source", F.lit("")).alias("_key"), F.col("source").isNull().alias("_none"),
        "source_size", "target", "_from", "_to")
    plan = starts.join(targets, ["_key", "_none"])

    inside = (Window.partitionBy("_key", "_none", "_bin").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(plan, ["_key", "_none", "_bin"])
              .withColumn("_start", F.col("_bin_start") + F.col("_inside")))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_start")))
    readings = F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    start = lambda n: _position(F.least(F.lit(1.0), (F.col("_start") + n * F.col("source_size")) / F.col("target")))
    return (placed.withColumn("taken", taken.cast("long"))
            .withColumn("positions", F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0), readings - 1), start))
                        .otherwise(F.array().cast("array<double>")))
            .select("row", "doc_id", "source", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))
