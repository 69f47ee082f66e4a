"""Ranks of counted values within large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.operators.keys import keys_match
from kvartal.operators.percentiles import value_range


def range_starts(counts: DataFrame, value: str, weight: str, keys: Sequence[str]) -> DataFrame:
    """Rows of a group below each value range, ``_below``, and in all, ``group_rows``."""
    until_here = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.groupBy(*keys, value_range(F.col(value)).alias("_range")).agg(F.sum(weight).alias("_in"))
            .select(*[F.col(k).alias(f"_t{i}") for i, k in enumerate([*keys, "_range"])],
                    (F.sum("_in").over(until_here) - F.col("_in")).alias("_below"),
                    F.sum("_in").over(Window.partitionBy(*keys)).alias("group_rows")))


def mean_ranks(counts: DataFrame, value: str, weight: str, keys: Sequence[str], sums: Sequence[str] = (),
               starts: DataFrame | None = None) -> DataFrame:
    """Rank of every distinct value in its group; equal values share the mean of their ranks.

    Each row of ``counts`` stands for ``weight`` rows of its group and value; a
    NULL value must have no weight. Returns ``keys..., value, weight, sums...,
    mean_rank, group_rows``, where ``weight`` and the columns ``sums`` are added
    up per value. Running totals over fixed value ranges tell where a range
    starts, so a task only sorts the distinct values of one range of one group.

    There must be few groups: each has a bounded number of ranges, so their
    starts stay small for any number of rows and are broadcast. ``starts`` gives
    them where :func:`range_starts` can take them from an earlier form of ``counts``.
    """
    keys = list(keys)
    values = counts.groupBy(*keys, value).agg(*[F.sum(c).alias(c) for c in (weight, *sums)])
    if starts is None:
        starts = range_starts(values, value, weight, keys)
    values = values.withColumn("_range", value_range(F.col(value)))
    names = [*keys, "_range"]
    placed = values.join(F.broadcast(starts), keys_match(values, starts, names, [f"_t{i}" for i in range(len(names))]))
    until_here = Window.partitionBy(*names).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("_upto", F.col("_below") + F.sum(weight).over(until_here)).select(
        *keys, value, weight, *sums, (F.col("_upto") - (F.col(weight) - 1) / 2).alias("mean_rank"), "group_rows")
