"""Grouped profiles, shares, ranks and tiles over aggregated rows.

Windows here never partition listing rows: they run on the output of an
aggregation (a handful of segments, months or settlements), where one task
is enough.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.numeric import MEASURE, half_even, mean_of_sum, percent
from kvartal.operators.percentiles import measure_counts, measure_percentiles
from kvartal.operators.keys import keys_match


def counted_values(measure: str) -> Column:
    """Aggregate over measure counts: rows of the group that have a value."""
    known = (F.col("measure") == measure) & F.col("value").isNotNull()
    return F.coalesce(F.sum(F.when(known, F.col("times"))), F.lit(0)).cast("bigint")


def counted_mean(measure: str, scale: int, kind: str = MEASURE) -> Column:
    """Aggregate over measure counts: exact mean of one measure, rounded half-up to ``scale``.

    A value of ``kind`` and its count share the 38 digits of their product.
    """
    value = F.when(F.col("measure") == measure, F.col("value")).cast(kind)
    return mean_of_sum(F.sum(value * F.col("times").cast("decimal(15,0)")), counted_values(measure), scale, kind)


def counted_total(measure: str) -> Column:
    """Aggregate over measure counts: rows of the group, NULL values included."""
    return F.sum(F.when(F.col("measure") == measure, F.col("times"))).cast("bigint")


def segment_profile(df: DataFrame, keys: Sequence[str],
                    keep: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> DataFrame:
    """Time-on-market profile per segment.

    Expects ``price_per_sq`` (integer unit price), ``total_area``, ``rooms``,
    ``balcony``, ``floor``, ``is_studio_apart`` and ``is_with_parks``.
    Columns: keys, total_ads, avg_price_m2, median_price_m2, median_area,
    avg_area, avg_rooms, avg_balcony, avg_floor, studio_share, parks_share.
    Everything comes from one count of values per segment, which ``keep`` may store.
    """
    keys = list(keys)
    flags = ("is_studio_apart", "is_with_parks")
    counts = keep(measure_counts(df, ["price_per_sq", "total_area", "rooms", "balcony", "floor", *flags], keys))
    share = lambda name: percent(F.sum(F.when(F.col("measure") == name, F.col("value") * F.col("times"))),
                                 counted_total(name), 2, factor=1)
    main = counts.groupBy(*keys).agg(
        counted_total("is_studio_apart").alias("total_ads"),
        counted_mean("price_per_sq", 1).alias("avg_price_m2"),
        counted_mean("total_area", 1).alias("avg_area"),
        counted_mean("rooms", 1).alias("avg_rooms"),
        counted_mean("balcony", 1).alias("avg_balcony"),
        counted_mean("floor", 1).alias("avg_floor"),
        share("is_studio_apart").alias("studio_share"),
        share("is_with_parks").alias("parks_share"))
    medians = measure_percentiles(counts, {"median_price_m2": ("price_per_sq", 0.5), "median_area": ("total_area", 0.5)},
                                  keys, interpolate=True)
    return join_on_keys(main, medians, keys).select(
        *keys, "total_ads", "avg_price_m2",
        half_even("median_price_m2").alias("median_price_m2"),
        half_even("median_area").alias("median_area"),
        "avg_area", "avg_rooms", "avg_balcony", "avg_floor", "studio_share", "parks_share")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "left") -> DataFrame:
    """Join two aggregates on their group keys, NULL matching NULL.

    Both sides are per-group aggregates; the keys of the left side are kept.
    """
    keys = list(keys)
    if not keys:
        return left.join(right, F.lit(True), how)
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    joined = left.join(renamed, keys_match(left, renamed, keys, [f"_rk_{k}" for k in keys]), how)
    if how == "full":
        fixed = [F.coalesce(F.col(k), F.col(f"_rk_{k}")).alias(k) for k in keys]
        rest = [c for c in joined.columns if c not in keys and not c.startswith("_rk_")]
        return joined.select(*fixed, *rest)
    return joined.drop(*[f"_rk_{k}" for k in keys])


def share_of_total(df: DataFrame, count: str, name: str, scale: int = 1,
                   total: Column | None = None) -> DataFrame:
    """Add ``name`` = 100 * count / (sum of count over all rows), half-up."""
    whole = total if total is not None else F.sum(count).over(Window.partitionBy())
    return df.withColumn(name, percent(F.col(count), whole, scale))


def rank_desc(measure: str) -> Column:
    """Rank by ``measure`` descending; ties share a rank and leave a gap."""
    return F.rank().over(Window.orderBy(F.desc(measure))).cast("bigint")


def tiles(measure: str, tie_breaker: str, n: int) -> Column:
    """``n`` near-equal consecutive tiles by ``measure`` descending, larger tiles
    first; ties broken by ``tie_breaker`` ascending with NULL last."""
    order = Window.orderBy(F.desc(measure), F.asc_nulls_last(tie_breaker))
    return F.ntile(n).over(order).cast("bigint")
