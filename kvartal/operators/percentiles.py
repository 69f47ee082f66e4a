"""Exact percentiles, grouped or global, from counted values.

Two definitions are used throughout:

* discrete: the value at one-based position ``ceil(p * n)`` of the ``n``
  sorted non-NULL values (an observed value);
* interpolated: position ``h = p * (n - 1)`` counting from zero, linear
  between the neighbours at ``floor(h)`` and ``floor(h) + 1``.

Ranks are computed in decimal arithmetic, so ``p = 0.07`` with ``n = 100``
is rank 7, not 8. Interpolation is done in decimals as well, so a median
of 45.35 and 45.65 is exactly 45.5 and rounds as a tie.

Rows are first counted per value, which combines in the scan tasks; only the
counts go on. Values fall into fixed ranges, each about 0.4 % wide. Running
totals over a group's ranges tell which range holds a wanted rank, and
running totals over the values of that range alone find it. So no task holds
a group, however large, and every size takes the same lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.operators.keys import keys_match

# interpolation happens in this decimal type
INTERP = "decimal(38,16)"
# ranges per factor of e
RANGES = 256


def value_range(v: Column) -> Column:
    """Number of the range that holds ``v``; never falls as ``v`` rises."""
    v = v.cast("double")
    return F.when(F.isnan(v), F.lit(2**31)).otherwise(
        (F.signum(v) * F.floor(F.ln(1 + F.abs(v)) * RANGES)).cast("bigint"))


def _wanted_ranks(probs: Sequence[float], interpolate: bool, groups: str) -> Column:
    """The ranks on both sides of every percentile, for those of the ``groups`` of ``_n`` values each."""
    entries = []
    for p in probs:
        exact = f"CAST({Decimal(repr(float(p))):f} AS DECIMAL(12,10))"
        h = f"({exact} * (_n - 1) + 1)" if interpolate else f"greatest(ceil({exact} * _n), 1)"
        entries += [f"named_struct('p', {float(p)!r}D, 'upper', {upper}, 'rank', CAST({side}({h}) AS BIGINT), "
                    f"'part', CAST({h} - floor({h}) AS DECIMAL(12,10)))"
                    for upper, side in (("false", "floor"), ("true", "ceil"))]
    return F.expr(f"CASE WHEN {groups} THEN array({', '.join(entries)}) END")


def _between(ranks: Column, below: Column, upto: Column) -> Column:
    return F.filter(ranks, lambda x: (x["rank"] > below) & (x["rank"] <= upto))


def _ranked_values(counts: DataFrame, keys: list[str], probs: Sequence[float], interpolate: bool, few: bool = False,
                   groups: str = "true", few_groups: bool = False) -> DataFrame:
    """Values at the wanted ranks: ``keys..., _v, _n, p, upper, rank, part``.

    ``counts`` has ``keys..., _v, _c``; ``groups`` is a condition on the keys.
    With ``few_groups`` it may hold a value of a group in several rows.
    """
    # NULL values count nothing; a filter would keep the plan from sharing the counts with its caller
    counts = counts.withColumn("_c", F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0))
    group = Window.partitionBy(*keys)
    running = lambda order: order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if few:
        placed = counts.select("*", F.sum("_c").over(running(group.orderBy("_v"))).alias("_upto"),
                               F.sum("_c").over(group).alias("_n"))
        ranks = _wanted_ranks(probs, interpolate, groups)
    else:
        counts = counts.withColumn("_range", value_range(F.col("_v")))
        ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_in"))
                  .select("*", F.sum("_in").over(running(group.orderBy("_range"))).alias("_upto"),
                          F.sum("_in").over(group).alias("_n")))
        below = F.col("_upto") - F.col("_in")
        names = [*keys, "_range"]
        theirs = [f"_t{i}" for i in range(len(names))]
        targets = ranges.select(*[F.col(k).alias(t) for k, t in zip(names, theirs)], "_n", below.alias("_below"), _between(
            _wanted_ranks(probs, interpolate, groups), below, F.col("_upto")).alias("_ranks")).where(F.size("_ranks") > 0)
        if few_groups:
            # only counts of the wanted ranges are left to shuffle, and to add up
            targets = F.broadcast(targets)
        inside = counts.join(targets, keys_match(counts, targets, names, theirs))
        if few_groups:
            inside = inside.groupBy(*names, "_v", "_n", "_below", "_ranks").agg(F.sum("_c").alias("_c"))
        values = running(Window.partitionBy(*names).orderBy("_v"))
        placed = inside.withColumn("_upto", F.col("_below") + F.sum("_c").over(values))
        ranks = F.col("_ranks")
    return placed.select(*keys, "_v", "_n", F.inline(_between(ranks, F.col("_upto") - F.col("_c"), F.col("_upto"))))


def _interpolated(lo: Column, hi: Column, part: Column) -> Column:
    lo, hi = lo.cast(INTERP), hi.cast(INTERP)
    return (lo + (hi - lo) * part).cast(INTERP)


def exact_percentiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                      keys: Sequence[str] = (), *, interpolate: bool = False,
                      weight: str | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys`` (NULL keys form groups).

    Returns one row per group with at least one non-NULL value and per ``p``:
    ``keys..., p, n, lo_value, hi_value, value``. ``n`` counts the non-NULL
    values. For discrete percentiles ``value`` is the observed value (input
    type); interpolated ones are ``decimal(38,16)``, exact, for the caller
    to round or cast.

    With ``weight``, ``df`` is already counted: each row stands for ``weight``
    rows of that group and value.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    if weight is None:
        counts = df.select(*keys, v.alias("_v")).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    else:
        counts = df.select(*keys, v.alias("_v"), F.col(weight).alias("_c"))
    sides = _ranked_values(counts, keys, probs, interpolate).groupBy(*keys, "p").agg(
        F.first("_n").cast("bigint").alias("n"), F.first("part").alias("_part"),
        F.max(F.when(~F.col("upper"), F.col("_v"))).alias("lo_value"),
        F.max(F.when(F.col("upper"), F.col("_v"))).alias("hi_value"))
    between = _interpolated(F.col("lo_value"), F.col("hi_value"), F.col("_part"))
    return sides.select(*keys, "p", "n", "lo_value", "hi_value",
                        (between if interpolate else F.col("lo_value")).alias("value"))


def wide(long: DataFrame, keys: Sequence[str], names: dict[float, str],
         column: str = "value") -> DataFrame:
    """Pivot the long output of :func:`exact_percentiles` to one column per ``p``."""
    keys = list(keys)
    return long.groupBy(*keys).agg(*[
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col(column))).alias(name)
        for p, name in names.items()
    ])


def measure_counts(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Rows per group and value of several columns: ``keys..., measure, value, times``.

    ``measure`` names the column and ``value`` is a double, NULL included. Counts,
    sums and percentiles of all the columns follow from this one aggregation.
    """
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                       for c in columns])
    return (df.select(*keys, F.inline(values)).groupBy(*keys, "measure", "value")
            .agg(F.count(F.lit(1)).alias("times")))


def measure_percentiles(counts: DataFrame, wanted: dict[str, tuple[str, float]], keys: Sequence[str] = (),
                        interpolate: bool = False, few: bool = False, few_groups: bool = False) -> DataFrame:
    """One row per group with ``name = percentile p of column`` for each entry of ``wanted``.

    ``counts`` comes from :func:`measure_counts`. Without keys there is always
    one row, with NULL where a column has no values. ``few`` says that every
    column has a bounded number of distinct values, as rooms, floors and areas
    do; running totals then take all values of a group at once, which saves a
    join.

    ``few_groups`` says that the number of groups does not grow with the rows,
    as with regions and settlements. The ranges that hold the wanted ranks, at
    most two per group, column and percentile, are then broadcast, and counts
    outside them are never shuffled. ``counts`` may then hold a value of a group
    in several rows, so counts of fine groups need no adding up for coarser ones.
    """
    keys = list(keys)
    probs = sorted({p for _, p in wanted.values()})
    counted = counts.select(*keys, "measure", F.col("value").alias("_v"), F.col("times").alias("_c"))
    columns = ", ".join(f"'{column}'" for column in sorted({column for column, _ in wanted.values()}))
    found = _ranked_values(counted, [*keys, "measure"], probs, interpolate, few, f"measure IN ({columns})", few_groups)
    sides, values = [], []
    for name, (column, p) in wanted.items():
        of = f"measure = '{column}' AND p = {float(p)!r}D"
        sides += [F.expr(f"max(CASE WHEN {of} AND NOT upper THEN _v END)").alias(f"{name}_lo"),
                  F.expr(f"max(CASE WHEN {of} AND upper THEN _v END)").alias(f"{name}_hi"),
                  F.expr(f"max(CASE WHEN {of} THEN part END)").alias(f"{name}_part")]
        lo = F.col(f"{name}_lo")
        values.append((_interpolated(lo, F.col(f"{name}_hi"), F.col(f"{name}_part")) if interpolate else lo).alias(name))
    return found.groupBy(*keys).agg(*sides).select(*keys, *values)
