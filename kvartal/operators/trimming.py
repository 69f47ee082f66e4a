"""Outlier thresholds and trimming.

Thresholds are exact discrete percentiles (observed values) over a whole
table, taken from its value counts into a one-row DataFrame. That row is
attached to every input row with a broadcast cross join (one row, so the
size bound is proven) and never leaves the cluster. Trimming is strict: a
value equal to a threshold is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.operators.percentiles import measure_counts, measure_percentiles


def discrete_bounds(df: DataFrame, spec: dict[str, tuple[str, float]]) -> DataFrame:
    """One row with ``name = discrete percentile p of column`` for each entry.

    Each result keeps its column's type (an integer column gives an integer
    threshold). The columns must have a bounded number of distinct values.
    """
    types = dict(df.dtypes)
    counts = measure_counts(df, sorted({column for column, _ in spec.values()}))
    return measure_percentiles(counts, spec, few=True).select(*[
        F.col(name).cast(types[column]).alias(name) for name, (column, _) in spec.items()])


@dataclass(frozen=True)
class Rule:
    """Keep rows whose ``column`` is strictly below ``upper`` and/or strictly
    above ``lower`` (names of threshold columns). ``null_passes`` says whether
    a NULL value is kept."""

    column: str
    upper: str | None = None
    lower: str | None = None
    null_passes: bool = True

    def passes(self) -> Column:
        c = F.col(self.column)
        cond = F.lit(True)
        if self.upper is not None:
            cond = cond & (c < F.col(self.upper))
        if self.lower is not None:
            cond = cond & (c > F.col(self.lower))
        # a NULL comparison is not true, so the row fails unless NULL passes
        ok = F.coalesce(cond, F.lit(False))
        return (ok | c.isNull()) if self.null_passes else ok


def attach_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Cross join with a one-row thresholds table (broadcast)."""
    return df.crossJoin(F.broadcast(bounds))


def keep_inside(df: DataFrame, bounds: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows of ``df`` that pass every rule, with ``df``'s columns only."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes()
    return attach_bounds(df, bounds).where(cond).select(*df.columns)
