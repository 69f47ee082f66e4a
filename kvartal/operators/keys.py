"""Join conditions on group keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keys_match(left: DataFrame, right: DataFrame, keys: list[str],
               right_keys: list[str] | None = None) -> Column:
    """Null-safe equality on several key columns (NULL matches NULL)."""
    right_keys = right_keys or keys
    conds = [left[a].eqNullSafe(right[b]) for a, b in zip(keys, right_keys)]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)
