"""A price index that follows like dwellings through time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.functions.labels import CORE_CITY, region
from kvartal.sources.tables import Listings, join_on_id


def solve_quarters(pairs: pd.DataFrame) -> pd.DataFrame:
    """Constants of one region's quarters, relative to its first one, from its normal equations.

    ``pairs`` has a row for every two quarters that share a stratum:
    ``quarter_start``, ``other``, ``weight`` (the matrix), and on the diagonal
    also ``moment`` (the right-hand side) and ``priced``. Quarters that no
    chain of shared strata connects to the first one are undetermined.
    """
    quarters = np.sort(pairs["quarter_start"].unique())
    row, column = (np.searchsorted(quarters, pairs[name]) for name in ("quarter_start", "other"))
    matrix = np.zeros((len(quarters), len(quarters)))
    np.add.at(matrix, (row, column), pairs["weight"])
    moment, priced = np.zeros(len(quarters)), np.zeros(len(quarters), int)
    np.add.at(moment, row, pairs["moment"])
    np.add.at(priced, row, pairs["priced"])
    linked = np.zeros(matrix.shape, bool)
    linked[row, column] = True
    reached = np.arange(len(quarters)) == 0
    while (linked[reached].any(0) & ~reached).any():
        reached |= linked[reached].any(0)
    free = np.flatnonzero(reached)[1:]
    constants = np.full(len(quarters), np.nan)
    constants[0] = 0
    constants[free] = np.linalg.solve(matrix[np.ix_(free, free)], moment[free])
    index = [None if np.isnan(x) else 100 * float(np.exp(x)) for x in constants]
    return pd.DataFrame({"region": pairs["region"].iloc[0], "quarter_start": quarters, "priced": priced,
                         "price_index": pd.Series(index, dtype=float)})


def constant_quality_price_index(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Quarterly index of unit prices per region, for an unchanged mix of dwellings.

    The logarithm of the unit price is fitted by least squares as a constant
    per stratum (settlement key and rooms) plus one per quarter. Taking means
    out of each stratum leaves a system in the quarters alone, however many
    strata there are; its entries are sums over strata. So Spark reduces the
    listings to counts and sums per stratum and quarter, and only the small
    system of each region is solved in one place. Columns: region,
    quarter_start, priced, price_index (100 in a region's first quarter; NULL
    where no stratum links a quarter to it).
    """
    area, price = F.col("total_area"), F.col("last_price")
    priced = (join_on_id(m.advertisement.where(price > 0).select("id", "first_day_exposition", "last_price"),
                         m.flats.where(area > 0).select("id", "city_id", "rooms", "total_area"), tasks=m.join_tasks)
              .join(m.city, "city_id", "inner"))
    cells = priced.groupBy(
        region("city", core).alias("region"), "city_id", "rooms",
        F.trunc("first_day_exposition", "quarter").alias("quarter_start"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln(price / area)).alias("total"))
    # a stratum has a cell for every quarter at most
    strata = cells.groupBy("region", "city_id", "rooms").agg(
        F.sum("n").alias("size"), (F.sum("total") / F.sum("n")).alias("mean"),
        F.collect_list(F.struct("quarter_start", "n", "total")).alias("cells"))
    pairs = (strata.select("*", F.explode("cells").alias("cell")).select("*", F.explode("cells").alias("mate"))
             .withColumn("same", F.col("cell.quarter_start") == F.col("mate.quarter_start")))
    own = lambda value: F.sum(F.when(F.col("same"), value).otherwise(0))
    equations = pairs.groupBy("region", F.col("cell.quarter_start").alias("quarter_start"),
                              F.col("mate.quarter_start").alias("other")).agg(
        (own(F.col("cell.n")) - F.sum(F.col("cell.n") * F.col("mate.n") / F.col("size"))).alias("weight"),
        own(F.col("cell.total") - F.col("cell.n") * F.col("mean")).alias("moment"),
        own(F.col("cell.n")).alias("priced"))
    return equations.groupBy("region").applyInPandas(
        solve_quarters, "region string, quarter_start date, priced bigint, price_index double").orderBy("region", "quarter_start")
