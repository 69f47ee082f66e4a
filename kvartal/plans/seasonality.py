"""Seasonality of publications and removals.

Listings are first reduced to sums and counts per (publication month,
removal month) pair: at most 12 x 13 rows, built with map-side partial
aggregation, so the listing rows are scanned and shuffled once. Both the
publication and the removal profile, their totals and ranks are then derived
from that tiny table. Sums are decimals, so combining partial sums is exact,
and the same reduction serves the streaming version of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.calendar import month_name, removal_date, year_range
from kvartal.functions.labels import TOWN
from kvartal.functions.numeric import (
    MEASURE,
    as_decimal,
    mean_of_sum,
    percent,
    rounded_ratio,
)
from kvartal.operators.percentiles import measure_counts, measure_percentiles
from kvartal.operators.profiles import rank_desc
from kvartal.sources.tables import Listings, join_on_id

SEASONALITY_COLUMNS = (
    "pub_rank", "publication_month", "publication_count", "pub_share", "avg_price", "avg_area",
    "rem_rank", "removal_month", "removal_count", "rem_share", "avg_price_rem", "avg_area_rem",
)


def calendar_columns(df: DataFrame) -> DataFrame:
    """Add month numbers of publication/removal and the half-up integer unit price."""
    return df.select(
        "*",
        F.month("first_day_exposition").alias("pub_m"),
        F.month(removal_date()).alias("rem_m"),
        rounded_ratio("last_price", "total_area", 0).alias("_price"),
    )


def listing_calendar(m: Listings, cohort: DataFrame | None = None) -> DataFrame:
    """One row per advertised dwelling with month names, unit price and area."""
    base = _advertised(m, cohort)
    cal = calendar_columns(base)
    return cal.select(
        "id",
        month_name("pub_m").alias("month_pub"),
        month_name("rem_m").alias("month_rem"),
        F.col("_price").cast("double").alias("price_per_sq"),
        "total_area",
    )


def _advertised(m: Listings, cohort: DataFrame | None) -> DataFrame:
    ads = m.advertisement
    if cohort is not None:
        ads = ads.join(cohort.select("id"), "id", "left_semi")
    return join_on_id(ads, m.flats.select("id", "total_area"), tasks=m.join_tasks)


def month_pairs(listings: DataFrame) -> DataFrame:
    """Reduce listings (with ``pub_m``, ``rem_m``, ``_price``, ``total_area``)
    to decimal sums and counts per month pair."""
    area = as_decimal("total_area", MEASURE)
    price = as_decimal("_price", MEASURE)
    return listings.groupBy("pub_m", "rem_m").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(price).alias("price_sum"), F.count(price).alias("price_n"),
        F.sum(area).alias("area_sum"), F.count(area).alias("area_n"))


def _side(pairs: DataFrame, month: str) -> DataFrame:
    side = pairs.groupBy(month).agg(
        F.sum("cnt").alias("cnt"),
        F.sum("price_sum").alias("price_sum"), F.sum("price_n").alias("price_n"),
        F.sum("area_sum").alias("area_sum"), F.sum("area_n").alias("area_n"))
    return side.select(
        month, F.col("cnt").cast("bigint").alias("cnt"),
        mean_of_sum(F.col("price_sum"), F.col("price_n"), 1).alias("avg_price"),
        mean_of_sum(F.col("area_sum"), F.col("area_n"), 1).alias("avg_area"),
        # every listing counts in the total, including the NULL removal group
        F.sum("cnt").over(Window.partitionBy()).alias("total"))


def publication_activity_from_pairs(pairs: DataFrame) -> DataFrame:
    side = _side(pairs, "pub_m")
    return side.select(month_name("pub_m").alias("publication_month"),
                       F.col("cnt").alias("publication_count"), "avg_price", "avg_area")


def removal_activity_from_pairs(pairs: DataFrame) -> DataFrame:
    side = _side(pairs, "rem_m")
    return side.select(month_name("rem_m").alias("removal_month"),
                       F.col("cnt").alias("removal_count"),
                       F.col("avg_price").alias("avg_price_rem"),
                       F.col("avg_area").alias("avg_area_rem"))


def seasonality_from_pairs(pairs: DataFrame) -> DataFrame:
    """The seasonality report from month-pair sums.

    Shares use the totals of each side over all its months (the NULL removal
    month of open listings included); only months present on both sides are
    reported, and ranks are taken over those rows only.

    Both sides come from one aggregation: every pair row is emitted once as
    a publication-side row (keyed by its publication month) and once as a
    removal-side row (keyed by its removal month), and one ``groupBy`` of
    the month sums each side with conditional aggregates. The input is thus
    read once, so whatever produced it (the fact join, a cohort filter) runs
    once; a self-join of the two sides would plan it twice.
    """
    sums = ("cnt", "price_sum", "price_n", "area_sum", "area_n")
    sides = pairs.select(F.explode(F.array(*[
        F.struct(F.lit(is_pub).alias("is_pub"), F.col(month).alias("month"),
                 *[F.col(c).alias(c) for c in sums])
        for is_pub, month in ((True, "pub_m"), (False, "rem_m"))
    ])).alias("s")).select("s.*")

    def side_sum(c: str, is_pub: bool):
        hit = F.col("is_pub") if is_pub else ~F.col("is_pub")
        return F.sum(F.when(hit, F.col(c)))

    by_month = sides.groupBy("month").agg(
        *[side_sum(c, True).alias(f"p_{c}") for c in sums],
        *[side_sum(c, False).alias(f"r_{c}") for c in sums])
    whole = Window.partitionBy()
    totals = by_month.select(
        "*", F.sum("p_cnt").over(whole).alias("p_total"),
        F.sum("r_cnt").over(whole).alias("r_total"))
    both = totals.where(F.col("month").isNotNull() & F.col("p_cnt").isNotNull()
                        & F.col("r_cnt").isNotNull())

    def avg(prefix: str, what: str):
        return mean_of_sum(F.col(f"{prefix}_{what}_sum"), F.col(f"{prefix}_{what}_n"), 1)

    month = month_name("month")
    out = both.select(
        month.alias("publication_month"),
        F.col("p_cnt").cast("bigint").alias("publication_count"),
        percent(F.col("p_cnt"), F.col("p_total"), 1).alias("pub_share"),
        avg("p", "price").alias("avg_price"), avg("p", "area").alias("avg_area"),
        month.alias("removal_month"),
        F.col("r_cnt").cast("bigint").alias("removal_count"),
        percent(F.col("r_cnt"), F.col("r_total"), 1).alias("rem_share"),
        avg("r", "price").alias("avg_price_rem"), avg("r", "area").alias("avg_area_rem"))
    out = out.select("*", rank_desc("publication_count").alias("pub_rank"),
                     rank_desc("removal_count").alias("rem_rank"))
    return out.select(*SEASONALITY_COLUMNS).orderBy("publication_month")


def monthly_seasonality(m: Listings, cohort: DataFrame | None = None) -> DataFrame:
    """Publications against removals per calendar month, years pooled.

    With ``cohort`` (a DataFrame of ids) only those listings enter.
    """
    return seasonality_from_pairs(month_pairs(calendar_columns(_advertised(m, cohort))))


def publication_activity(m: Listings) -> DataFrame:
    pairs = month_pairs(calendar_columns(_advertised(m, None)))
    return publication_activity_from_pairs(pairs).orderBy("publication_month")


def removal_activity(m: Listings) -> DataFrame:
    pairs = month_pairs(calendar_columns(_advertised(m, None)))
    return removal_activity_from_pairs(pairs).orderBy(F.asc_nulls_last("removal_month"))


def _bounds_of(listings: DataFrame, lo: float, hi: float) -> DataFrame:
    wanted = {"min_price": ("last_price", lo), "max_price": ("last_price", hi),
              "min_area": ("total_area", lo), "max_area": ("total_area", hi)}
    bounds = measure_percentiles(measure_counts(listings, ["last_price", "total_area"]), wanted, interpolate=True)
    return bounds.select(*[F.col(name).cast("double").alias(name) for name in wanted])


def price_area_bounds(m: Listings, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Interpolated ``lo``/``hi`` percentiles of price and area of advertised dwellings."""
    return _bounds_of(join_on_id(m.advertisement.select("id", "last_price"),
                                 m.flats.select("id", "total_area"), tasks=m.join_tasks), lo, hi)


def seasonal_cohort(m: Listings, years: tuple[int, int] = (2015, 2018),
                    settlement_type: str = TOWN) -> DataFrame:
    """Advertised town listings of the given years with price and area inside
    their 1st-99th percentile range (bounds over all advertised dwellings).

    The bounds and the cohort each join the fact tables; the settlement tables
    join by broadcast.
    """
    listings = join_on_id(m.advertisement,
                          m.flats.select("id", "city_id", "type_id", "total_area"), tasks=m.join_tasks)
    bounds = _bounds_of(listings, 0.01, 0.99)
    kept = (listings.where(year_range("first_day_exposition", *years))
            .join(m.settlement_type.where(F.col("type") == settlement_type).select("type_id"),
                  "type_id", "inner")
            .join(m.city.select("city_id"), "city_id", "inner")
            .crossJoin(F.broadcast(bounds)))
    keep = (F.col("last_price").between(F.col("min_price"), F.col("max_price"))
            & F.col("total_area").between(F.col("min_area"), F.col("max_area")))
    return kept.where(keep).select(*listings.columns)


def seasonal_cohort_ids(m: Listings, years: tuple[int, int] = (2015, 2018),
                        settlement_type: str = TOWN) -> DataFrame:
    """Ids of the seasonal cohort."""
    return seasonal_cohort(m, years, settlement_type).select("id")


def cohort_monthly_seasonality(m: Listings) -> DataFrame:
    """Monthly seasonality over the seasonal cohort alone."""
    return seasonality_from_pairs(month_pairs(calendar_columns(seasonal_cohort(m))))


def monthly_listing_volume(m: Listings) -> DataFrame:
    """Publications and removals per calendar year and month, in one pass.

    Each advertisement emits a publication event and, when closed, a removal
    event; events are counted per month with map-side combining.
    """
    start = F.col("first_day_exposition")
    end = removal_date()
    events = m.advertisement.select(F.explode(F.array(
        F.struct(F.year(start).alias("year"), F.month(start).alias("month"),
                 F.lit(1).alias("pub"), F.lit(0).alias("rem")),
        F.when(end.isNotNull(), F.struct(F.year(end).alias("year"), F.month(end).alias("month"),
                                         F.lit(0).alias("pub"), F.lit(1).alias("rem"))),
    )).alias("e")).where(F.col("e").isNotNull() & F.col("e.year").isNotNull())
    return (events.groupBy(F.col("e.year").alias("year"), F.col("e.month").alias("month"))
            .agg(F.sum("e.pub").cast("bigint").alias("published"),
                 F.sum("e.rem").cast("bigint").alias("removed"))
            .orderBy("year", "month"))


def monthly_seasonality_by_year(m: Listings) -> DataFrame:
    """Publications per year and month, the month's share of its year and its rank."""
    d = F.col("first_day_exposition")
    counts = (m.advertisement.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("published")))
    year = Window.partitionBy("year")
    return (counts.select(
        "year", "month", "published",
        percent(F.col("published"), F.sum("published").over(year), 1).alias("year_share"),
        F.rank().over(year.orderBy(F.desc("published"))).cast("bigint").alias("month_rank"))
        .orderBy("year", "month"))


def weekday_publication_profile(m: Listings) -> DataFrame:
    """Publications, closure share and median duration by ISO weekday."""
    a = m.advertisement.withColumn("weekday", (F.weekday("first_day_exposition") + 1).cast("int"))
    return (a.groupBy("weekday")
            .agg(F.count(F.lit(1)).cast("bigint").alias("published"),
                 percent(F.count("days_exposition"), F.count(F.lit(1)), 2).alias("closed_share"),
                 F.percentile("days_exposition", 0.5).cast("double").alias("median_days"))
            .orderBy("weekday"))


def _month_index(d):
    """Months since year 0, so consecutive months are consecutive integers."""
    return F.year(d) * 12 + F.month(d) - 1


def open_listings_at_month_end(m: Listings, core_city_id: str = "6X8I") -> DataFrame:
    """Active listings on the last day of each month of the span.

    A listing is active on day ``d`` when it started on or before ``d`` and is
    still open or ends after ``d``. Instead of pairing listings with months,
    each listing that is ever active adds +1 in its start month and -1 in its
    end month; a running sum over the month grid gives the stock.
    """
    start = F.col("first_day_exposition")
    end = removal_date()
    flats = m.flats.select("id", (F.col("city_id") == core_city_id).alias("_core"))
    ads = join_on_id(m.advertisement, flats, "left", tasks=m.join_tasks)
    core = F.coalesce(F.col("_core"), F.lit(False)).cast("int")
    # a listing that ends on or before its start day is never active
    ever_active = end.isNull() | (end > start)
    events = ads.where(ever_active).select(F.explode(F.array(
        F.struct(_month_index(start).alias("k"), F.lit(1).alias("delta"), core.alias("delta_core")),
        F.when(end.isNotNull(),
               F.struct(_month_index(end).alias("k"), F.lit(-1).alias("delta"),
                        (-core).alias("delta_core"))),
    )).alias("e")).where(F.col("e").isNotNull())
    per_month = events.groupBy(F.col("e.k").alias("k")).agg(
        F.sum("e.delta").alias("delta"), F.sum("e.delta_core").alias("delta_core"))
    span = m.advertisement.agg(F.min(_month_index(start)).alias("k0"),
                               F.max(_month_index(start)).alias("k1"))
    grid = span.select(F.explode(F.sequence("k0", "k1")).alias("k"))
    joined = grid.join(per_month, "k", "left").na.fill(0, ["delta", "delta_core"])
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month_end = F.last_day(F.make_date(F.floor(F.col("k") / 12).cast("int"), F.col("k") % 12 + 1, F.lit(1)))
    return joined.select(
        month_end.alias("month_end"),
        F.sum("delta").over(upto).cast("bigint").alias("active"),
        F.sum("delta_core").over(upto).cast("bigint").alias("active_core"),
    ).orderBy("month_end")


def open_listings_by_settlement_month(m: Listings) -> DataFrame:
    """Active listings per settlement key on the last day of each month.

    Same activity rule as :func:`open_listings_at_month_end`, over
    advertisements inner-joined to their dwellings and grouped by the
    dwelling's settlement key as stored (NULL is a key of its own). Every key
    with a listing gets one row per month from the earliest to the latest
    publication month of these listings, zero stock included, so the result
    is a complete panel for charts.

    Each listing adds +1 in its start month and -1 in its end month; the
    events are summed per (key, month) map-side, so a settlement holding most
    listings is pre-aggregated before the shuffle, and the fact tables are
    joined once: the span and the zero-filled panel (keys x months) are
    derived from that small monthly table alone, and the running sum is a
    window per key over its months. Columns: city_id, month_end, active.
    """
    start = F.col("first_day_exposition")
    end = removal_date()
    ads = join_on_id(m.advertisement, m.flats.select("id", "city_id"), tasks=m.join_tasks)
    # a listing that ends on or before its start day is never active, but its
    # publication month still belongs to the span
    ever_active = end.isNull() | (end > start)
    events = ads.select("city_id", F.explode(F.array(
        F.struct(_month_index(start).alias("k"), F.when(ever_active, 1).otherwise(0).alias("delta"),
                 F.lit(True).alias("published")),
        F.when(ever_active & end.isNotNull(),
               F.struct(_month_index(end).alias("k"), F.lit(-1).alias("delta"),
                        F.lit(False).alias("published"))),
    )).alias("e")).where(F.col("e").isNotNull())
    per_month = events.groupBy("city_id", F.col("e.k").alias("k")).agg(
        F.sum("e.delta").alias("delta"), F.max("e.published").alias("published"))
    # the span of publication months, over the small monthly table
    whole = Window.partitionBy()
    published_k = F.when(F.col("published"), F.col("k"))
    spanned = per_month.select(
        "city_id", "k", "delta",
        F.min(published_k).over(whole).alias("_k0"),
        F.max(published_k).over(whole).alias("_k1"),
        (F.row_number().over(Window.partitionBy("city_id").orderBy("k")) == 1).alias("_first"))
    # each key's first row also emits a zero for every month of the span, so
    # the panel needs no join back to the monthly table
    own = F.array(F.struct(F.col("k").alias("k"), F.col("delta").cast("bigint").alias("delta")))
    zeros = F.transform(F.sequence("_k0", "_k1"),
                        lambda x: F.struct(x.alias("k"), F.lit(0).cast("bigint").alias("delta")))
    rows = (spanned.select("city_id", "_k1", F.explode(
                F.when(F.col("_first"), F.concat(own, zeros)).otherwise(own)).alias("e"))
            .where(F.col("e.k") <= F.col("_k1")))
    panel = rows.groupBy("city_id", F.col("e.k").alias("k")).agg(F.sum("e.delta").alias("delta"))
    upto = (Window.partitionBy("city_id").orderBy("k")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    month_end = F.last_day(F.make_date(F.floor(F.col("k") / 12).cast("int"),
                                       F.col("k") % 12 + 1, F.lit(1)))
    return panel.select(
        "city_id", month_end.alias("month_end"),
        F.sum("delta").over(upto).cast("bigint").alias("active"),
    ).orderBy(F.asc_nulls_last("city_id"), "month_end")
