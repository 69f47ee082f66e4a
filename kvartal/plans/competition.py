"""What every listing competed with on the day it was published.

Nothing is paired with anything. An offer is a change of +1 on its publication
day and of -1 on its removal day; the offers standing on a day are the sum of
the changes up to it, and the cheaper ones the sum of those at lower prices.
Prices fall into fixed ranges. Changes counted per range and day tell how many
offers stood in lower ranges; within a range the single prices are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.functions.numeric import unit_price
from kvartal.operators.percentiles import value_range
from kvartal.sources.tables import Listings, join_on_id

# listings compete within a settlement key and a number of rooms
MARKET = ["city_id", "rooms"]
# neighbouring value ranges taken as one: together about 1.6 % wide
RANGES_AT_ONCE = 4
# listings that one call compares, on average; price ranges stay whole
LISTINGS_AT_ONCE = 50_000
# parts over which the markets are dealt to add up their ranges
MARKET_PARTS = 64

STANDING = "city_id string, rooms int, range bigint, day int, offers bigint, priced bigint, below bigint"
COMPETITION = ("id bigint, days_exposition double, price_m2 double, rivals bigint, priced_rivals bigint, "
               "cheaper_rivals bigint")


def listing_competition(m: Listings) -> DataFrame:
    """Offers of the same settlement and rooms on a listing's publication day, and how many were cheaper.

    Rivals were published by that day and not yet removed. Listings without a
    settlement key or rooms have none. Columns: id, days_exposition, price_m2,
    rivals, priced_rivals (with a unit price), cheaper_rivals (NULL without a
    unit price of its own). Each listing is shuffled twice: to meet its
    dwelling, and to meet its price range.
    """
    start = F.col("first_day_exposition")
    comparable = F.col("city_id").isNotNull() & F.col("rooms").isNotNull() & start.isNotNull()
    listed = join_on_id(m.advertisement, m.flats.select("id", *MARKET, "total_area"), tasks=m.join_tasks).select(
        "id", "days_exposition", unit_price().alias("price_m2"), *MARKET,
        F.when(comparable, F.unix_date(start)).alias("day")).withColumn(
        "range", F.floor(value_range(F.col("price_m2")) / RANGES_AT_ONCE))
    stood = F.floor("days_exposition").cast("int")
    # removed on its first day: never on offer to others
    offered = F.when(stood.isNull() | (stood > 0), 1).otherwise(0)
    change = lambda day, sign: F.struct(day.alias("day"), (sign * offered).alias("change"), F.lit(sign > 0).alias("asked"))
    changes = (listed.select(*MARKET, "range", F.inline(F.array(change(F.col("day"), 1), change(F.col("day") + stood, -1))))
               .groupBy(*MARKET, "range", "day").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
               .where("day IS NOT NULL"))
    standing = changes.groupBy(F.pmod(F.xxhash64(*MARKET), F.lit(MARKET_PARTS))).applyInArrow(standing_offers, STANDING)
    parts = F.broadcast(m.advertisement.agg(F.ceil((F.count(F.lit(1)) + 1) / LISTINGS_AT_ONCE).alias("parts")))
    dealt = lambda rows, *keys: rows.crossJoin(parts).withColumn("part", F.pmod(F.xxhash64(*keys), "parts")).drop("parts")
    # listings that cannot be compared have no range to meet and are spread by id
    spread = F.when(F.col("day").isNull(), F.col("id"))
    return (dealt(listed, *MARKET, "range", spread).groupBy("part")
            .cogroup(dealt(standing, *MARKET, "range", F.lit(None).cast("bigint")).groupBy("part"))
            .applyInArrow(compared, COMPETITION))


def standing_offers(changes: pa.Table) -> pa.Table:
    """Offers, priced offers and offers in lower ranges for the days asked for, in whole markets."""
    market = numbered(changes, MARKET)
    day, change = (changes[c].to_numpy() for c in ("day", "change"))
    priced = changes["range"].is_valid().to_numpy()
    ranges = changes["range"].fill_null(0).to_numpy()
    asked = changes["asked"].to_numpy()
    everything = np.zeros(len(day), np.int64)
    total = lambda counted: sums_below((market, day, everything, counted), (market[asked], day[asked], everything[asked] + 1))
    found = {"offers": total(change), "priced": total(change * priced),
             "below": sums_below((market, day, ranges, change * priced), (market[asked], day[asked], ranges[asked]))}
    rows = changes.filter(pa.array(asked)).select([*MARKET, "range", "day"])
    for name, values in found.items():
        rows = rows.append_column(name, pa.array(values, pa.int64()))
    return rows


def compared(listed: pa.Table, standing: pa.Table) -> pa.Table:
    """The rivals of listings in whole price ranges, given what stood around these ranges."""
    keys = [*MARKET, "range"]
    group = numbered(pa.concat_tables([listed.select(keys), standing.select(keys)]), keys)
    comparable = listed["day"].is_valid().to_numpy()
    price = listed["price_m2"].to_numpy()
    priced = listed["price_m2"].is_valid().to_numpy()
    mine, theirs = group[:len(listed)][comparable], group[len(listed):]
    day = listed["day"].fill_null(0).to_numpy().astype(np.int64)[comparable]
    still_open = ~listed["days_exposition"].is_valid().to_numpy()[comparable]
    stood = np.floor(listed["days_exposition"].fill_null(0).to_numpy()[comparable]).astype(np.int64)
    own = (still_open | (stood > 0)).astype(np.int64)
    removed = ~still_open & (stood > 0)
    value = np.unique(price[comparable], return_inverse=True)[1]
    within = sums_below((np.concatenate((mine, mine[removed])), np.concatenate((day, (day + stood)[removed])),
                         np.concatenate((value, value[removed])), np.concatenate((own, -own[removed]))), (mine, day, value))
    place = dated(theirs, standing["day"].to_numpy())
    order = np.argsort(place)
    at = order[np.searchsorted(place, dated(mine, day), sorter=order)]
    offers, offers_priced, below = (standing[c].to_numpy()[at] for c in ("offers", "priced", "below"))
    rows = listed.select(["id", "days_exposition", "price_m2"])
    for name, values, known in (("rivals", offers - own, None), ("priced_rivals", offers_priced - own * priced[comparable], None),
                                ("cheaper_rivals", below + within, priced)):
        column = np.zeros(len(listed), np.int64)
        column[comparable] = values
        rows = rows.append_column(name, pa.array(column, pa.int64(), mask=None if known is None else ~known))
    return rows


def numbered(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """A number for every row, the same for rows with equal keys; NULL equals NULL."""
    number = np.zeros(len(rows), np.int64)
    for key in keys:
        values = rows[key].combine_chunks().dictionary_encode("encode")
        number = np.unique(number * (len(values.dictionary) + 1) + values.indices.to_numpy(), return_inverse=True)[1]
    return number


def dated(group: np.ndarray, day: np.ndarray | int) -> np.ndarray:
    """One number that sorts by group, then by day."""
    return group.astype(np.int64) * 2**33 + day


def sums_below(changes: tuple[np.ndarray, ...], asked: tuple[np.ndarray, ...]) -> np.ndarray:
    """For each group, day and value asked for, the sum of the group's changes up to that day at lower values.

    ``changes`` are group, day, value and change; values are whole numbers.
    Sorted by day, the changes that count are a run. From the highest bit of
    the values to the lowest, the run's changes are parted by that bit, order
    kept, and it is followed into the half of the value asked for.
    """
    group, day, value, change = changes
    order = np.argsort(dated(group, day), kind="stable")
    place, change = dated(group, day)[order], change[order]
    levels, ranks = np.unique(np.concatenate((value, asked[2])), return_inverse=True)
    value, limit = ranks[:len(value)][order], ranks[len(value):]
    start = np.searchsorted(place, dated(asked[0], -2**32))
    stop = np.searchsorted(place, dated(asked[0], asked[1]), side="right")
    found = np.zeros(len(limit), np.int64)
    for bit in reversed(range(len(levels).bit_length())):
        high = (value >> bit) & 1 == 1
        lows = np.concatenate(([0], np.cumsum(~high)))
        sums = np.concatenate(([0], np.cumsum(np.where(high, 0, change))))
        upper = (limit >> bit) & 1 == 1
        found += np.where(upper, sums[stop] - sums[start], 0)
        start, stop = (np.where(upper, lows[-1] + edge - lows[edge], lows[edge]) for edge in (start, stop))
        parted = np.concatenate((np.flatnonzero(~high), np.flatnonzero(high)))
        value, change = value[parted], change[parted]
    return found


def spans_covering(begin: Column, end: Column, widths: Column) -> Column:
    """The fewest spans that cover the days from ``begin`` up to, not including, ``end`` once.

    ``widths`` are 1, 2, 4, ...; a span starts at a multiple of its width.
    """
    def of_width(width: Column) -> Column:
        first, last = F.ceil(begin / width), F.floor(end / width)
        span = lambda number: F.struct(width.alias("width"), (number * width).alias("start"))
        # an odd span at either end has no partner for a span of twice the width
        return F.array(F.when((first < last) & (first % 2 == 1), span(first)),
                       F.when((first < last) & (last % 2 == 1), span(last - 1)))
    return F.filter(F.flatten(F.transform(widths, of_width)), lambda s: s.isNotNull())
