"""Data quality: load report, key integrity, and a clean/quarantine gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.functions.labels import flag
from kvartal.functions.numeric import percent, rounded_ratio
from kvartal.sources.tables import KEYS, SCHEMAS, Listings, join_on_id

def load_report(m: Listings) -> DataFrame:
    """Per table: rows read, NULL keys and repeated keys (k copies add k-1).

    The tables were read with their declared schemas, so reaching this point
    means every column exists with a readable type.
    """
    parts = []
    for name in SCHEMAS:
        key = F.col(KEYS[name])
        parts.append(m.table(name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count_if(key.isNull()).cast("bigint").alias("null_keys"),
            (F.count(key) - F.count_distinct(key)).cast("bigint").alias("repeated_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _marked(df: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct keys of ``df`` with a True marker column, for left joins."""
    return df.select(F.col(key).alias(key)).where(F.col(key).isNotNull()).distinct().withColumn(
        name, F.lit(True))


def listing_integrity_report(m: Listings) -> DataFrame:
    """Counts of listings whose keys do not connect, as six checks.

    Rows of both fact tables are stacked and grouped by id once, so each table
    is read once and neither is joined to the other.
    """
    flats = (m.flats.select("id", "city_id", "type_id")
             .join(_marked(m.city, "city_id", "_city_ok"), "city_id", "left")
             .join(_marked(m.settlement_type, "type_id", "_type_ok"), "type_id", "left"))
    city, kind = F.col("city_id"), F.col("type_id")
    faults = {"null_city_key": city.isNull(), "unknown_city_key": city.isNotNull() & F.col("_city_ok").isNull(),
              "null_type_key": kind.isNull(), "unknown_type_key": kind.isNotNull() & F.col("_type_ok").isNull()}
    sides = {"_flats": F.lit(1), "_ads": F.lit(0)} | {name: flag(fault) for name, fault in faults.items()}
    ids = flats.select("id", *[c.alias(name) for name, c in sides.items()]).union(
        m.advertisement.select("id", F.lit(0), F.lit(1), *[F.lit(0)] * len(faults)))
    grouped = ids.groupBy("id").agg(*[F.sum(name).alias(name) for name in sides])
    alone = lambda other: (F.col(other) == 0) | F.col("id").isNull()
    both = grouped.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sides],
        F.coalesce(F.sum(F.when(alone("_ads"), F.col("_flats"))), F.lit(0)).alias("flats_without_advertisement"),
        F.coalesce(F.sum(F.when(alone("_flats"), F.col("_ads"))), F.lit(0)).alias("advertisement_without_flat"))
    checks = [
        ("flats_without_advertisement", "_flats"),
        ("advertisement_without_flat", "_ads"),
        ("null_city_key", "_flats"),
        ("unknown_city_key", "_flats"),
        ("null_type_key", "_flats"),
        ("unknown_type_key", "_flats"),
    ]
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("row_count"),
                 F.col(total).alias("_total"))
        for name, total in checks
    ])).alias("c")
    return both.select(rows).select(
        "c.check_name", "c.row_count", percent(F.col("c.row_count"), F.col("c._total"), 2)
        .alias("share"))


def quality_gate(m: Listings) -> DataFrame:
    """Advertised listings with the first failing reason (NULL when clean).

    The full listing row is kept, so that clean rows and the quarantine can be
    written in one go.
    """
    joined = (m.advertised()
              .join(_marked(m.city, "city_id", "_city_ok"), "city_id", "left")
              .join(_marked(m.settlement_type, "type_id", "_type_ok"), "type_id", "left"))
    area, price, days = F.col("total_area"), F.col("last_price"), F.col("days_exposition")
    reason = (F.when(F.col("_city_ok").isNull(), "unknown_city")
              .when(F.col("_type_ok").isNull(), "unknown_type")
              .when(area.isNull() | ~(area > 0), "bad_area")
              .when(price.isNull() | ~(price > 0), "bad_price")
              .when(days.isNotNull() & (days < 0), "bad_duration"))
    out = joined.withColumn("reason", reason).withColumn("clean", F.col("reason").isNull())
    return out.drop("_city_ok", "_type_ok")


def listing_quality_gate(m: Listings) -> DataFrame:
    return quality_gate(m).select("id", "clean", "reason")


# attributes that identify a dwelling apart from its listing id
DWELLING_ATTRIBUTES = ("city_id", "type_id", "total_area", "rooms", "balcony", "ceiling_height",
                       "floor", "parks_around3000")


def relisted_members(m: Listings) -> DataFrame:
    """Dwellings that repeat another dwelling's attributes: ``first_id`` (the
    smallest id of the group), ``copies`` and the member ``id``.

    Repeated groups are found with a counting aggregation first, so only
    the few repeated rows are joined back.
    """
    attrs = list(DWELLING_ATTRIBUTES)
    flats = m.flats.where(F.col("total_area").isNotNull())
    repeated = (flats.groupBy(*attrs)
                .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                     F.min("id").alias("first_id"))
                .where(F.col("copies") >= 2))
    renamed = repeated.select(*[F.col(a).alias(f"_g_{a}") for a in attrs], "copies", "first_id")
    cond = None
    for a in attrs:
        c = flats[a].eqNullSafe(renamed[f"_g_{a}"])
        cond = c if cond is None else cond & c
    return flats.select("id", *attrs).join(renamed, cond, "inner").select(
        "first_id", "copies", "id")


def relisted_dwellings(m: Listings) -> DataFrame:
    """Groups of dwellings repeated under different ids (NULL equals NULL)."""
    return (relisted_members(m).groupBy("first_id")
            .agg(F.first("copies").alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"))
            .orderBy("first_id"))


def relisting_price_change(m: Listings) -> DataFrame:
    """Each later listing of a relisted dwelling against the group's first listing.

    The first listing is the earliest publication (smallest id on a tie) among
    the group's advertised members, found with a map-side ``min`` per group
    and joined back on the group key, so a large group is never sorted in one
    task. Columns: first_id, id, first_listing_id, days_since_first,
    price_change (roubles) and price_change_pct (half-up, 2 places; NULL
    when a price is missing or the first price is 0).
    """
    members = join_on_id(relisted_members(m).select("first_id", "id"),
                         m.advertisement.select("id", "first_day_exposition", "last_price"), tasks=m.join_tasks)
    first = members.groupBy("first_id").agg(F.min(F.struct(
        F.col("first_day_exposition").alias("day"), F.col("id").alias("id"),
        F.col("last_price").alias("price"))).alias("f"))
    joined = members.join(first, "first_id", "inner").where(F.col("id") != F.col("f.id"))
    change = F.col("last_price") - F.col("f.price")
    pct = rounded_ratio(change * 100, F.col("f.price"), 2)
    return joined.select(
        "first_id", "id", F.col("f.id").alias("first_listing_id"),
        F.datediff("first_day_exposition", "f.day").alias("days_since_first"),
        change.alias("price_change"), pct.alias("price_change_pct")).orderBy("first_id", "id")


def settlement_type_mismatch(m: Listings) -> DataFrame:
    """Per settlement key, dwellings whose type key differs from the usual one.

    The usual type of a settlement is its most frequent type key among its
    dwellings (ties to the smallest key). Dwellings are only counted per
    (settlement, type), missing types included; the rest follows from these
    few rows.
    """
    counts = (m.flats.where(F.col("city_id").isNotNull())
              .groupBy("city_id", "type_id").agg(F.count(F.lit(1)).alias("n")))
    typed = F.col("type_id").isNotNull()
    usual = F.min(F.when(typed, F.struct((-F.col("n")).alias("less"), F.col("type_id").alias("type_id"))))
    known = F.coalesce(F.sum(F.when(typed, F.col("n"))), F.lit(0))
    return (counts.groupBy("city_id")
            .agg(usual.alias("usual"), F.sum("n").cast("bigint").alias("flats"), known.alias("typed"))
            .withColumn("mismatched", (F.col("typed") + F.coalesce("usual.less", F.lit(0))).cast("bigint"))
            .select("city_id", F.col("usual.type_id").alias("usual_type_id"), "flats", "mismatched",
                    percent(F.col("mismatched"), F.col("typed"), 2).alias("share"))
            .orderBy("city_id"))
