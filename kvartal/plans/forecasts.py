"""What is likely to happen next: removals of open listings, activity of settlements.

By default both look back at a past day whose outcome is known, so that every
run also shows how good the forecast is. Nothing later than that day is learned from.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.functions.calendar import removal_date
from kvartal.operators.profiles import join_on_keys
from kvartal.sources.tables import Listings, join_on_id


def removal_chance(m: Listings, as_of: date | None = None, within_days: int = 90, look_backs: int = 8,
                   prior_rows: float = 50.0) -> DataFrame:
    """Chance that a listing open on ``as_of`` is removed within ``within_days``.

    Past outcomes come from ``look_backs`` earlier days, each a full period
    before the next: who was open then, and who was gone a period later.
    They are counted by time already on the market, then also by settlement
    and by rooms. A group's share of removals starts from that of the wider
    group, which weighs as much as ``prior_rows`` listings, so small groups
    stay close to it and a chance is never 0 or 1. Columns: id, removed (what
    happened), probability.
    """
    listed = join_on_id(m.advertisement.select("id", "first_day_exposition", "days_exposition"),
                        m.flats.select("id", "city_id", "rooms"), tasks=m.join_tasks).select(
        "id", "city_id", "rooms", F.col("first_day_exposition").alias("day"), removal_date().alias("gone"))
    today = m.advertisement.agg(F.lit(as_of).cast("date").alias("as_of") if as_of else F.date_sub(
        F.max("first_day_exposition"), within_days).alias("as_of"))
    dated = listed.crossJoin(F.broadcast(today))
    open_on = lambda then: (F.col("day") <= then) & (F.col("gone").isNull() | (F.col("gone") > then))
    gone_after = lambda then: F.coalesce(F.col("gone") <= F.date_add(then, within_days), F.lit(False))
    # bands widen with age: removals thin out the longer a listing stays
    age_band = lambda then: F.floor(4 * F.log2(1 + F.datediff(then, "day") / 30)).cast("int").alias("age_band")

    levels = [["age_band"], ["age_band", "city_id"], ["age_band", "city_id", "rooms"]]
    then = F.date_sub("as_of", F.col("periods") * within_days)
    past = (dated.withColumn("periods", F.explode(F.sequence(F.lit(1), F.lit(look_backs)))).where(open_on(then))
            .groupBy(age_band(then), "city_id", "rooms")
            .agg(F.count(F.lit(1)).alias("seen"), F.count_if(gone_after(then)).alias("left")))
    sums = lambda i: [F.sum("seen").alias(f"seen{i}"), F.sum("left").alias(f"left{i}")]
    known = lambda name: F.coalesce(F.col(name), F.lit(0))
    scored = dated.where(open_on(F.col("as_of"))).select(
        "id", "city_id", "rooms", age_band(F.col("as_of")), gone_after(F.col("as_of")).alias("removed"))
    scored = scored.crossJoin(F.broadcast(past.agg(*sums(0))))
    chance = (known("left0") + 1) / (known("seen0") + 2)
    for i, keys in enumerate(levels, 1):
        scored = join_on_keys(scored, past.groupBy(*keys).agg(*sums(i)), keys)
        chance = (known(f"left{i}") + prior_rows * chance) / (known(f"seen{i}") + prior_rows)
    return scored.select("id", "removed", chance.alias("probability"))


def settlement_activity_forecast(m: Listings, first_month: date | None = None, damping: float = 0.7) -> DataFrame:
    """Publications and removals of every settlement for twelve months, expected and counted.

    A settlement is expected to keep its share of the whole market's last
    twelve months. The market repeats the same month a year earlier, times its
    growth over the year before to the power of ``damping``, as growth rarely
    lasts in full. So the season comes from many listings and not from one
    settlement's few. Columns: city_id, month, published, removed,
    expected_published, expected_removed.
    """
    month = lambda day: F.trunc(day, "month")
    start = m.advertisement.agg(month(F.lit(first_month).cast("date") if first_month else F.add_months(
        F.max("first_day_exposition"), -12)).cast("date").alias("start"))
    listed = (join_on_id(m.advertisement.select("id", "first_day_exposition", "days_exposition"), m.flats.select("id", "city_id"), tasks=m.join_tasks)
              .select("city_id", F.col("first_day_exposition").alias("day"), removal_date().alias("gone"))
              .crossJoin(F.broadcast(start)))
    # "known" leaves out what a later publication tells
    event = lambda day, published, removed: F.struct(
        F.months_between(month(day), "start").cast("int").alias("at"), F.lit(published).alias("published"),
        F.lit(removed).alias("removed"), (F.col("day") < F.col("start")).alias("known"))
    counts = (listed.select("city_id", "start", F.inline(F.array(event("day", 1, 0), event("gone", 0, 1))))
              .where("at BETWEEN -24 AND 11 OR (published = 1 AND at < 0)")
              .groupBy("city_id", "start", F.greatest("at", F.lit(-25)).alias("at"), "known")
              .agg(F.sum("published").alias("published"), F.sum("removed").alias("removed")))
    kinds = ("published", "removed")
    total = lambda kind, where: F.coalesce(F.sum(F.when(where, F.col(kind))), F.lit(0))
    at, past = F.col("at"), F.col("known") & (F.col("at") < 0)
    last, before = past & (at >= -12), past & at.between(-24, -13)

    year = counts.agg(*[total(k, last).alias(f"{k}_last") for k in kinds], *[total(k, before).alias(f"{k}_before") for k in kinds])
    season = (counts.where(last).groupBy((at + 12).alias("at"))
              .agg(*[F.sum(k).alias(f"{k}_season") for k in kinds]))
    settlements = (counts.where("city_id IS NOT NULL").groupBy("city_id", "start")
                   .agg(F.max(F.when(past, F.col("published"))).alias("_seen"), *[total(k, last).alias(f"{k}_own") for k in kinds])
                   .where("_seen > 0").withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(11)))))
    actual = counts.where("at >= 0").groupBy("city_id", "at").agg(*[F.sum(k).alias(k) for k in kinds])

    def expected(kind: str) -> Column:
        growth = F.when(F.col(f"{kind}_before") > 0, F.pow(F.col(f"{kind}_last") / F.col(f"{kind}_before"), F.lit(damping)))
        share = F.try_divide(F.col(f"{kind}_own"), F.col(f"{kind}_last"))
        return F.coalesce(share * F.col(f"{kind}_season") * F.coalesce(growth, F.lit(1.0)), F.lit(0.0)).alias(f"expected_{kind}")

    return (settlements.join(F.broadcast(season), "at", "left").crossJoin(F.broadcast(year)).join(actual, ["city_id", "at"], "left")
            .select("city_id", F.add_months("start", F.col("at")).alias("month"),
                    *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in kinds], *map(expected, kinds)))
