"""Entry points: one function per report, taking ``(spark, base_dir)``.

``base_dir`` is a folder holding ``flats.parquet``, ``advertisement.parquet``,
``city.parquet`` and ``settlement_type.parquet``, or ``catalog:<database>``
for the same tables kept in the session catalog with the fact tables
bucketed by ``id`` (see ``kvartal.sources.catalog``), which saves the
shuffle of the dwelling-advertisement join. Each function reads the tables
with their declared schemas and returns the report as a DataFrame (lazy
unless noted). Jobs that write tables put them under the session's shared
folder (``spark.checkpoint.dir``). The arrival-order report reads files and
so takes a folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.plans import (
    approximate,
    arrivals,
    combinations,
    competition,
    durations,
    exploratory,
    forecasts,
    market,
    models,
    price_index,
    prices,
    quality,
    refresh,
    relistings,
    seasonality,
    settlements,
    time_on_market,
)
from kvartal.session import job_dir
from kvartal.sources.sinks import publish_tables, read_run, source_key
from kvartal.sources.catalog import load_catalog_listings
from kvartal.sources.tables import load_listings

# prefix of a source that names a catalog database instead of a folder
CATALOG_PREFIX = "catalog:"


def _m(spark: SparkSession, base_dir: str):
    if base_dir.startswith(CATALOG_PREFIX):
        return load_catalog_listings(spark, base_dir[len(CATALOG_PREFIX):])
    return load_listings(spark, base_dir)


# --- exploratory -----------------------------------------------------------

def listing_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.listing_date_range(_m(spark, base_dir))


def listings_by_settlement_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.listings_by_settlement_type(_m(spark, base_dir))


def time_on_market_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.time_on_market_stats(_m(spark, base_dir))


def closed_listing_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.closed_listing_share(_m(spark, base_dir))


def core_city_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.core_city_share(_m(spark, base_dir))


def unit_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.unit_price_stats(_m(spark, base_dir))


def property_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.property_profile(_m(spark, base_dir))


def ceiling_height_profile_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.ceiling_height_profile_by_type(_m(spark, base_dir))


# --- time on market ----------------------------------------------------------

def flat_outlier_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.flat_outlier_bounds(_m(spark, base_dir))


def trimmed_flat_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.trimmed_flat_ids(_m(spark, base_dir))


def closed_town_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.closed_town_listings(_m(spark, base_dir))


def time_on_market_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.time_on_market_segments(_m(spark, base_dir))


def settlement_type_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.settlement_type_segments(_m(spark, base_dir))


def outlier_trim_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.outlier_trim_breakdown(_m(spark, base_dir))


def duration_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.duration_band_counts(_m(spark, base_dir))


def duration_percentiles_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.duration_percentiles_by_region(_m(spark, base_dir))


def time_on_market_by_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.time_on_market_by_rooms(_m(spark, base_dir))


def closure_curve_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.closure_curve_by_year(_m(spark, base_dir))


def days_on_market_by_price_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs Spark jobs now (exact price cuts), then returns a lazy profile."""
    return time_on_market.days_on_market_by_price_band(_m(spark, base_dir))


def removal_lag_by_settlement_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_on_market.removal_lag_by_settlement_type(_m(spark, base_dir))


# --- seasonality -------------------------------------------------------------

def listing_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.listing_calendar(_m(spark, base_dir))


def publication_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.publication_activity(_m(spark, base_dir))


def removal_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.removal_activity(_m(spark, base_dir))


def monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.monthly_seasonality(_m(spark, base_dir))


def open_listings_by_settlement_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.open_listings_by_settlement_month(_m(spark, base_dir))


def price_area_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.price_area_bounds(_m(spark, base_dir))


def seasonal_cohort_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.seasonal_cohort_ids(_m(spark, base_dir))


def cohort_monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.cohort_monthly_seasonality(_m(spark, base_dir))


def monthly_listing_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.monthly_listing_volume(_m(spark, base_dir))


def monthly_seasonality_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.monthly_seasonality_by_year(_m(spark, base_dir))


def weekday_publication_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.weekday_publication_profile(_m(spark, base_dir))


def open_listings_at_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.open_listings_at_month_end(_m(spark, base_dir))


# --- settlements -------------------------------------------------------------

def regional_cohort_flats(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.regional_cohort_flats(_m(spark, base_dir))


def enriched_regional_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.enriched_regional_listings(_m(spark, base_dir))


def settlement_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.settlement_scorecard(_m(spark, base_dir))


def settlement_activity_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.settlement_activity_quartiles(_m(spark, base_dir))


def settlement_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.settlement_ranking(_m(spark, base_dir))


def namesake_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.namesake_settlements(_m(spark, base_dir))


def rooms_mix_by_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.rooms_mix_by_settlement(_m(spark, base_dir))


def settlement_price_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.settlement_price_rank(_m(spark, base_dir))


def top_settlements_by_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.top_settlements_by_unit_price(_m(spark, base_dir))


def median_unit_price_by_settlement_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlements.median_unit_price_by_settlement_year(_m(spark, base_dir))


# --- prices ------------------------------------------------------------------

def listing_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.listing_unit_price(_m(spark, base_dir))


def unit_price_deciles_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.unit_price_deciles_by_region(_m(spark, base_dir))


def unit_price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.unit_price_histogram(_m(spark, base_dir))


def parks_price_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.parks_price_premium(_m(spark, base_dir))


def yearly_price_trend_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.yearly_price_trend_by_region(_m(spark, base_dir))


def exact_percentiles_at_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.exact_percentiles_at_scale(_m(spark, base_dir))


# --- approximate and models ----------------------------------------------------

def approx_distinct_listings_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_distinct_listings_by_type(_m(spark, base_dir))


def approx_unit_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_unit_price_quantiles(_m(spark, base_dir))


def approx_median_days_by_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_median_days_by_settlement(_m(spark, base_dir))


def days_on_market_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.days_on_market_model(_m(spark, base_dir))


def unit_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.unit_price_model(_m(spark, base_dir))


# --- quality, arrivals and refresh ---------------------------------------------

def load_listing_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the four tables with declared schemas (fails on a mismatch) and
    report rows, NULL keys and repeated keys per table."""
    return quality.load_report(_m(spark, base_dir))


def listing_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.listing_integrity_report(_m(spark, base_dir))


def listing_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all listings, checked, as one committed run under
    ``<shared>/quality_gate/<source>``, and return ``id, clean, reason``.

    The table ``listings`` is written once, in a part for each value of
    ``gate``: ``clean`` and ``quarantine``. The result is read back from it.
    """
    gated = quality.quality_gate(_m(spark, base_dir)).withColumn(
        "gate", F.when(F.col("clean"), "clean").otherwise("quarantine")).drop("clean")
    root = job_dir(spark, "quality_gate", source_key(base_dir))
    run = publish_tables(spark, root, {"listings": gated}, partition_by=["gate"])
    return read_run(spark, root, run, "listings", schema=gated.schema).select(
        "id", (F.col("gate") == "clean").alias("clean"), "reason")


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals.late_arrival_report(arrivals.read_in_arrival_order(spark, base_dir))


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ten dashboard reports under ``<shared>/dashboard/<source>``.

    Readers find them as ``dashboard_<source>_<report>``, see ``source_key``.
    """
    source = source_key(base_dir)
    return refresh.refresh_dashboard(spark, _m(spark, base_dir), job_dir(spark, "dashboard", source), f"dashboard_{source}")


def dashboard_listing_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the dashboard's listing table and return what readers find under its name.

    The name, ``listing_mart_<source>``, stays; it shows the newest complete
    version, also after a failed run.
    """
    source = source_key(base_dir)
    name = f"listing_mart_{source}"
    publish_tables(spark, job_dir(spark, "listing_mart", source),
                   {"listings": market.dashboard_listings(_m(spark, base_dir))}, names={"listings": name})
    return spark.table(name)


def market_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.market_drilldown(_m(spark, base_dir))


def open_listing_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.open_listing_valuation(_m(spark, base_dir))


def constant_quality_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_index.constant_quality_price_index(_m(spark, base_dir))


def time_on_market_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return durations.time_on_market_survival(_m(spark, base_dir))


def time_on_market_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return durations.time_on_market_drivers(_m(spark, base_dir))


def sale_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return relistings.sale_attempts(_m(spark, base_dir))


def price_change_between_relistings_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return relistings.price_change_between_relistings_by_region(_m(spark, base_dir))


def listing_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    return competition.listing_competition(_m(spark, base_dir))


def time_on_market_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return combinations.time_on_market_combinations(_m(spark, base_dir))


def removal_chance(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.removal_chance(_m(spark, base_dir))


def settlement_activity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.settlement_activity_forecast(_m(spark, base_dir))


def relisted_dwellings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.relisted_dwellings(_m(spark, base_dir))


def settlement_type_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.settlement_type_mismatch(_m(spark, base_dir))


def relisting_price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.relisting_price_change(_m(spark, base_dir))
