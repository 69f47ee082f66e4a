"""Linear models of the time-on-market and price analyses.

Both are ordinary least squares with an intercept and no regularisation,
fitted by Spark ML's normal-equation solver: the feature cross-products are
summed by a distributed aggregation and only the small k x k system is
solved on the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.functions.labels import CORE_CITY
from kvartal.sources.tables import Listings


def fit_ols(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """OLS coefficients as rows ``(term, coefficient)``, intercept first."""
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df.select(F.col(label).cast("double").alias("_label"),
                  *[F.col(c).cast("double").alias(c) for c in features]))
    model = LinearRegression(featuresCol="_features", labelCol="_label", solver="normal",
                             regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                             standardization=False).fit(assembled)
    rows = [("intercept", float(model.intercept))]
    rows += [(name, float(v)) for name, v in zip(features, model.coefficients.toArray())]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double")


def days_on_market_model(m: Listings, core: str = CORE_CITY) -> DataFrame:
    """Days on market of closed listings from dwelling features."""
    rows = (m.advertised().join(m.city, "city_id", "inner")
            .where(F.col("days_exposition").isNotNull() & F.col("total_area").isNotNull()
                   & F.col("rooms").isNotNull() & F.col("floor").isNotNull()
                   & F.col("last_price").isNotNull() & (F.col("total_area") > 0))
            .select("days_exposition", "total_area", "rooms", "floor",
                    (F.col("last_price") / F.col("total_area")).alias("unit_price"),
                    F.when(F.col("city") == core, 1).otherwise(0).alias("is_core"),
                    F.when(F.col("balcony").isNotNull() & (F.col("balcony") > 0), 1)
                    .otherwise(0).alias("has_balcony")))
    return fit_ols(rows, "days_exposition",
                   ["total_area", "rooms", "floor", "unit_price", "is_core", "has_balcony"])


def unit_price_model(m: Listings, core: str = CORE_CITY, base_year: int = 2015) -> DataFrame:
    """Log price per square metre from region, rooms, area, ceiling and year."""
    rows = (m.advertised().join(m.city, "city_id", "inner")
            .where((F.col("last_price") > 0) & (F.col("total_area") > 0)
                   & F.col("rooms").isNotNull() & F.col("ceiling_height").isNotNull())
            .select(F.log(F.col("last_price") / F.col("total_area")).alias("log_price"),
                    F.when(F.col("city") == core, 1).otherwise(0).alias("is_core"),
                    "rooms", "total_area", "ceiling_height",
                    (F.year("first_day_exposition") - base_year).alias("pub_year")))
    return fit_ols(rows, "log_price",
                   ["is_core", "rooms", "total_area", "ceiling_height", "pub_year"])
