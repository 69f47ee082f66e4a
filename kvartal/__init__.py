"""kvartal: Spark-native analytics for property-listing markets.

The library reads four tables (dwellings, their advertisements, settlements
and settlement types) and turns them into market reports: price and property
profiles, outlier trimming by exact percentiles, time on market by region,
seasonality of publications and removals, settlement rankings, data-quality
gates, streaming counters and simple price models.

Layout:

* ``kvartal.sources``    reading the tables with declared schemas, writing reports
* ``kvartal.functions``  column expressions: rounding rules, calendar, labels
* ``kvartal.operators``  reusable DataFrame operators (percentiles, trims, profiles)
* ``kvartal.plans``      the reports themselves, built from the operators
* ``kvartal.streaming``  Structured Streaming versions of the counters
* ``kvartal.jobs``       one ``(spark, base_dir)`` entry point per report
"""

__version__ = "0.1.0"
