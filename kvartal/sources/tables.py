"""The four listing tables: declared schemas, checked reads, the table bundle.

A listing is a dwelling (``flats``) plus its advertisement
(``advertisement``), joined on ``id``. Dwellings point to a settlement
(``city``) and a settlement type (``settlement_type``).

Reads are strict: a missing column, or a stored type that cannot be widened
losslessly to the declared one, fails the job before any work is done.
Column pruning and predicate pushdown still reach the Parquet scan because
the checked read is a plain ``select`` over ``spark.read.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLATS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("type_id", T.StringType()),
    T.StructField("total_area", T.DoubleType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("balcony", T.DoubleType()),
    T.StructField("ceiling_height", T.DoubleType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("parks_around3000", T.DoubleType()),
])

ADVERTISEMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_day_exposition", T.DateType()),
    T.StructField("days_exposition", T.DoubleType()),
    T.StructField("last_price", T.DoubleType()),
])

CITY = T.StructType([
    T.StructField("city_id", T.StringType()),
    T.StructField("city", T.StringType()),
])

SETTLEMENT_TYPE = T.StructType([
    T.StructField("type_id", T.StringType()),
    T.StructField("type", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "flats": FLATS,
    "advertisement": ADVERTISEMENT,
    "city": CITY,
    "settlement_type": SETTLEMENT_TYPE,
}

# key column of each table
KEYS: dict[str, str] = {
    "flats": "id",
    "advertisement": "id",
    "city": "city_id",
    "settlement_type": "type_id",
}

# stored type -> declared types it may be widened to without loss
_WIDENINGS = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.LongType: (),
    T.FloatType: (T.DoubleType,),
}


# up to this many dwellings the session's settings decide how many tasks join the fact tables
FEW_LISTINGS = 5_000_000
# dwellings for one task of a larger join
LISTINGS_PER_TASK = 1_000_000


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it in an unreadable type."""


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    return isinstance(declared, _WIDENINGS.get(type(stored), ()))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(raw: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``raw`` with declared types."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in raw.schema.fields}
    columns = []
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        kind = stored[field.name]
        if not _readable_as(kind, field.dataType):
            raise SchemaMismatch(
                f"table {name}: column {field.name} is stored as {kind.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
        col = raw[field.name]
        columns.append(col if kind == field.dataType else col.cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema (checked)."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown listing table {name!r}")
    return conform(spark.read.parquet(table_path(base_dir, name)), name)


def join_on_id(left: DataFrame, right: DataFrame, how: str = "inner", tasks: int | None = None) -> DataFrame:
    """Join two listing-sized tables on ``id`` with a shuffle (sort-merge) join.

    Both sides grow with the market, so neither may be broadcast: the hint
    keeps the planner from copying a fact table to every executor when its
    files merely look small. ``id`` is unique on both sides, so the join has
    no hot key. Tables bucketed by ``id`` join without the shuffle.

    Shuffled ids compress to a few bytes, so partitions that look small hold
    millions of rows, and a task sorts and groups all of its own. ``tasks``
    fixes their number, see :attr:`Listings.join_tasks`.
    """
    if tasks:
        left, right = left.repartition(tasks, "id"), right.repartition(tasks, "id")
    return left.join(right.hint("merge"), "id", how)


@dataclass(frozen=True)
class Listings:
    """The four listing tables as DataFrames."""

    flats: DataFrame
    advertisement: DataFrame
    city: DataFrame
    settlement_type: DataFrame
    # tasks for a join of the fact tables; None leaves it to the session's settings
    join_tasks: int | None = None
    # takes what a report reads several times; a run of many reports stores it
    keep: Callable[[DataFrame], DataFrame] = lambda df: df

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def advertised(self) -> DataFrame:
        """Advertisements inner-joined to their dwellings on ``id``."""
        return join_on_id(self.advertisement, self.flats, tasks=self.join_tasks)


def load_listings(spark: SparkSession, base_dir: str) -> Listings:
    """Read all four tables from a folder of Parquet files.

    The dwellings are counted, from the files' footers, to size joins.
    """
    tables = {name: read_table(spark, base_dir, name) for name in SCHEMAS}
    dwellings = tables["flats"].count()
    return Listings(**tables, join_tasks=ceil(dwellings / LISTINGS_PER_TASK) if dwellings > FEW_LISTINGS else None)
