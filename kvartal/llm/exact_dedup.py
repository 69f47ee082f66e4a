"""Exact duplicates: frequent digests are settled map-side, the rest by a shuffle.

A Misra-Gries summary (Spark's ``freqItems``) names every digest that may hold
more than a fixed share of the rows. One aggregation verifies them, and the
winners, at most one per counter of the summary, are broadcast. So a text that
fills a third of the corpus never meets in one task; the remaining digests are
rare by construction and take an ordinary shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.llm.staging import row_numbers, staged

# share of all rows above which a digest is handled without a shuffle; the summary
# holds its inverse in counters, which bounds what is broadcast
FREQUENT_SHARE = 1 / 1000


def normalised(text: Column) -> Column:
    """Text with every run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def elect(rows: DataFrame, key: str, order: Column, share: float = FREQUENT_SHARE) -> DataFrame:
    """Add ``winner`` (least ``order`` among rows of equal ``key``) and ``group_size``.

    ``rows`` is read several times, so it should be a stored table. ``key``
    must not be null.
    """
    keyed = rows.withColumns({"_order": order, "_short": F.xxhash64(key)})
    found = keyed.stat.freqItems(["_short"], share).first()
    candidates = list(found[0] or []) if found else []
    groups = [F.min("_order").alias("winner"), F.count("*").alias("group_size")]
    is_candidate = F.col("_short").isin(candidates) if candidates else F.lit(False)
    frequent = keyed.where(is_candidate).groupBy(key).agg(*groups)
    rare = keyed.where(~is_candidate)
    parts = [rare.join(rare.groupBy(key).agg(*groups).hint("merge"), key)]
    if candidates:
        # one row for each counter of the summary at most
        parts.append(keyed.where(is_candidate).join(F.broadcast(frequent), key))
    return reduce(DataFrame.unionByName, parts).drop("_order", "_short")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Find texts that are equal up to the amount of white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document that
    stays), ``group_size``, ``kept`` and ``text_sha256``. The smallest id stays,
    a null id only where there is no other; of rows repeated with one id exactly
    one is kept. Null and empty texts are equal. Other columns are ignored.
    """
    digests = staged(docs.select(
        row_numbers(docs).alias("_row"),
        F.col(id_column).alias("doc_id"),
        F.sha2(normalised(F.col(text_column)).cast("binary"), 256).alias("text_sha256"),
    ), "digests")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    return elect(digests, "text_sha256", order).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("winner._row")).alias("kept"), "text_sha256")
