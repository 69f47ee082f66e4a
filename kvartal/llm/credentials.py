"""Find credentials, also those whose parts mean little alone.

Some patterns are telling by themselves: an assignment to a name such as
``password``, an access key, a long hexadecimal number. Others are weak: a user
name, a random-looking word, an address of a service. Weak ones are reported
only where complementary parts stand close together: an identifier needs a
secret within reach and a secret an identifier, an address needs both.

All texts are searched with built-in expressions; only the places of matches
are shuffled. Joining each part with the nearest ones of the other roles takes
one pass over the sorted parts of a text, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.staging import staged

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
# kinds in the order in which spans at one place are listed; the first three are telling alone
PATTERNS = {
    "assign": rf"(?i)(password|passwd|secret|token|api_?key){VALUE}([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "identifier": rf"ASIA[A-Z0-9]{{16}}|(?i:access_?key_?id|client_?id|user_?name|user|login){VALUE}[A-Za-z0-9@._-]{{3,}}",
    "secret": rf"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{{40}}(?![A-Za-z0-9+/])|(?i:pwd|pass|private_?key|access_?key){VALUE}[^\s\"',;]{{6,}}",
    "endpoint": rf"(?i:https?|s3|ftp|amqp|redis|mongodb|mysql|postgres(?:ql)?)://[^\s\"'<>]+|(?i:host|endpoint|server){VALUE}[A-Za-z0-9.-]{{4,}}",
}
KINDS = list(PATTERNS)
ALONE = 3
ROLES = {"identifier": ("access", "identifier"), "secret": ("assign", "hex", "secret")}
MIN_VALUE = 6  # characters of an assigned value


def matches(text: Column, kind: str) -> Column:
    """Matches of one kind as structs: ``kind``, characters since the last match, ``length``, ``valid``."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, PATTERNS[kind], -1)
    valid = lambda match: F.length(F.regexp_extract(match, PATTERNS[kind], 2)) >= MIN_VALUE if kind == "assign" else F.lit(True)
    return F.when(F.size(found) > 0, F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda match, gap: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("length"),
        valid(match).alias("valid")))).otherwise(F.array())


def near(role: str, reach: int) -> Column:
    """Whether a part of a role, other than the row itself, lies within ``reach`` characters."""
    is_role = F.col("kind").isin([KINDS.index(kind) for kind in ROLES[role]])
    text = Window.partitionBy("row")
    earlier = text.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    # the same frame in reverse order: a frame that ends with the partition would be summed anew for every row
    later = text.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") - F.max(F.when(is_role, F.col("end"))).over(earlier) <= reach
    after = F.min(F.when(is_role, F.col("start"))).over(later) - F.col("end") <= reach
    return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x["kind"]), x["start"], x["end"])), ",")


def find_credentials(docs: DataFrame, reach: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Places of credentials in whole texts.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access`` and
    ``n_hex`` count the spans that are telling alone, ``base_sha256`` is the
    digest of their list, and ``spans`` lists all spans as ``kind:start:end``,
    in code points, by start. Weak parts count as close if at most ``reach``
    characters lie between them. Null and empty texts have no spans; rows of
    equal ids stay apart; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    searched = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    strong = F.concat(*[matches(F.col("text"), kind) for kind in KINDS[:ALONE]])
    searched = searched.select("doc_id", "text", strong.alias("strong"), matches(F.col("text"), "identifier").alias("ids"))
    # without an identifier nothing weak can be reported
    linkable = (F.size("ids") > 0) | F.exists("strong", lambda x: x["kind"] == KINDS.index("access"))
    weak = F.concat("ids", matches(F.col("text"), "secret"), matches(F.col("text"), "endpoint"))
    parts = staged(searched.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                   F.concat("strong", F.when(linkable, weak).otherwise(F.array())).alias("parts")), "parts")

    running = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(running)
    spans = (parts.where(F.size("parts") > 0).select("row", "doc_id", F.posexplode("parts").alias("at", "part"))
             .select("row", "doc_id", "at", "part.*").repartition("row")
             .withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("valid"))
    linked = spans.withColumns({"by_id": near("identifier", reach), "by_secret": near("secret", reach)})
    is_kind = lambda kind: F.col("kind") == KINDS.index(kind)
    reported = ((F.col("kind") < ALONE) | (is_kind("identifier") & F.col("by_secret")) | (is_kind("secret") & F.col("by_id"))
                | (is_kind("endpoint") & F.col("by_id") & F.col("by_secret")))
    grouped = linked.groupBy("row").agg(F.array_sort(F.collect_list(
        F.when(reported, F.struct("start", "kind", "end")))).alias("spans"))
    none = F.array().cast(grouped.schema["spans"].dataType)
    whole = parts.select("row", "doc_id").join(grouped, "row", "left").withColumn("spans", F.coalesce("spans", none))
    alone = F.filter("spans", lambda x: x["kind"] < ALONE)
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    return whole.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:ALONE]],
                        F.sha2(listed(alone).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
