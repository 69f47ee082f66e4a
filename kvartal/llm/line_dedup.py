"""Delete runs of lines that an earlier place already has.

Winnowing picks the smallest line hash of every window of lines, so two equal
runs as long as a window always share a fingerprint. Fingerprints that occur
more than once are the seeds; from each, the runs around it are compared in
both directions, and every run with an earlier equal loses its lines. Runs that
overlap add up, so a long repetition goes as a whole. A line with as many words
as a passage is a run by itself, also where it is all of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.staging import row_numbers, staged


def fingerprints(docs: DataFrame, run_lines: int) -> DataFrame:
    """One row per selected line: ``place`` of its document, ``print`` and the ``runs`` around it.

    ``docs`` has ``place``, ``hashes`` of the lines that count, and ``numbers``
    of those lines in the text.
    """
    last = F.size("hashes") - run_lines
    window = lambda start: F.slice("hashes", start + 1, run_lines)
    smallest = lambda start: start + F.array_position(window(start), F.array_min(window(start))).cast("int") - 1
    run = lambda start: F.struct(start.alias("start"), F.xxhash64(window(start)).alias("run"),
                                 F.slice("numbers", start + 1, run_lines).alias("lines"))
    seeds = F.array_distinct(F.transform(F.sequence(F.lit(0), last), smallest))
    around = F.transform(F.sequence(F.greatest(F.col("seed") - run_lines + 1, F.lit(0)), F.least("seed", last)), run)
    return (docs.where(last >= 0).withColumn("seed", F.explode(seeds))
            .select("place", F.element_at("hashes", F.col("seed") + 1).alias("print"), around.alias("runs")))


def long_lines(docs: DataFrame) -> DataFrame:
    """The same columns for every line that is a run by itself, as ``long`` of ``docs`` says."""
    line = F.struct(F.col("at").alias("start"), F.xxhash64(F.col("hashes")[F.col("at")]).alias("run"),
                    F.array(F.col("numbers")[F.col("at")]).alias("lines"))
    return docs.withColumn("at", F.explode("long")).select("place", line["run"].alias("print"), F.array(line).alias("runs"))


def dedup_lines(docs: DataFrame, run_lines: int = 2, line_words: int = 50, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Rewrite ``text_column`` without later repeats of ``run_lines`` or more lines.

    A single line counts as a run if it has ``line_words`` or more words.
    All columns stay; ``n_lines`` and ``n_removed`` are added or replaced. Of
    equal runs the one in the smallest id, and there the first, stays; null ids
    come last. Blank lines are no part of a run and are never deleted. A null
    text stays null, an empty one has one line. Repeated rows are documents of
    their own. ``docs`` is read twice and must give its rows in the same order,
    as a stored table does.
    """
    # the caller's columns travel in one, so their names can't clash with those used here
    rows = docs.select(row_numbers(docs).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.struct("*").alias("own"))
    lines = F.split("text", "\n", -1)
    filled = F.filter(F.transform(lines, lambda x, i: F.struct(F.trim(x).alias("line"), i.alias("number"))),
                      lambda x: x["line"] != "")
    place = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
    # so many words need a character each and one between them
    is_long = lambda x: (F.length(x["line"]) >= 2 * line_words - 1) & (F.regexp_count(x["line"], F.lit(r"\S+")) >= line_words)
    places = F.filter(F.transform("filled", lambda x, i: F.when(is_long(x), i)), lambda i: i.isNotNull())
    hashed = staged(rows.select(place.alias("place"), filled.alias("filled")).select(
        "place", F.transform("filled", lambda x: F.xxhash64(x["line"])).alias("hashes"),
        F.col("filled.number").alias("numbers"), places.alias("long")), "line-hashes")
    found = fingerprints(hashed, run_lines).union(long_lines(hashed))
    repeated = found.groupBy("print").count().where("count > 1").select("print")
    runs = (found.join(repeated.hint("merge"), "print").select("place", F.explode("runs").alias("run"))
            .select("run.run", F.struct("place", "run.start").alias("at"), "run.lines").distinct())
    first = runs.groupBy("run").agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1")
    removed = (runs.join(first.hint("merge"), "run").where(F.col("at") > F.col("first"))
               .groupBy(F.col("at.place.row").alias("row"))
               .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("removed")))
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    # the text is split once, outside of the function that looks up a line
    looked_up = F.transform(F.array(F.struct(lines.alias("lines"), kept.alias("kept"))), lambda both: F.transform(
        both["kept"], lambda i: F.get(both["lines"], i)))
    text = F.when(F.size(gone) > 0, F.array_join(looked_up[0], "\n")).otherwise(F.col("text"))
    own = [text.alias(c) if c == text_column else F.col("own")[c].alias(c) for c in docs.columns
           if c not in ("n_lines", "n_removed")]
    return rows.join(removed, "row", "left").select(
        *own, F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.size(gone).alias("n_removed"))
