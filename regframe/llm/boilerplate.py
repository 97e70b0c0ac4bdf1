"""Removal of lines that a site repeats on many of its pages.

The share of a host's pages that hold a line tells boilerplate (menus, notices, footers) from
content, whatever the host's size. Slightly changed copies of one text would make its lines look
frequent too, so pages that mostly repeat others count as one. Lines are compared without the
spaces, tabs and carriage returns around them and by a 64-bit hash with their length; blank lines
always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe.llm.tables import read_corpus, stored


def _key(line: Column) -> Column:
    line = F.trim(line, F.lit(" \t\r"))
    return F.struct(F.xxhash64(line).alias("hash"), F.length(line).alias("length"))


def _length(keys: Column) -> Column:
    return F.aggregate(keys, F.lit(0).cast("long"), lambda total, k: total + k["length"])


def boilerplate_lines(docs: DataFrame, host: Column, ratio: float) -> DataFrame:
    """Per ``host``, the keys of lines that two pages and more than ``ratio`` of its pages hold.

    Pages with the same text count as one, and a line counts once a page. Lines on more than half of
    a host's pages, if it has four or more, are boilerplate at once. Any other line counts one page
    for each that is mostly its own text, and one for all those whose remaining text is mostly
    such frequent lines: those are copies of each other. A host has at most its mean number of
    lines a page divided by ``ratio`` frequent lines, so the list of each stays short however many
    pages there are.
    """
    page = F.struct(F.xxhash64("text").alias("hash"), F.length("text").alias("length")).alias("page")
    lines = F.filter(F.array_distinct(F.transform(F.split("text", "\n"), _key)), lambda k: k["length"] > 0)
    own = docs.filter(F.col("text").isNotNull()).select(host.alias("host"), page, lines.alias("lines"))
    pages = own.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    counts = own.select("host", "page", F.explode("lines").alias("line")).distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages"))
    frequent = counts.filter(F.col("pages") > 1).join(pages, "host").filter(F.col("pages") > ratio * F.col("host_pages"))
    everywhere = (F.col("host_pages") >= 4) & (2 * F.col("pages") > F.col("host_pages"))
    listed = frequent.groupBy("host", "host_pages").agg(
        F.collect_list(F.when(everywhere, F.col("line"))).alias("sure"), F.collect_list(F.when(~everywhere, F.col("line"))).alias("open")
    )
    listed = stored(listed, "frequent-lines")

    judged = own.join(listed.filter(F.size("open") > 0), "host")
    judged = judged.withColumn("lines", F.filter("lines", lambda k: ~F.array_contains("sure", k)))
    judged = judged.withColumn("shared", F.filter("lines", lambda k: F.array_contains("open", k))).filter(F.size("shared") > 0)
    copied = 2 * _length(F.col("shared")) > _length(F.col("lines"))
    places = judged.select("host", "host_pages", F.when(~copied, F.col("page")).alias("page"), F.explode("shared").alias("line")).distinct()
    met = places.groupBy("host", "host_pages", "line").agg(F.count(F.lit(1)).alias("pages"))
    found = met.filter((F.col("pages") > 1) & (F.col("pages") > ratio * F.col("host_pages"))).select("host", "line")
    found = found.unionByName(listed.select("host", F.explode("sure").alias("line")))
    return found.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, host_col: str = "source", ratio: float = 0.02) -> DataFrame:
    """All columns of ``docs`` with boilerplate lines taken out of ``text``, and ``n_removed``, the
    number of lines taken out.

    A line goes from every page if more than ``ratio`` of the host's different pages hold it, where
    slightly changed copies are one page. On a host so small that one page is more than that, it
    takes two. A page of nothing else is left
    empty. A null host is the host with the empty name. A null text stays null and is no page.
    """
    host = F.coalesce(F.col(host_col), F.lit(""))
    found = stored(boilerplate_lines(docs.select(host_col, "text"), host, ratio), "boilerplate")
    found = found.select(F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_lines"), _key(line)))
    joined = docs.join(found, host == F.col("_host"), "left")
    joined = joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
    return joined.select(
        *(F.coalesce(F.array_join("_kept", "\n"), "text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_removed"),
        F.when(F.col("_kept").isNotNull(), F.size(lines) - F.size("_kept")).otherwise(0).alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's id, remaining text and number of removed lines."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc_id", "text", "n_removed")
