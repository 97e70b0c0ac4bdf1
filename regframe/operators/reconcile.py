"""Reconciliation: gaps, duplicates, backfill and latest-snapshot selection.

Gap finding never materialises 1..N in one place: each group's range is cut into chunks of
``CHUNK`` numbers, the chunks are spread over tasks, and the numbers are anti-joined with the
ones present. A group of any size therefore splits across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regframe import presets

CHUNK = 100_000


def number_range(bounds: DataFrame, group: str, upper: str, out: str = "number") -> DataFrame:
    """Rows ``(group, number)`` for number in 1..upper of each bounds row, built in chunks."""
    n = F.col(upper).cast("long")
    chunks = bounds.where(n >= 1).select(
        group, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / CHUNK).cast("long"))).alias("_c")
    )
    return chunks.repartition(group, "_c").select(
        group,
        F.explode(
            F.sequence(F.col("_c") * CHUNK + 1, F.least((F.col("_c") + 1) * CHUNK, F.col("_n")))
        ).alias(out),
    )


def missing_numbers(df: DataFrame, group: str, number: str, upper: str | int = "rows",
                    out: str = "record_number") -> DataFrame:
    """Numbers in 1..N that no row of the group holds.

    ``upper``: ``'rows'`` (N is the group's row count, nulls and repeats included, so they can
    create or hide gaps), ``'max'`` (the largest number), or a fixed N.
    """
    if upper == "rows":
        bound = F.count(F.lit(1))
    elif upper == "max":
        bound = F.max(number)
    else:
        bound = F.lit(int(upper))
    bounds = df.groupBy(group).agg(bound.cast("long").alias("_upper"))
    expected = number_range(bounds, group, "_upper", out)
    held = df.where(F.col(number).isNotNull()).select(group, F.col(number).cast("long").alias(out)).distinct()
    return expected.join(held, [group, out], "left_anti").select(group, out)


def backfill_stats(merged: DataFrame, group: str, number: str, first_page: int, last_page: int,
                   page_size: int = presets.PAGE_SIZE) -> DataFrame:
    """Per group: rows, duplicates (rows beyond the first per number, nulls alike), gaps in
    1..rows, and whether the page range holds every expected record number.

    Rows are first counted per (group, number), so only one row per distinct number moves on.
    """
    lo = (first_page - 1) * page_size + 1
    hi = last_page * page_size
    expected = (last_page - first_page + 1) * page_size
    per_number = merged.groupBy(group, number).agg(F.count(F.lit(1)).alias("_cnt"))
    totals = per_number.groupBy(group).agg(
        F.sum("_cnt").alias("rows"), F.count(F.lit(1)).alias("_distinct")
    )
    # One totals row per group; groups here are licence kinds, a handful of rows. Joining
    # them by a shuffle on the group would send a whole kind to one task, so they are broadcast.
    joined = per_number.join(F.broadcast(totals), group)
    r = F.col(number)
    in_range = r.between(lo, hi)
    stats = joined.groupBy(group).agg(
        F.first("rows").alias("rows"),
        F.first("_distinct").alias("_distinct"),
        F.count_if(r.between(F.lit(1), F.col("rows"))).alias("_held"),
        F.coalesce(F.sum(F.when(in_range, F.col("_cnt"))), F.lit(0)).alias("range_rows"),
        F.count_if(in_range).alias("range_distinct"),
    )
    return stats.select(
        group,
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("duplicates"),
        (F.col("rows") - F.col("_held")).cast("long").alias("gaps"),
        F.col("range_rows").cast("long"),
        F.col("range_distinct").cast("long"),
        F.lit(expected).cast("long").alias("range_expected"),
        (F.col("range_distinct") == F.lit(expected)).alias("range_complete"),
    )


def latest_per_group(files: DataFrame, group: Column, stamp: str, key: str) -> DataFrame:
    """Of a small table of files, those holding the greatest stamp within their group."""
    tagged = files.select(key, stamp, group.alias("_grp"))
    newest = tagged.groupBy("_grp").agg(F.max(stamp).alias(stamp))
    return tagged.join(newest, ["_grp", stamp]).select(key).distinct()
