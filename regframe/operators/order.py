"""Total-order ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are range-sorted across tasks, stored with ``monotonically_increasing_id`` (partition id
in the high bits, position in the low bits), and each partition's offset is added from a table
of per-partition counts, which has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def store_ranked(df: DataFrame, order: list[Column], path: str, rank: str = "rank") -> DataFrame:
    """Write ``df`` sorted by ``order`` to ``path`` and return it read back with a 1-based
    ``rank`` column giving each row's position in that order."""
    spark = df.sparkSession
    df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    part = F.shiftright("_mid", _LOW_BITS)
    counts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.shiftright("_mid", _LOW_BITS), _LOW_BITS)
    # One offset row per stored partition: a size bound that makes the broadcast safe.
    ranked = stored.withColumn("_part", part).join(F.broadcast(offsets), "_part", "left")
    return ranked.withColumn(rank, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("long")).drop(
        "_part", "_off", "_mid"
    )


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of ``one_row``, a global aggregate, to every row of ``df``.

    An aggregate without grouping keys has exactly one row whatever its input size, which is
    the bound that makes broadcasting it safe: ``df`` is neither shuffled nor moved to one task.
    """
    return df.crossJoin(F.broadcast(one_row))
