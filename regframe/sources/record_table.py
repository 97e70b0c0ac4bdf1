"""A stored table of licence records in ranges of record numbers, so that later rows rewrite their
own ranges only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe.sources.snapshot import stage

#: Record numbers in one range: a thousand listing pages.
RANGE_RECORDS = 15_000

_PARTS = ["kind", "record_range"]


def _in_ranges(df: DataFrame, size: int) -> DataFrame:
    """Rows without a record number lie in range -1."""
    number = F.floor((F.col("_record_number") - 1) / size)
    return df.withColumn("record_range", F.greatest(F.coalesce(number, F.lit(-1)), F.lit(-1)).cast("int"))


def _write(df: DataFrame, path: str, mode: str) -> None:
    order = [*_PARTS, F.asc_nulls_last("_record_number"), "file_name", "row_no"]
    df.orderBy(*order).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*_PARTS).parquet(path)


def write_record_table(records: DataFrame, path: str, size: int = RANGE_RECORDS) -> None:
    """Store ``records`` at ``path``, a folder for each kind and range, sorted by record number."""
    _write(_in_ranges(records, size), path, "errorifexists")


def read_record_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def add_recovered(spark: SparkSession, path: str, recovered: DataFrame, size: int = RANGE_RECORDS) -> None:
    """Add rows to the table at ``path``, rewriting the ranges that they fall into and no others.

    Rows that these ranges already hold of the same files are replaced, so adding a file again
    changes nothing. ``size`` must be the one that the table was written with.
    """
    new = stage(_in_ranges(recovered, size), "recovered")
    # At most as many as the table has folders, which the driver lists anyway.
    touched = new.select(*_PARTS).distinct().collect()
    if not touched:
        return

    def is_part(kind: str | None, number: int) -> Column:
        return F.col("kind").eqNullSafe(F.lit(kind)) & (F.col("record_range") == number)

    held = read_record_table(spark, path).filter(reduce(Column.__or__, (is_part(*part) for part in touched)))
    kept = held.join(new.select("file_name").distinct(), "file_name", "left_anti")
    _write(stage(kept.unionByName(new), "refilled-ranges"), path, "overwrite")
