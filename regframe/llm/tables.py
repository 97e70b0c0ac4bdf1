"""Reading, storing and splitting the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regframe.session import fresh_path


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts its lineage, so a lost executor doesn't repeat the work before it, and Spark
    knows the table's true size when it chooses between a broadcast and a shuffled join. Parquet is
    written and read in groups of rows, 100 at least, so a table whose single rows take megabytes
    needs a limit of ``rows_per_file``.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def bounded_sample(labelled: DataFrame, label_col: str, most: int) -> DataFrame:
    """``doc_id`` and label of at most ``most`` documents of each label, those with the least hash."""
    order = Window.partitionBy(label_col).orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = labelled.select("doc_id", label_col).withColumn("_rank", F.row_number().over(order))
    return ranked.filter(F.col("_rank") <= most).drop("_rank")
