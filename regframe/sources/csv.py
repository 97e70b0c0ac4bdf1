"""CSV export for spreadsheet users: a header, no index column, UTF-8 with a byte-order mark.

Spark has no ``utf-8-sig`` encoding, so the mark is put in front of the first header name;
every part file starts with its header and therefore with the mark.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV part files under ``path``, one per partition."""
    cols = df.columns
    if not cols:
        raise ValueError("nothing to write: the DataFrame has no columns")
    renamed = df.select(
        *[F.col(f"`{c}`").alias((BOM + c) if i == 0 else c) for i, c in enumerate(cols)]
    )
    (
        renamed.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by ``write_csv`` back, all columns as text, the mark removed."""
    df = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(*[F.col(f"`{c}`").alias(c.lstrip(BOM)) for c in df.columns])


def _headers(spark: SparkSession, pattern: str) -> dict[str, tuple[str, ...]]:
    """The header of each file that fits ``pattern``; only its first lines are read."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    headers = {}
    for status in store.globStatus(path) or []:
        if not status.isFile() or not status.getLen():
            continue
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(store.open(status.getPath()), "UTF-8"))
        try:
            # A label may hold line breaks, so the reader takes as many lines as the header has.
            headers[str(status.getPath())] = tuple(next(csv.reader(line + "\n" for line in iter(lines.readLine, None))))
        finally:
            lines.close()
    return headers


def read_csv_batches(spark: SparkSession, pattern: str) -> DataFrame:
    """All CSV files that fit ``pattern``, each with its own columns, as one table of text.

    Columns are matched by name and are null where a file lacks them. Files with the same header
    are read in one scan. A label that a header repeats gets the suffix ``.1``, ``.2`` and so on.
    ``file_name`` names each row's file.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path, header in _headers(spark, pattern).items():
        by_header.setdefault(header, []).append(path)
    if not by_header:
        raise FileNotFoundError(f"no file with a header fits {pattern}")
    tables = []
    for header, paths in by_header.items():
        labels: list[str] = []
        for label in (x.lstrip(BOM) for x in header):
            repeats = (f"{label}.{k}" if k else label for k in range(len(header)))
            labels.append(next(x for x in repeats if x not in labels))
        columns = ", ".join(f"c{i} string" for i in range(len(labels)))
        reader = spark.read.schema(columns).option("header", True).option("enforceSchema", True).option("multiLine", True)
        table = reader.option("escape", '"').option("encoding", "UTF-8").csv(paths)
        named = [F.col(f"c{i}").alias(label) for i, label in enumerate(labels)]
        tables.append(table.select(F.col("_metadata.file_name").alias("file_name"), *named))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
