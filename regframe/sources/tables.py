"""Declared schemas of the captured tables, and a reader that applies them.

Every table is read with its schema declared, so no job depends on inference, and Parquet
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DETAIL_PAGES = (
    "capture_id bigint, licence_kind string, _page_number int, _row_on_page int, "
    "_worker_id int, captured_at timestamp, html string"
)
LISTING_PAGES = "listing_id bigint, licence_kind string, _page_number int, captured_at timestamp, html string"
ROOFTOP_PAYLOADS = "payload_id bigint, fetched_at timestamp, payload string"
BATCH_PLAN = "batch_id string, first_page int, last_page int, expected_records bigint"
BATCH_LOGS = "batch_id string, ts timestamp, line string"
EXPORT_ROWS = (
    "file_name string, sheet_name string, snapshot_ts timestamp, row_no int, "
    "cells array<struct<name:string,value:string>>"
)

SCHEMAS = {
    "detail_pages": DETAIL_PAGES,
    "listing_pages": LISTING_PAGES,
    "rooftop_payloads": ROOFTOP_PAYLOADS,
    "batch_plan": BATCH_PLAN,
    "batch_logs": BATCH_LOGS,
    "export_rows": EXPORT_ROWS,
}


BYTES_PER_TRIGGER = 64 * 2**30


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a Parquet file or folder of files)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read captured table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming a table: a folder of files streams as is; a
    single file streams from its parent folder, filtered to its own name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return str(hpath.getParent()), hpath.getName()


def source_file_count(spark: SparkSession, path: str) -> int:
    """How many files a stream over ``path`` starts with (a listing; no data is read)."""
    folder, name = stream_source(spark, path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.listStatus(hpath)
    return sum(1 for st in statuses if st.isFile() and (name is None or st.getPath().getName() == name))


def read_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table's Parquet files, with a declared schema.

    A trigger takes ``files_per_trigger`` files, or else files of about ``BYTES_PER_TRIGGER``, so a
    stop in a long backlog costs one such part and not the whole.
    """
    folder, name = stream_source(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.parquet(folder)
