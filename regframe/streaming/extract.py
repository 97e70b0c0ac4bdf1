"""Detail pages extracted as they arrive.

The captured-page folder is read as a file stream; each micro-batch runs the same extraction
as the batch job and appends to a Parquet sink. The sink's commit log and the checkpoint make
the table exactly-once across stops and restarts: a batch that was cut off is redone from its
recorded offsets, and readers of the sink see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regframe.plans.detail import licence_records
from regframe.session import fresh_path
from regframe.sources.tables import read_stream, DETAIL_PAGES, source_file_count, table_path


def page_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Captured detail pages under ``source`` (a Parquet file, folder or glob) as a stream."""
    return read_stream(spark, source, DETAIL_PAGES, files_per_trigger)


def run_extraction(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> None:
    """Process every page file available now into the record table at ``sink``; rerunning
    with the same checkpoint resumes where the last run stopped.

    Whether micro-batches are spread over the cores is decided once, from the files the
    source holds at start: many files already give many splits per trigger, so only a source
    with fewer files than cores pays a shuffle of the raw pages before the parse."""
    few_files = source_file_count(spark, source) < spark.sparkContext.defaultParallelism
    records = licence_records(page_stream(spark, source, files_per_trigger), spread_input=few_files)
    query = (
        records.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_extract_pages(spark: SparkSession, folder: str, sink: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Stream the captured detail pages into the licence record table and return the table."""
    base = fresh_path(spark, "record_stream")
    sink = sink or f"{base}/records"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_extraction(spark, table_path(folder, "detail_pages"), sink, checkpoint)
    return spark.read.parquet(sink)
