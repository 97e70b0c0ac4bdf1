"""Batch progress kept up to date from a stream of log lines.

Markers per batch are a streaming aggregation (state in the checkpoint, so a restart neither
loses nor double-counts a line). Each trigger joins the current totals to the static plan in
``foreachBatch``, so batches without any line still show as not started, and publishes a new
version of the progress table; readers keep the last whole one. Completion is an OR over every line seen, so it never reverts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regframe.plans.logs import batch_markers, progress
from regframe.session import fresh_path
from regframe.sources.stores import read_version, write_version
from regframe.sources.tables import read_stream, BATCH_LOGS, read_table, table_path


def log_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, BATCH_LOGS, files_per_trigger)


def run_progress(spark: SparkSession, plan: DataFrame, source: str, table: str, checkpoint: str,
                 files_per_trigger: int | None = None) -> None:
    """Consume all log files available now and leave the latest progress at ``table``."""
    markers = batch_markers(log_stream(spark, source, files_per_trigger))

    def publish(totals: DataFrame, epoch: int) -> None:
        totals.persist()
        write_version(progress(plan, totals), table, epoch)
        totals.unpersist()

    query = (
        markers.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_batch_progress(spark: SparkSession, folder: str, table: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Batch progress from the log lines read as a stream; returns the final progress table."""
    base = fresh_path(spark, "progress_stream")
    table = table or f"{base}/progress"
    checkpoint = checkpoint or f"{base}/checkpoint"
    plan = read_table(spark, folder, "batch_plan")
    run_progress(spark, plan, table_path(folder, "batch_logs"), table, checkpoint)
    return read_version(spark, table)
