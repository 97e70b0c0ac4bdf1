"""Batch progress from worker log lines: markers per batch, progress against the plan, and
stalls between polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regframe.functions.logs import is_done_line, marker_count
from regframe.operators.order import with_one_row
from regframe.sources.tables import read_table


def batch_markers(logs: DataFrame) -> DataFrame:
    """Per batch in the logs: record markers, whether it finished, line count and time span."""
    return logs.groupBy("batch_id").agg(
        F.coalesce(F.sum(marker_count(F.col("line"))), F.lit(0)).cast("long").alias("ok_count"),
        F.bool_or(is_done_line(F.col("line"))).alias("done"),
        F.count(F.lit(1)).alias("lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def log_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Record markers and completion per batch found in the logs."""
    return batch_markers(read_table(spark, folder, "batch_logs"))


def progress(plan: DataFrame, markers: DataFrame) -> DataFrame:
    """Per planned batch: markers logged, percent of expected, estimated page and status.
    Unplanned batches are ignored; ``batches_done`` counts complete batches in every row (a
    one-row count broadcast to the plan's rows)."""
    joined = plan.join(markers.select("batch_id", "ok_count", "done"), "batch_id", "left")
    ok = F.coalesce(F.col("ok_count"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("done").isNull(), "not started").when(F.col("done"), "complete").otherwise("running")
    )
    percent = F.when(F.col("expected_records") == 0, F.lit(0.0)).otherwise(
        F.try_divide(ok * 100.0, F.col("expected_records"))
    )
    out = joined.select(
        "batch_id",
        F.col("expected_records").cast("long"),
        ok.alias("ok_count"),
        percent.alias("percent"),
        (F.col("first_page") + F.floor(ok / 15)).cast("int").alias("page_estimate"),
        status.alias("status"),
    )
    done = out.agg(F.count_if(F.col("status") == "complete").cast("long").alias("batches_done"))
    return with_one_row(out, done)


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Progress of every planned batch, from its log lines."""
    plan = read_table(spark, folder, "batch_plan")
    return progress(plan, batch_markers(read_table(spark, folder, "batch_logs")))


def stalls(logs: DataFrame, interval_seconds: int = 60) -> DataFrame:
    """Polls at which a started, unfinished batch holds the same marker count as at the
    previous poll. Polls fall at ``t0 + k * interval`` (k >= 1) up to the last line, t0 being
    the first line of the table.

    Lines are first reduced to one row per (batch, poll bucket), so a batch with a third of
    all lines still aggregates in parallel; only the per-batch poll grid, bounded by the
    number of polls, is windowed per batch.
    """
    step = int(interval_seconds) * 1_000_000
    span = logs.agg(F.min(F.unix_micros("ts")).alias("_t0"), F.max(F.unix_micros("ts")).alias("_t1"))
    lines = with_one_row(logs.select("batch_id", F.unix_micros("ts").alias("_us"), "line"), span)
    bucket = F.greatest(F.ceil((F.col("_us") - F.col("_t0")) / step), F.lit(1)).cast("long")
    per_bucket = lines.groupBy("batch_id", bucket.alias("k")).agg(
        F.sum(marker_count(F.col("line"))).alias("ok"),
        F.bool_or(is_done_line(F.col("line"))).alias("done"),
        F.first("_t0").alias("_t0"),
        F.first("_t1").alias("_t1"),
    )
    last_poll = F.floor((F.col("_t1") - F.col("_t0")) / step).cast("long")
    batches = per_bucket.groupBy("batch_id").agg(
        F.min("k").alias("_first"),
        F.min(F.when(F.col("done"), F.col("k"))).alias("_done_at"),
        F.first("_t0").alias("_t0"),
        F.first(last_poll).alias("_last"),
    )
    top = F.least(F.col("_last"), F.coalesce(F.col("_done_at") - 1, F.col("_last")))
    grid = batches.where(top >= F.col("_first")).select(
        "batch_id", "_t0", "_first", F.explode(F.sequence(F.col("_first"), top)).alias("k")
    )
    filled = grid.join(per_bucket.select("batch_id", "k", "ok"), ["batch_id", "k"], "left")
    running = F.sum(F.coalesce(F.col("ok"), F.lit(0))).over(
        Window.partitionBy("batch_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = filled.withColumn("ok_count", running.cast("long"))
    stalled = counted.where((F.col("k") > F.col("_first")) & (F.coalesce(F.col("ok"), F.lit(0)) == 0))
    return stalled.select(
        "batch_id",
        F.timestamp_micros(F.col("_t0") + F.col("k") * step).alias("poll_ts"),
        "ok_count",
    )


def stalled_polls(spark: SparkSession, folder: str, interval_seconds: int = 60) -> DataFrame:
    """Polls at which an unfinished batch made no progress since the previous poll."""
    return stalls(read_table(spark, folder, "batch_logs"), interval_seconds)


# Reference SQL (DuckDB) over the captured tables, stating what the jobs above return.
_MARKS = "((length(line) - length(replace(line, '[OK]', ''))) // 4)"
_DONE = "(contains(line, 'COMPLETE') OR contains(line, 'SUCCESS'))"

LOG_MARKERS_SQL = f"""
SELECT batch_id, CAST(sum({_MARKS}) AS BIGINT) AS ok_count, bool_or({_DONE}) AS done,
       CAST(count(*) AS BIGINT) AS lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM batch_logs GROUP BY batch_id
"""

BATCH_PROGRESS_SQL = f"""
WITH m AS (SELECT batch_id, sum({_MARKS}) AS ok, bool_or({_DONE}) AS done FROM batch_logs GROUP BY 1),
p AS (
  SELECT b.batch_id, CAST(b.expected_records AS BIGINT) AS expected_records, CAST(coalesce(m.ok, 0) AS BIGINT) AS ok_count,
         CASE WHEN b.expected_records = 0 THEN 0.0 ELSE 100.0 * coalesce(m.ok, 0) / b.expected_records END AS percent,
         CAST(b.first_page + coalesce(m.ok, 0) // 15 AS INTEGER) AS page_estimate,
         CASE WHEN m.batch_id IS NULL THEN 'not started' WHEN m.done THEN 'complete' ELSE 'running' END AS status
  FROM batch_plan b LEFT JOIN m ON m.batch_id = b.batch_id
)
SELECT *, CAST(count(*) FILTER (WHERE status = 'complete') OVER () AS BIGINT) AS batches_done FROM p
"""

STALLED_POLLS_SQL = f"""
WITH span AS (SELECT min(ts) AS t0, max(ts) AS t1 FROM batch_logs),
polls AS (
  SELECT k, t0 + k * INTERVAL 60 SECOND AS poll_ts
  FROM span, range(1, CAST(floor((epoch_us(t1) - epoch_us(t0)) / 60000000) AS BIGINT) + 1) r(k)
),
at_poll AS (
  SELECT l.batch_id, p.k, p.poll_ts, sum({_MARKS}) AS ok_count, bool_or({_DONE}) AS done
  FROM polls p JOIN batch_logs l ON l.ts <= p.poll_ts
  GROUP BY 1, 2, 3
)
SELECT s.batch_id, s.poll_ts, CAST(s.ok_count AS BIGINT) AS ok_count
FROM at_poll s JOIN at_poll prev ON prev.batch_id = s.batch_id AND prev.k = s.k - 1
WHERE NOT s.done AND s.ok_count = prev.ok_count
"""
