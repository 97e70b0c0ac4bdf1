"""Stall alerts from the log stream, by event time.

A stateful processor holds each batch's progress and its lines of the last ``delay``. Once event
time has moved on by that delay, lines are taken in the order of their time, and an alert that
follows from them is final. Timers end a wait that no further line ends, and remove a finished
batch ``keep`` after its completion. So the state holds running batches and recent lines only.

Lines older than the delay allows come too late to count and go to a table of their own. Alerts
that recent lines imply are published too and corrected with each trigger, so what readers see
equals one batch run over all lines so far, late ones aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from regframe.functions.logs import is_done_line, marker_count
from regframe.operators.order import with_one_row
from regframe.session import fresh_path, ship_package
from regframe.sources.stores import read_version, write_version
from regframe.sources.tables import table_path
from regframe.streaming.progress import log_stream

#: What a processor says about a batch. ``kind`` is ``final`` or ``open`` for an alert, ``late`` for a
#: line, and ``last`` for where the batch stands: no ``since`` if it has ended or its alert is out.
#: ``since``, ``at`` and ``until`` (the newest line of the trigger) are microseconds.
SAID = "batch_id string, kind string, since bigint, at bigint, until bigint, ok_count bigint, line string"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stall_alerts(lines: DataFrame, limit_seconds: int = 60) -> DataFrame:
    """Times at which a started, unfinished batch had gained no record for ``limit_seconds``.

    A batch starts with its first line and ends with its first completion line, or goes on until
    the last line of any batch. Returns ``batch_id``, ``stalled_since`` (its start or last record),
    ``alert_at`` and ``ok_count``, the records until then.
    """
    marks = marker_count(F.col("line"))
    times = lines.groupBy("batch_id", "ts").agg(
        F.coalesce(F.sum(marks), F.lit(0)).alias("records"), F.bool_or(is_done_line(F.col("line"))).alias("done")
    )
    whole = Window.partitionBy("batch_id")
    timed = with_one_row(times, times.agg(F.max("ts").alias("now")))
    timed = timed.withColumn("start", F.min("ts").over(whole)).withColumn("end", F.coalesce(F.min(F.when(F.col("done"), F.col("ts"))).over(whole), "now"))
    steps = timed.filter(((F.col("records") > 0) | (F.col("ts") == F.col("start"))) & (F.col("ts") <= F.col("end")))
    order = Window.partitionBy("batch_id").orderBy("ts")
    seen = steps.withColumn("ok_count", F.sum("records").over(order)).withColumn("next", F.coalesce(F.lead("ts").over(order), "end"))
    due = F.col("ts") + F.make_dt_interval(secs=F.lit(limit_seconds))
    return seen.filter(F.col("next") > due).select("batch_id", F.col("ts").alias("stalled_since"), due.alias("alert_at"), "ok_count")


class StallProcessor(StatefulProcessor):
    """Follows one batch's lines (``at`` in microseconds, ``records``, ``done``, ``line``) by event time."""

    def __init__(self, limit: int, keep: int) -> None:
        self.limit, self.keep = limit, keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.progress = handle.getValueState("progress", "last bigint, ok_count bigint, done bigint, alerted boolean")
        self.recent = handle.getListState("recent", "at bigint, records bigint, done boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = max(timerValues.getCurrentWatermarkInMs(), 0) * 1000
        lines = pd.concat(rows)
        late = lines[lines["at"] < now]
        yield self._said(key, [("late", None, at, None, None, line) for at, line in zip(late["at"], late["line"], strict=True)])
        lines = lines[lines["at"] >= now]
        if len(lines):
            times = lines.groupby("at", as_index=False).agg({"records": "sum", "done": "any"})
            self.recent.appendList([(int(a), int(n), bool(d)) for a, n, d in times.itertuples(index=False)])
            yield self._settled(key, now, int(times["at"].max()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._settled(key, timerValues.getCurrentWatermarkInMs() * 1000, None)

    def close(self) -> None:
        pass

    def _said(self, key, rows: list[tuple]) -> pd.DataFrame:
        columns = ["kind", "since", "at", "until", "ok_count", "line"]
        said = pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in ("since", "at", "until", "ok_count")})
        said.insert(0, "batch_id", key[0])
        return said

    def _step(self, state: tuple, at: int, records: int, done: bool) -> tuple[tuple, list[tuple]]:
        """The progress after a line, and the alert that was due before it."""
        last, ok_count, ended, alerted = state
        if ended is not None:
            return state, []
        if last is None:
            return (at, records, at if done else None, False), []
        alerts = [(last, last + self.limit, ok_count)] if at > last + self.limit and not alerted and (records or done) else []
        if records:
            last, ok_count, alerted = at, ok_count + records, False
        return (last, ok_count, at if done else None, alerted or bool(alerts and not records)), alerts

    def _settled(self, key, now: int, until: int | None) -> pd.DataFrame:
        """Take all lines before ``now`` for good, and say what the later ones imply so far."""
        state = tuple(self.progress.get()) if self.progress.exists() else (None, 0, None, False)
        recent = sorted(tuple(x) for x in self.recent.get()) if self.recent.exists() else []
        said, waiting = [], []
        for line in recent:
            if line[0] >= now:
                waiting.append(line)
                continue
            state, alerts = self._step(state, *line)
            said += [("final", since, at, None, n, None) for since, at, n in alerts]
        last, ok_count, ended, alerted = state
        if last is not None and ended is None and not alerted and last + self.limit < now:
            said.append(("final", last, last + self.limit, None, ok_count, None))
            state = last, ok_count, ended, True
        after = state
        for line in waiting:
            after, alerts = self._step(after, *line)
            said += [("open", since, at, None, n, None) for since, at, n in alerts]
        last, ok_count, ended, alerted = after
        said.append(("last", None if ended is not None or alerted else last, None, until, ok_count, None))

        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        last, _, ended, alerted = state
        if ended is not None and not waiting and ended + self.keep < now:
            self.progress.clear()
            self.recent.clear()
            return self._said(key, said)
        if last is not None:
            self.progress.update(state)
        if waiting:
            self.recent.put(waiting)
        else:
            self.recent.clear()
        due = [line[0] for line in waiting[:1]]
        if ended is not None:
            due.append(ended + self.keep)
        elif last is not None and not alerted:
            due.append(last + self.limit)
        if due:
            self.handle.registerTimer(min(due) // 1000 + 1)
        return self._said(key, said)


@contextmanager
def rocks_state(spark: SparkSession) -> Iterator[None]:
    """Start streams with the state store that stateful processors need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, ROCKS)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def run_alerts(spark: SparkSession, source: str, table: str, checkpoint: str, limit_seconds: int = 60, delay: str = "1 hour",
               keep_seconds: int = 86_400, files_per_trigger: int | None = None) -> None:
    """Consume every log file available now and publish the alerts at ``table``; rerunning with
    the same checkpoint resumes where the last run stopped.

    A finished batch leaves the state ``keep_seconds`` after its completion. If its id is used again
    after that, a new run of the batch has started.
    """
    ship_package(spark)
    lines = log_stream(spark, source, files_per_trigger).withWatermark("ts", delay)
    # Without the column that has the watermark, Spark hands late lines over instead of dropping them.
    timed = lines.select(
        "batch_id", F.unix_micros("ts").alias("at"), marker_count(F.col("line")).cast("bigint").alias("records"),
        is_done_line(F.col("line")).alias("done"), "line",
    )
    processor = StallProcessor(limit_seconds * 1_000_000, keep_seconds * 1_000_000)
    said = timed.groupBy("batch_id").transformWithStateInPandas(processor, SAID, "Update", "EventTime")

    def publish(rows: DataFrame, epoch: int) -> None:
        rows.persist()
        for kind in ("final", "late"):
            rows.filter(F.col("kind") == kind).write.mode("overwrite").parquet(f"{table}/{kind}/epoch={epoch}")
        new = rows.filter(F.col("kind").isin("open", "last"))
        if epoch:
            # A batch's latest word replaces what was open about it; the row without a batch has the newest line.
            before = read_version(spark, f"{table}/open")
            new = new.unionByName(before.join(new.select("batch_id").distinct(), "batch_id", "left_anti"))
        newest = new.agg(F.max("until").alias("until")).selectExpr("CAST(NULL AS string) AS batch_id", "'newest' AS kind", "until")
        kept = new.filter(F.col("since").isNotNull()).withColumn("until", F.lit(None).cast("bigint"))
        write_version(kept.unionByName(newest, allowMissingColumns=True), f"{table}/open", epoch)
        rows.unpersist()

    with rocks_state(spark):
        query = (
            said.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )
    query.awaitTermination()


def read_alerts(spark: SparkSession, table: str, limit_seconds: int = 60) -> DataFrame:
    """All alerts that the lines published at ``table`` imply so far."""
    limit = limit_seconds * 1_000_000
    final = spark.read.schema(SAID).parquet(f"{table}/final")
    still = read_version(spark, f"{table}/open")
    newest = still.filter(F.col("kind") == "newest").agg(F.max("until").alias("newest"))
    waits = with_one_row(still.filter(F.col("kind") == "last"), newest).filter(F.col("since") + limit < F.col("newest"))
    waits = waits.withColumn("at", F.col("since") + limit)
    columns = ["batch_id", F.timestamp_micros("since").alias("stalled_since"), F.timestamp_micros("at").alias("alert_at"), "ok_count"]
    found = [x.select(*columns) for x in (final, still.filter(F.col("kind") == "open"), waits)]
    return found[0].unionAll(found[1]).unionAll(found[2])


def read_late_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines that came too late to count."""
    return spark.read.schema(SAID).parquet(f"{table}/late").select("batch_id", F.timestamp_micros("at").alias("ts"), "line")


def stream_stall_alerts(spark: SparkSession, folder: str, table: str | None = None,
                        checkpoint: str | None = None, limit_seconds: int = 60) -> DataFrame:
    """Stall alerts of the log lines, read as a stream."""
    base = fresh_path(spark, "stall_stream")
    table = table or f"{base}/alerts"
    run_alerts(spark, table_path(folder, "batch_logs"), table, checkpoint or f"{base}/checkpoint", limit_seconds)
    return read_alerts(spark, table, limit_seconds)
