"""Sinks and streams: CSV and workbook round trips, and streams that match their batch twins
after a stop and restart. Rows are made up for the test."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from regframe.plans.logs import batch_markers, progress
from regframe.session import fresh_path
from regframe.sources.csv import read_csv_export, write_csv
from regframe.sources.stores import open_store, read_version
from regframe.sources.tables import BATCH_LOGS
from regframe.sources.workbooks import CELLS_AT_ONCE, _in_slices, read_workbooks, write_workbooks
from regframe.streaming.progress import run_progress
from regframe.streaming.stalls import read_alerts, read_late_lines, run_alerts, stall_alerts


def test_csv_starts_with_bom_and_round_trips(spark):
    rows = [("0012345", "ไทย, \"quoted\"", None), ("  padded ", "", "x")]
    df = spark.createDataFrame(rows, "tax_id string, `ชื่อ` string, note string").coalesce(1)
    path = fresh_path(spark, "csv-test")
    write_csv(df, path)
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(os.path.join(path, part), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_csv_export(spark, path)
    assert back.columns == ["tax_id", "ชื่อ", "note"]
    assert sorted(tuple(r) for r in back.collect()) == sorted([("0012345", "ไทย, \"quoted\"", None), ("  padded ", None, "x")])


def test_workbook_round_trip(spark):
    rows = [(i, f"00{i}", "ผู้ใช้ไฟฟ้า" if i % 2 else None, i * 1.5) for i in range(25)]
    df = spark.createDataFrame(rows, "n int, code string, label string, x double").repartition(3)
    path = fresh_path(spark, "xlsx-test")
    manifest = write_workbooks(df, path, "Electricity Users", prefix="t", widths={"code": 12}, max_rows=4)
    assert manifest.agg({"rows": "sum"}).first()[0] == 25
    assert all(r["rows"] <= 4 for r in manifest.collect())
    back = read_workbooks(spark, path)
    got = sorted(tuple(sorted((c["name"], c["value"]) for c in r["cells"])) for r in back.collect())
    want = sorted(
        tuple(sorted([("n", str(n)), ("code", c), ("x", repr(x))] + ([("label", lab)] if lab else [])))
        for n, c, lab, x in rows
    )
    assert got == want
    assert {r["sheet"] for r in back.collect()} == {"Electricity Users"}


def _plain(row):
    return tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in row)


def _write_parts(folder, table, rows_by_part, schema):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(rows_by_part):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_progress_stream_matches_batch(spark):
    base = fresh_path(spark, "progress-test")
    src, table, ckpt = f"{base}/logs", f"{base}/progress", f"{base}/ckpt"
    schema = pa.schema([("batch_id", pa.string()), ("ts", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    parts = [
        [dict(batch_id="a", ts=ts, line="[OK] Record 1"), dict(batch_id="b", ts=ts, line="Starting")],
        [dict(batch_id="a", ts=ts, line="SCRAPING COMPLETE"), dict(batch_id="b", ts=ts, line="[OK] [OK]")],
        [dict(batch_id="a", ts=ts - dt.timedelta(hours=1), line="[OK] late")],
    ]
    plan = spark.createDataFrame([("a", 1, 1, 15), ("b", 2, 2, 15), ("c", 3, 3, 0)],
                                 "batch_id string, first_page int, last_page int, expected_records bigint")
    _write_parts(src, "batch_logs", parts[:1], schema)
    run_progress(spark, plan, src, table, ckpt, files_per_trigger=1)
    _write_parts(src, "batch_logs", parts, schema)
    run_progress(spark, plan, src, table, ckpt, files_per_trigger=1)
    streamed = read_version(spark, table)
    batch = progress(plan, batch_markers(spark.read.schema(BATCH_LOGS).parquet(src)))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert {r["batch_id"]: r["status"] for r in streamed.collect()} == {"a": "complete", "b": "running", "c": "not started"}


def _log_parts():
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def at(seconds, batch, line):
        return dict(batch_id=batch, ts=t0 + dt.timedelta(seconds=seconds), line=line)

    parts = [
        # "a" pauses 140 s between records, then finishes; "b" logs one record and goes quiet.
        [at(0, "a", "Starting batch: a"), at(30, "a", "  [OK] Record 1: x"), at(60, "a", "  [OK] Record 2: y"),
         at(0, "b", "Starting batch: b"), at(10, "b", "  [OK] Record 1: z")],
        [at(200, "a", "  [OK] Record 3: w"), at(210, "a", "SCRAPING COMPLETE")],
        # Later lines of "c" move event time on, so the watermark passes b's deadline.
        [at(1200, "c", "  [OK] Record 1: v"), at(1230, "c", "  [OK] Record 2: u"),
         at(1240, "c", "Batch finished: SUCCESS")],
        [at(1500, "d", "Starting batch: d")],
    ]
    return t0, parts


def _alerts_of(spark, parts, delay="1 hour"):
    """The alerts of log files that arrive one a trigger, with a stop and restart in between."""
    schema = pa.schema([("batch_id", pa.string()), ("ts", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
    base = fresh_path(spark, "stall-test").removeprefix("file:")
    for upto in sorted({max(1, len(parts) // 2), len(parts)}):
        os.makedirs(f"{base}/logs", exist_ok=True)
        for i, rows in enumerate(parts[:upto]):
            if not os.path.exists(f"{base}/logs/part-{i:03d}.parquet"):
                pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{base}/logs/part-{i:03d}.parquet")
        run_alerts(spark, f"{base}/logs", f"{base}/alerts", f"{base}/ckpt", delay=delay, files_per_trigger=1)
    return sorted(map(tuple, read_alerts(spark, f"{base}/alerts").collect()))


def test_stall_alerts_by_event_time_survive_a_restart(spark):
    t0, parts = _log_parts()

    def ts(seconds):
        return (t0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)

    assert _alerts_of(spark, parts) == [("a", ts(60), ts(120), 2), ("b", ts(10), ts(70), 1)]


def test_stall_alerts_do_not_depend_on_how_lines_are_cut(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    draw = random.Random(4)
    lines, expected = [], []
    for b in range(3):
        at, ok, name = 0.0, 0, f"b{b}"
        lines.append(dict(batch_id=name, ts=t0, line="Starting"))
        for _ in range(4000):
            step = draw.choice([1, 5, 30, 59.5, 60]) if draw.random() < 0.995 else 61 + draw.random()
            if step > 60:
                expected.append((name, at, at + 60, ok))
            at, ok = at + step, ok + 1
            lines.append(dict(batch_id=name, ts=t0 + dt.timedelta(seconds=at), line="  [OK] Record"))
        lines.append(dict(batch_id=name, ts=t0 + dt.timedelta(seconds=at), line="SCRAPING COMPLETE"))
        lines.append(dict(batch_id=name, ts=t0 + dt.timedelta(seconds=at + 900), line="  [OK] Saved to file"))
    got = _alerts_of(spark, [lines])
    naive = t0.replace(tzinfo=None)
    assert got == sorted((n, naive + dt.timedelta(seconds=s), naive + dt.timedelta(seconds=e), ok) for n, s, e, ok in expected)
    assert sorted(map(tuple, stall_alerts(spark.createDataFrame(lines)).collect())) == got
    draw.shuffle(lines)
    assert _alerts_of(spark, [lines[i : i + 4000] for i in range(0, len(lines), 4000)], "30 days") == got


def test_finished_batches_leave_the_state_and_late_lines_are_kept_apart(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    line = lambda hours, batch, text: dict(batch_id=batch, ts=t0 + dt.timedelta(hours=hours), line=text)
    base = fresh_path(spark, "late-test").removeprefix("file:")
    schema = pa.schema([("batch_id", pa.string()), ("ts", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
    os.makedirs(f"{base}/logs")
    days = [
        [line(0, "a", "Starting"), line(0.01, "a", "SCRAPING COMPLETE"), line(0, "b", "  [OK] Record 1: x")],
        [line(50, "c", "Starting")],
        [line(0.005, "b", "  [OK] Record 2: y"), line(50, "b", "  [OK] Record 3: z")],
        [line(52, "c", "SCRAPING COMPLETE")],
    ]
    for i, rows in enumerate(days):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{base}/logs/part-{i}.parquet")
        run_alerts(spark, f"{base}/logs", f"{base}/alerts", f"{base}/ckpt", files_per_trigger=1)
    assert [(r.batch_id, r.line) for r in read_late_lines(spark, f"{base}/alerts").collect()] == [("b", "  [OK] Record 2: y")]
    on_time = [r for rows in days for r in rows if "Record 2" not in r["line"]]
    expected = stall_alerts(spark.createDataFrame(on_time)).collect()
    assert sorted(map(tuple, read_alerts(spark, f"{base}/alerts").collect())) == sorted(map(tuple, expected))
    state = spark.read.format("statestore").option("stateVarName", "progress").load(f"{base}/ckpt")
    assert {r.key.batch_id for r in state.collect()} <= {"b", "c"}


@pytest.mark.parametrize("columns, most, books", [(10, 4, 3), (4, 4, 1), (1, 4, 1)])
def test_columns_beyond_a_sheet_go_to_further_workbooks(spark, tmp_path, columns, most, books):
    header = ["id", *(f"c{i}" for i in range(1, columns))]
    rows = [tuple(f"{r}-{i}" for i in range(columns)) for r in range(3)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in header)).coalesce(1)
    manifest = write_workbooks(df, str(tmp_path), "Wide", max_columns=most, keys=min(1, columns - 1)).collect()
    assert len(manifest) == books and max(m.columns for m in manifest) <= most and {m.rows for m in manifest} == {3}
    got = {}
    for r in read_workbooks(spark, str(tmp_path)).collect():
        cells = {c["name"]: c["value"] for c in r.cells}
        got.setdefault(cells["id"], {}).update(cells)
    assert got == {row[0]: dict(zip(header, row)) for row in rows}


def test_unknown_stores_are_an_error():
    with pytest.raises(Exception):
        open_store("nowhere://host/folder")


def test_stream_spreads_pages_only_when_its_source_has_few_files(spark):
    from regframe.operators.extract import spread
    from regframe.sources.tables import read_stream, source_file_count

    base = fresh_path(spark, "spread-test")
    src = f"{base}/pages"
    schema = pa.schema([("capture_id", pa.int64()), ("html", pa.string())])
    _write_parts(src, "detail_pages", [[dict(capture_id=i, html="<p>x</p>")] for i in range(3)], schema)
    assert source_file_count(spark, src) == 3
    assert source_file_count(spark, f"{src}/part-001.parquet") == 1
    stream = read_stream(spark, src, "capture_id bigint, html string")
    assert "Repartition" in spread(stream, "capture_id", force=True)._jdf.queryExecution().logical().toString()
    assert "Repartition" not in spread(stream, "capture_id", force=False)._jdf.queryExecution().logical().toString()


def test_wide_rows_are_written_and_read_in_small_slices(spark, tmp_path):
    batches = pa.table({"n": range(1000)}).to_batches()
    slices = list(_in_slices(batches, 5000))
    assert max(s.num_rows for s in slices) == CELLS_AT_ONCE // 5000
    assert [n for s in slices for n in s.column(0).to_pylist()] == list(range(1000))
    labels = [f"c{i}" for i in range(200)]
    wide = spark.range(0, 300, 1, 1).selectExpr(*[f"id * {i} AS {label}" for i, label in enumerate(labels)])
    write_workbooks(wide, str(tmp_path / "wide"), "Wide")
    rows = read_workbooks(spark, str(tmp_path / "wide")).orderBy("row_no").collect()
    assert [[int(c["value"]) for c in r["cells"]] for r in rows] == [[n * i for i in range(200)] for n in range(300)]
