"""Batches with differing columns, recovered rows, and the newest of several snapshots.

All rows are made up for these tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from regframe import presets
from regframe.operators.reshape import merge_records
from regframe.plans import exports
from regframe.sources import record_table
from regframe.sources.csv import read_csv_batches
from regframe.sources.workbooks import list_workbooks, read_workbooks, write_workbooks


def files_under(folder):
    return {os.path.join(top, f): os.stat(os.path.join(top, f)).st_mtime_ns for top, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_recovered_rows_rewrite_their_ranges_only(spark, tmp_path):
    table = str(tmp_path / "records")
    columns = "kind string, _record_number bigint, file_name string, row_no int, cells map<string,string>"
    rows = [(kind, n, f"{kind}.xlsx", i, {"a": str(n)}) for kind in ("production", "distribution") for i, n in enumerate([*range(1, 46), 40, None])]
    record_table.write_record_table(spark.createDataFrame(rows, columns), table, 10)
    before = files_under(table)
    new = [("production", 12, "new.xlsx", 2, {"b": "x"}), ("production", None, "new.xlsx", 3, None), (None, 7, "new.xlsx", 4, None)]
    for _ in range(2):
        record_table.add_recovered(spark, table, spark.createDataFrame(new, columns), 10)
        got = record_table.read_record_table(spark, table)
        assert sorted(map(str, got.select(*new_columns(columns)).collect())) == sorted(map(str, spark.createDataFrame(rows + new, columns).collect()))
    after = files_under(table)
    kept = [f for f in before if "production/record_range=1/" not in f and "production/record_range=-1/" not in f]
    assert len(kept) == len(before) - 2
    assert all(after.get(f) == before[f] for f in kept)
    record_table.add_recovered(spark, table, spark.createDataFrame([], columns), 10)
    assert files_under(table) == after


def new_columns(columns):
    return [c.split()[0] for c in columns.split(", ")]


def test_recovered_files_are_named_by_a_pattern(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    expected = sorted(exports.backfill_report(spark, folder).collect())
    assert sorted(exports.backfill_report(spark, folder, recovered="lic_production_*").collect()) == expected
    names = spark.createDataFrame([("a_b%1.xlsx",), ("axb%1.xlsx",), ("a_b1.xlsx",)], "file_name string")
    assert [r.file_name for r in names.where(exports.named_like("a_b%*.xlsx")).collect()] == ["a_b%1.xlsx"]


def test_csv_files_with_three_headers(spark, tmp_path):
    (tmp_path / "batch_1.csv").write_text('﻿number,name\n1,"a, ""b""\nc"\n2,\n', encoding="utf-8")
    (tmp_path / "batch_2.csv").write_text("name,extra,name\nx,007,y\n", encoding="utf-8")
    (tmp_path / "batch_3.csv").write_text('"two\nlines",number\nv,3\n', encoding="utf-8")
    (tmp_path / "batch_4.csv").write_text("number,name\n4,d\n", encoding="utf-8")
    (tmp_path / "batch_5.csv").write_text("", encoding="utf-8")
    (tmp_path / "other.csv").write_text("number\n9\n", encoding="utf-8")
    got = {r.file_name + (r["number"] or ""): {k: v for k, v in r.asDict().items() if v is not None and k != "file_name"} for r in read_csv_batches(spark, f"{tmp_path}/batch_*.csv").collect()}
    assert got == {
        "batch_1.csv1": {"number": "1", "name": 'a, "b"\nc'},
        "batch_1.csv2": {"number": "2"},
        "batch_2.csv": {"name": "x", "extra": "007", "name.1": "y"},
        "batch_3.csv3": {"two\nlines": "v", "number": "3"},
        "batch_4.csv4": {"number": "4", "name": "d"},
    }
    with pytest.raises(FileNotFoundError):
        read_csv_batches(spark, f"{tmp_path}/none_*.csv")


def test_nested_records_with_differing_fields(spark):
    full = spark.createDataFrame([(1, [("boiler", "5 kW")], ("x", 1))], "id int, machines array<struct<name: string, capacity: string>>, site struct<town: string, zone: int>")
    compact = spark.createDataFrame([([(7, "pump")], ("y",), 2, "more")], "machines array<struct<slot: int, name: string>>, site struct<town: string>, id int, note string")
    got = [r.asDict(recursive=True) for r in merge_records(full, compact).orderBy("id").collect()]
    assert got == [
        {"id": 1, "machines": [{"name": "boiler", "capacity": "5 kW", "slot": None}], "site": {"town": "x", "zone": 1}, "note": None},
        {"id": 2, "machines": [{"name": "pump", "capacity": None, "slot": 7}], "site": {"town": "y", "zone": None}, "note": "more"},
    ]


def test_current_users_come_from_the_newest_file_of_each_batch(spark, tmp_path):
    source = tmp_path / "in"
    number, user = presets.RECORD_NUMBER_LABEL, f"{exports.P['users']}_{{}}_{exports.USER_NAME}"
    files = {
        "lic_distribution_batch_1_to_4_20260228_235959": ("1", "old"),
        "lic_distribution_batch_1_to_4_20260301_000000": ("2", " 007\nnan "),
        "lic_distribution_batch_5_to_8_20250101_000000": ("nan", "only"),
        "lic_production_batch_1_to_4_20260401_000000": ("4", "not a distributor's"),
        "notes": ("5", "not an export"),
    }
    for i, (name, values) in enumerate(files.items()):
        rows = spark.createDataFrame([values], [number, user.format(i + 1)]).coalesce(1)
        written = write_workbooks(rows, str(tmp_path / f"made-{i}"), "S", "x", manifest_path=str(tmp_path / f"manifest-{i}")).first().file
        source.mkdir(exist_ok=True)
        (source / f"{name}.xlsx").write_bytes(open(written, "rb").read())

    def users(**how):
        got = exports.current_users(spark, str(source), out=str(tmp_path / f"out-{len(os.listdir(tmp_path))}"), **how).collect()
        return sorted((r.file_name[-20:-5], r._record_number, r._user_number, r.fields[exports.USER_NAME]) for r in got)

    current = [("0101_000000", None, 3, "only"), ("0301_000000", 2, 2, " 007\nnan ")]
    assert [(name[-11:], *rest) for name, *rest in users()] == current
    assert [x[3] for x in users(file_name="lic_distribution_batch_1_to_4_20260228_235959.xlsx")] == ["old"]
    with pytest.raises(FileNotFoundError):
        users(pattern="none*.xlsx")


def test_workbook_contents_are_not_loaded_whole(spark, tmp_path):
    rows = spark.range(50).select(F.col("id").cast("string").alias("a"))
    write_workbooks(rows.coalesce(1), str(tmp_path), "S")
    assert "content" not in read_workbooks(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
    assert list_workbooks(spark, str(tmp_path)).select("path").count() == 1
    assert sorted(r.cells[0].value for r in read_workbooks(spark, str(tmp_path)).collect()) == sorted(str(i) for i in range(50))
