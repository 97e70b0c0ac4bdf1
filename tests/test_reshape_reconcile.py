"""Unpivots, gaps, duplicates and ranks on rows built here. Labels and values are made up."""

import datetime as dt

from pyspark.sql import functions as F

from regframe.operators.order import store_ranked
from regframe.operators.reconcile import backfill_stats, missing_numbers
from regframe.operators.reshape import cells_map, merged_exports
from regframe.plans.exports import machines_from, users_from
from regframe.session import fresh_path

ROWS = "file_name string, sheet_name string, snapshot_ts timestamp, row_no int, cells array<struct<name:string,value:string>>"
TS = dt.datetime(2026, 3, 1)


def exports(spark, rows):
    return merged_exports(spark.createDataFrame(rows, ROWS))


def test_machine_ordinals_keep_holes(spark):
    cells = [("_record_number", "7"), ("เครื่องจักร_1_รายการเครื่องจักร", "A"),
             ("เครื่องจักร_2_ประเภทเครื่องจักร", "typed only"), ("เครื่องจักร_3_รายการเครื่องจักร", "C"),
             ("แผนการผลิต_1_วัตถุประสงค์", "x"), ("ชื่อผู้รับใบอนุญาต", "L")]
    merged = exports(spark, [("lic_production_batch_1_to_1_20260301_000000.xlsx", "s", TS, 2, cells)])
    out = machines_from(merged).orderBy("machine_no").collect()
    assert [r["machine_no"] for r in out] == [1, 3]
    assert out[0]["fields"] == {"เครื่องจักร_รายการเครื่องจักร": "A"}
    assert out[0]["base"] == {"_record_number": "7", "ชื่อผู้รับใบอนุญาต": "L"}
    assert out[0]["_record_number"] == 7


def test_user_slots_with_any_value(spark):
    dist = "lic_distribution_batch_1_to_1_20260301_000000.xlsx"
    merged = exports(spark, [
        (dist, "s", TS, 2, [("ผู้ใช้ไฟฟ้า_1_ระดับแรงดัน_kV", "22"), ("ผู้ใช้ไฟฟ้า_2_SCOD", ""),
                            ("ประเภทใบอนุญาต", "T")]),
        (dist, "s", TS, 3, [("ประเภทใบอนุญาต", "no users")]),
        ("lic_production_batch_1_to_1_20260301_000000.xlsx", "s", TS, 2, [("ผู้ใช้ไฟฟ้า_1_SCOD", "x")]),
    ])
    out = users_from(merged).collect()
    assert [(r["row_no"], r["_user_number"], r["licence_type"]) for r in out] == [(2, 1, "T")]
    assert out[0]["fields"] == {"ระดับแรงดัน_kV": "22"}


def test_repeated_labels_keep_the_first(spark):
    df = spark.createDataFrame([([("a", "1"), ("b", "2"), ("a", "3")],)], "cells array<struct<name:string,value:string>>")
    assert df.select(cells_map("cells")).first()[0] == {"a": "1", "b": "2"}


def numbers(spark, values):
    return spark.createDataFrame([("k", v) for v in values], "g string, n long")


def test_missing_numbers(spark):
    got = lambda vals, upper: sorted(r[1] for r in missing_numbers(numbers(spark, vals), "g", "n", upper).collect())
    assert got([1, 2, 5, 7], "rows") == [3, 4]
    assert got([1, 2, 5, 7], "max") == [3, 4, 6]
    assert got([1, 2, 2], "rows") == [3]
    assert got([2, None], 4) == [1, 3, 4]


def test_missing_numbers_across_chunks(spark, monkeypatch):
    import regframe.operators.reconcile as rec

    monkeypatch.setattr(rec, "CHUNK", 7)
    values = [v for v in range(1, 60) if v % 5]
    got = sorted(r[1] for r in missing_numbers(numbers(spark, values), "g", "n", "max").collect())
    assert got == [5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 55]


def test_backfill_stats(spark):
    out = backfill_stats(numbers(spark, [1, 1, 1, None, None]).withColumnRenamed("g", "kind"),
                         "kind", "n", 1, 1).first()
    assert (out["rows"], out["duplicates"], out["gaps"]) == (5, 3, 4)
    assert (out["range_rows"], out["range_distinct"], out["range_expected"], out["range_complete"]) == (3, 1, 15, False)


def test_ranks_are_a_total_order(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k"), F.col("id"))
    ranked = store_ranked(df.repartition(5), [F.asc("k")], fresh_path(spark, "rank-test"))
    got = sorted((r["k"], r["rank"]) for r in ranked.collect())
    assert got == [(k, k + 1) for k in range(500)]
