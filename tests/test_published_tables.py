"""Tables made from workbook files alone, and the files published from them."""

import os

import pytest
from pyspark.sql import functions as F

from regframe.plans import audits, exports, listing
from regframe.presets import MACHINES, USERS
from regframe.session import fresh_path
from regframe.sources.csv import read_csv_export
from regframe.sources.workbooks import write_workbooks

NAME, CAPACITY = "เครื่องจักร_{}_รายการเครื่องจักร", "เครื่องจักร_{}_ขนาดพิกัด_Rated_Capacity"


def test_machine_table_from_files_with_differing_columns(spark, tmp_path):
    """The rows are made up for this test."""
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    one = [("1", "007", "Boiler", "1,250.5 kW", " a\r\nb ")]
    columns = ["_record_number", "code", NAME.format(1), CAPACITY.format(1), "ผู้ใช้ไฟฟ้า_1_SCOD"]
    write_workbooks(spark.createDataFrame(one, columns).coalesce(1), source, "S", "lic_production_batch", manifest_path=f"{out}/m1")
    two = [("nan", "Pump", None), ("3", "Fan", "-")]
    columns = ["_record_number", NAME.format(2), CAPACITY.format(2)]
    write_workbooks(spark.createDataFrame(two, columns).coalesce(1), source, "S", "lic_distribution_batch", manifest_path=f"{out}/m2")

    rows = exports.machine_table(spark, source, out).orderBy("_record_number").collect()
    name, capacity = "เครื่องจักร_รายการเครื่องจักร", "เครื่องจักร_ขนาดพิกัด_Rated_Capacity"
    assert [(r._record_number, r.machine_no, r.fields.get(name), r.fields.get(capacity), r.capacity_number, r.capacity_unit) for r in rows] == [
        (None, 2, "Pump", None, None, None), (1, 1, "Boiler", "1,250.5 kW", 1250.5, "kW"), (3, 2, "Fan", "-", None, None),
    ]
    assert rows[1].base == {"_record_number": "1", "code": "007", "ผู้ใช้ไฟฟ้า_1_SCOD": " a\r\nb "}

    folder = next(p for p in (tmp_path / "out").iterdir() if p.name.startswith("snapshot_ts="))
    table = read_csv_export(spark, str(folder / "machines_csv"))
    at = table.columns.index(capacity)
    assert table.columns[at + 1 : at + 3] == ["เครื่องจักร_ขนาดพิกัด_ตัวเลข", "เครื่องจักร_ขนาดพิกัด_หน่วย"]


def test_capture_index_follows_the_table(spark):
    """Audits read no pages once the index is there, and a changed table gets a new one."""
    folder = fresh_path(spark, "index-test")
    columns = "capture_id long, licence_kind string, _page_number int, _row_on_page int, _worker_id int, captured_at timestamp, html string"
    rows = [(i, "production", 1, i, 1, None, html) for i, html in enumerate(["<p>x</p>", "", None], start=1)]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/detail_pages.parquet")
    index = audits.capture_index(spark, folder)
    assert [r.readable for r in index.orderBy("capture_id").collect()] == [True, False, False]
    assert "html" not in audits.record_refetch_latest(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert audits.capture_index(spark, folder).inputFiles() == index.inputFiles()
    spark.createDataFrame([(4, "production", 1, 4, 1, None, "x")], columns).write.mode("append").parquet(f"{folder}/detail_pages.parquet")
    assert audits.capture_index(spark, folder).filter("readable").count() == 2


def test_listing_summary_takes_rows_of_thirteen_cells_beside_the_button(spark):
    """The page is made up for this test."""
    button = '<td><input type="image" src="icon_view.png"></td>'
    cells = ["", "1", "A&nbsp; Co", "Plant", "P", "R", "L-1", "1/1/2560", "Gas", " ", "1,250.50", "1,250.50 kW", "x  y"]
    full, short = ("".join(f"<td>{c}</td>" for c in row) for row in (cells, cells[:-1]))
    html = f'<table id="ctl00_MasterContentPlaceHolder_RadGrid_ctl00"><tbody><tr>{button}{short}</tr><tr>{button}{full}</tr><tr>{full}</tr><tr>{full}<td></td></tr></tbody></table>'
    got = listing.summary_rows(spark.createDataFrame([(7, html)], "listing_id long, html string")).collect()
    values = ("1", "A Co", "Plant", "P", "R", "L-1", "1/1/2560", "Gas", None, 1250.5, None, "x y")
    assert [tuple(r) for r in got] == [(7, 1, *values), (7, 2, *values)]
