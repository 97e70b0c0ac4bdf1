"""The licence register jobs against plain readings of the tables they start from."""

import os
import re
from collections import defaultdict
from datetime import datetime

import pytest

from regframe.plans import exports, listing, register, rooftop


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_whole_ids():
    from regframe.operators.html import Page

    page = "<span id='x_TaxID2'>two</span><span id='x_lblTaxID'>one</span><span id='TaxID'>late</span><span id='a_b_lblc_1'>deep</span>"
    names = ["TaxID", "TaxID2", "ID", "b_lblc_1", "c_1", "lblc_1", "a"]
    assert Page(page).named_texts(names) == ["one", "two", None, "deep", "deep", "deep", None]
    assert Page("<span id='TaxID\n'>break</span>").named_texts(["TaxID"]) == [None]


def test_capacity_by_province_fuel(spark, folder):
    pages = {r.listing_id: r for r in spark.read.parquet(f"{folder}/listing_pages.parquet").drop("html").collect()}
    rows = defaultdict(list)
    for r in listing.listing_summary(spark, folder).collect():
        rows[r.listing_id].append(r)
    latest = {}
    for i in sorted(rows, key=lambda i: (pages[i].captured_at, i)):
        latest[pages[i].licence_kind, pages[i]._page_number] = i
    groups = defaultdict(list)
    for (kind, _), i in latest.items():
        for r in rows[i]:
            groups[kind, r.province, r.main_fuel].append(r.capacity_mw)
    got = {tuple(r)[:3]: r for r in register.capacity_by_province_fuel(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        known = [v for v in values if v is not None]
        whole = sum(v for k, own in groups.items() if k[0] == key[0] for v in own if v is not None)
        r = got[key]
        assert (r.licences, r.with_capacity) == (len(values), len(known))
        assert r.total_mw == (pytest.approx(sum(known)) if known else None)
        assert r.share == (pytest.approx(sum(known) / whole) if known and whole else None)


def test_rooftop_installations_once_per_download(spark, folder):
    counts = {}
    rows = sorted(rooftop.rooftop_installations(spark, folder).collect(), key=lambda r: (r.payload_id, r.no))
    for r in rows:
        first, copies = counts.get((r.payload_id, *r[2:]), (r.no, 0))
        counts[r.payload_id, *r[2:]] = first, copies + 1
    got = rooftop.rooftop_installations_dedup(spark, folder).collect()
    assert {(r.payload_id, *r[2:-1]): (r.no, r.copies) for r in got} == counts
    assert len(got) == len(counts) < len(rows)


@pytest.fixture(params=["made up", "sf0.1"])
def exported_twice(request, spark, data_dir, tmp_path):
    """A folder with a batch exported more than once."""
    if request.param == "sf0.1":
        return os.path.join(data_dir, request.param)
    label = register.EXPORT_LABELS["licence_no"]
    # Made-up rows: file, row, day of the export, cells.
    rows = [
        ("lic_production_batch_1_to_2_20260101_000000.xlsx", 1, 1, {"_record_number": "9", label: "stale"}),
        ("lic_production_batch_1_to_2_20260102_000000.xlsx", 1, 2, {"_record_number": "1", label: "L1", "x": "nan", "_worker_id": "3"}),
        ("lic_production_batch_1_to_2_20260102_000000.xlsx", 2, 2, {"_record_number": "2", label: "L2", "x": "a"}),
        ("lic_production_batch_1_to_2_20260102_000000.xlsx", 3, 2, {"_record_number": "3", label: "L3", "x": "a"}),
        ("lic_production_batch_1_to_2_20260103_000000.xlsx", 1, 3, {"_record_number": "1", label: "L1", "x": "", "_worker_id": "4"}),
        ("lic_production_batch_1_to_2_20260103_000000.xlsx", 2, 3, {"_record_number": "2", label: "L2", "x": "a"}),
        ("lic_production_batch_1_to_2_20260103_000000.xlsx", 3, 3, {"_record_number": "2", label: "nan", "y": "b"}),
        ("lic_production_batch_1_to_2_20260103_000000.xlsx", 4, 3, {"_record_number": "4", label: None}),
        ("lic_production_batch_1_to_2_20260103_000000.xlsx", 5, 3, {"_record_number": "nan", label: "L5"}),
        ("lic_production_batch_3_to_4_20260103_000000.xlsx", 1, 3, {"_record_number": "1", label: "L1"}),
    ]
    rows = [(f, "s", n, datetime(2026, 1, day), list(cells.items())) for f, n, day, cells in rows]
    schema = "file_name string, sheet_name string, row_no int, snapshot_ts timestamp, cells array<struct<name:string,value:string>>"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "export_rows.parquet"))
    return str(tmp_path)


def test_export_changes(spark, exported_twice):
    folder = exported_twice
    label = register.EXPORT_LABELS["licence_no"]
    files, batches = {}, defaultdict(set)
    for r in sorted(exports.merge_batch_exports(spark, folder).collect(), key=lambda r: r.row_no):
        batch = re.sub(r"_\d{8}_\d{6}\.xlsx$", "", r.file_name)
        batches[batch].add((r.snapshot_ts, r.file_name))
        if r._record_number is not None:
            cells = {k: v for k, v in r.cells.items() if v not in (None, "", "nan") and k != "_worker_id"}
            files.setdefault(r.file_name, {})[r._record_number] = cells
    expected = {}
    for batch, taken in batches.items():
        if len(taken) > 1:
            new, old = (files.get(name, {}) for _, name in sorted(taken, reverse=True)[:2])
            for n in {*new, *old}:
                if n not in old or n not in new:
                    expected[batch, n] = ("removed" if n in old else "added", (new if n in new else old)[n].get(label), [])
                elif new[n] != old[n]:
                    differing = sorted(k for k in {*new[n], *old[n]} if new[n].get(k) != old[n].get(k))
                    expected[batch, n] = ("changed", new[n].get(label), differing)
    got = register.export_changes(spark, folder).collect()
    assert {(r.batch, r._record_number): tuple(r)[2:] for r in got} == expected
    assert len(got) == len(expected) > 0


def test_field_texts_are_cleaned_once(spark, folder):
    plan = register.extract_exact_fields(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 2  # one for each of the two readings
