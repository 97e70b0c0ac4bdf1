"""Batch progress, stalls, the rooftop feed and the listing pager on rows built here. All log
lines, payloads and pages are made up for the test."""

import datetime as dt

from regframe.plans.listing import page_counts
from regframe.plans.logs import batch_markers, progress, stalls
from regframe.plans.rooftop import feed_elements, project_installations

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)
PLAN = "batch_id string, first_page int, last_page int, expected_records bigint"
LOGS = "batch_id string, ts timestamp, line string"


def test_progress_rules(spark):
    plan = spark.createDataFrame(
        [("b34", 34, 66, 495), ("idle", 1, 2, 30), ("only_page", 3, 4, 0), ("done", 5, 5, 15)], PLAN
    )
    lines = [("b34", T0, "  [OK] Record 1: x")] * 31 + [("only_page", T0, "Completed page 3"),
                                                        ("done", T0, "[OK] Saved to f.xlsx [OK]"),
                                                        ("done", T0, "Batch finished: SUCCESS"),
                                                        ("done", T0, "  OK 3/15"),
                                                        ("ghost", T0, "SCRAPING COMPLETE")]
    logs = spark.createDataFrame(lines, LOGS)
    out = {r["batch_id"]: r for r in progress(plan, batch_markers(logs)).collect()}
    assert round(out["b34"]["percent"], 1) == 6.3 and out["b34"]["page_estimate"] == 36
    assert out["b34"]["status"] == "running"
    assert out["idle"]["status"] == "not started" and out["idle"]["ok_count"] == 0
    assert out["only_page"]["status"] == "running" and out["only_page"]["percent"] == 0.0
    assert out["done"]["status"] == "complete" and out["done"]["ok_count"] == 2
    assert set(out) == {"b34", "idle", "only_page", "done"}
    assert {r["batches_done"] for r in out.values()} == {1}


def test_only_the_unchanged_poll_stalls(spark):
    rows = [("b", T0, "Starting batch"), ("z", T0 + dt.timedelta(seconds=180), "end of table")]
    rows += [("b", T0 + dt.timedelta(seconds=30), "[OK]")] * 5
    rows += [("b", T0 + dt.timedelta(seconds=150), "[OK]")] * 4
    got = [(r["batch_id"], r["poll_ts"], r["ok_count"]) for r in stalls(spark.createDataFrame(rows, LOGS)).collect()]
    assert got == [("b", T0 + dt.timedelta(seconds=120), 5)]


FEED = (
    '[{"LicenseeName": "A", "PowerPlantName": null, "kW": {"value": "9.50", "unit": "kWp"}, "sellV": 22,'
    ' "FacDate": "0", "ECDate": " ", "AUDate": "2560-01-01"},'
    ' {"FacDate": "", "ECDate": 0, "AUDate": false, "kW": 1.50},'
    ' {"FacDate": [], "ECDate": {}, "AUDate": null},'
    ' 5, "text", null,'
    ' {"LicenseeName": "A", "FacDate": 1, "ECDate": true, "AUDate": ["x"]}]'
)


def test_rooftop_projection(spark):
    payloads = spark.createDataFrame(
        [(1, FEED), (2, None), (3, '{"error": "x"}'), (4, "[{\"a\": 1},"), (5, "<html>busy</html>"), (6, "[]")],
        "payload_id bigint, payload string",
    )
    out = project_installations(feed_elements(payloads)).orderBy("payload_id", "no").collect()
    assert [(r["payload_id"], r["no"]) for r in out] == [(1, 1), (1, 2), (1, 3), (1, 7)]
    first, second, third, last = out
    assert first["licensee_name"] == "A" and first["plant_name"] is None and first["province"] == ""
    assert first["kwp"] == '{"value":"9.50","unit":"kWp"}' and first["voltage"] == "22"
    assert (first["has_factory_licence"], first["has_ec_licence"], first["has_au_licence"]) == ("✓", "✓", "✓")
    assert (second["has_factory_licence"], second["has_ec_licence"], second["has_au_licence"]) == ("", "", "")
    assert second["kwp"] == "1.5" or second["kwp"] == "1.50"
    assert (third["has_factory_licence"], third["has_ec_licence"], third["has_au_licence"]) == ("", "", "")
    assert (last["has_factory_licence"], last["has_ec_licence"], last["has_au_licence"]) == ("✓", "✓", "✓")


def test_rooftop_feed_takes_only_valid_arrays_and_objects(spark):
    # Made-up payloads, most of them damaged on purpose.
    texts = {
        1: '[{"kW": 1, "kW": 1.50, "LicenseeName": "twice"}]',
        2: '[{"kW": 1}] <html>',
        3: "[{'kW': 1}]",
        4: '["{\\"kW\\": 1}", 5, null, [], {"kW": 1e2, "sellV": {"a": [1.0, true]}}]',
        5: '[{"kW": NaN}]',
        6: '[{"LicenseeName": "\\ud800"}]',
        7: "[" * 100_000,
    }
    payloads = spark.createDataFrame(list(texts.items()), "payload_id bigint, payload string")
    rows = {(r.payload_id, r.no): r for r in project_installations(feed_elements(payloads)).collect()}
    assert set(rows) == {(1, 1), (4, 5), (6, 1)}
    assert (rows[1, 1].kwp, rows[1, 1].licensee_name) == ("1.50", "twice")
    assert (rows[4, 5].kwp, rows[4, 5].voltage) == ("1e2", '{"a":[1.0,true]}')


def test_pager_fallbacks(spark):
    grid = '<table id="ctl00_MasterContentPlaceHolder_RadGrid_ctl00" class="rgMasterTable"><tbody></tbody></table>'
    pages = [
        (1, grid + '<div class="rgWrap rgInfoPart">Displaying page 2 of 40, items 16 to 30 of 600.</div>'),
        (2, grid + '<div id="x_RadGridPagingTemplate2_PagerPanel">Page 3 of 77</div>'),
        (3, grid + "<p>showing 15 of 12 , items</p>"),
        (4, grid),
        (5, None),
    ]
    df = spark.createDataFrame([(i, "production", 1, T0, h) for i, h in pages],
                               "listing_id bigint, licence_kind string, _page_number int, captured_at timestamp, html string")
    got = {r["listing_id"]: r["total_pages"] for r in page_counts(df).collect()}
    assert got == {1: 40, 2: 77, 3: 12, 4: 1, 5: 1}
