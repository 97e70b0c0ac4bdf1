"""Page extraction on pages rendered here. All markup, names and numbers are made up for the
test; they mimic the registry's layout and its known dirt."""

from pyspark.sql import functions as F

from regframe import presets
from regframe.operators.extract import PAGES_AT_ONCE, explode_child, page_parser, parse_pages

SCHEMA = (
    "capture_id bigint, licence_kind string, _page_number int, _row_on_page int, _worker_id int, "
    "captured_at timestamp, html string"
)


def span(fragment, text, prefix="ctl00_X_FormView1_"):
    return f'<span id="{prefix}{fragment}">{text}</span>'


def keyed_table(fragment, rows, decoy=False):
    head = "<thead><tr><th>h</th></tr>"
    if decoy:
        head += f'<tbody><tr id="{fragment}_decoy"><td>{span("lblPowerProductObjectiveName", "DECOY")}</td></tr></tbody>'
    head += "</thead>"
    body = "".join(
        f'<tr id="{fragment}_r{i}">' + "".join(f"<td>{span(f, v, fragment + '_')}</td>" for f, v in row) + "</tr>"
        for i, row in enumerate(rows)
    )
    return f'<table id="ctl00_{fragment}_ctl00" class="rgMasterTable">{head}<tbody>{body}</tbody></table>'


def positional_table(name, rows):
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows)
    return f'<table id="ctl00_{name}_ctl00" class="rgMasterTable"><thead><tr><th>#</th></tr></thead><tbody>{body}</tbody></table>'


def page(scalars, tables):
    return (
        "<html><head><script>var t='<span id=x_TaxID>script</span>';</script></head><body>"
        "<!-- <span id=\"old_LicenseeName\">commented</span> -->"
        + scalars + "".join(tables) + "</body></html>"
    )


PLANS = [[("lblPowerProductObjectiveName", "Sell"), ("lblkV", "22")],
         [("lblPowerProductObjectiveName", "&nbsp;"), ("lblkV", "33")],
         [("lblPowerProductObjectiveName", "Own <b>use</b>"), ("lblkV", "")]]
MACHINES = [[("lblMachineName", "Boiler"), ("lblMachineType", "")],
            [("lblMachineName", ""), ("lblMachineType", "Turbine")],
            [("lblMachineName", ""), ("lblMachineType", " ")]]
USERS = [
    ["1", "PPA-1", "User A", "Factory", "22", "1.0", "2", "3", "TOU", "01/01/2560"],
    ["2", "12.5", "", "", "", "", "", "", "", ""],
    ["3", "๓.๙", "x", "", "", "", "", "", "", ""],
    ["4", "PPA-2", "User B", "Shop"],
    ["5", "PPA-3", "User C", "Shop", "11"],
    ["ไม่มีข้อมูล", "", "", "", "", "", "", "", "", ""],
    ["6", "", "", "Home", "0.4", "", "", "", "", ""],
]
COSTS = [["1", "Supplier A", "22", "3.10"], ["2", "Supplier B", "33"], ["3", "", "11", "1"]]


def distribution_page():
    scalars = (
        span("SCODDate", "&nbsp; 20/01/2549 ")
        + span("CODDate", "15/01/2552")
        + span("TaxID2", "0999")
        + span("TaxID", "0123")
        + span("GPS_N", "1<b>3</b>.7")
        + span("LicenseeName", "")
        + span("LicenseeName", "second")
        + span("Licensee_Address", " 1  Main\n\tRoad ")
    )
    tables = [
        keyed_table("RadGridPowerProductionPlan", PLANS, decoy=True),
        keyed_table("RadGridPowerProductPorcess", []),
        keyed_table("RadGridMachine", MACHINES),
        positional_table("RadGridUser", USERS),
        positional_table("RadGridCost", COSTS),
    ]
    return page(scalars, tables)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_for(spark):
    import datetime as dt

    ts = dt.datetime(2026, 3, 1, 12, 0, 0)
    only_three = page(span("LicenseTypeName", "x"), [keyed_table("RadGridPowerProductionPlan", PLANS[:1]),
                                                     keyed_table("RadGridPowerProductPorcess", []),
                                                     keyed_table("RadGridMachine", [])])
    return frame(spark, [
        (1, "distribution", 34, 1, 1, ts, distribution_page()),
        (2, "distribution", 34, 15, None, ts, None),
        (3, "distribution", 1, 2, 2, ts, ""),
        (4, "production", 2, 3, 3, ts, distribution_page()),
        (5, "distribution", 1, 3, 1, ts, only_three),
        (6, "distribution", 1, 4, 1, ts, distribution_page()[:900]),
    ])


def test_child_rows(spark):
    spec = presets.DISTRIBUTION
    parsed = parse_pages(rows_for(spark).where("capture_id = 1"), spec, key="capture_id")
    plans = explode_child(parsed, spec.grid("plans"), ["capture_id"]).orderBy("slot").collect()
    assert [(r["slot"], r["objective"], r["voltage_kv"]) for r in plans] == [(1, "Sell", "22"), (2, "Own use", None)]
    machines = explode_child(parsed, spec.grid("machines"), ["capture_id"]).orderBy("slot").collect()
    assert [(r["machine_name"], r["machine_type"]) for r in machines] == [("Boiler", None), (None, "Turbine")]
    costs = explode_child(parsed, spec.grid("costs"), ["capture_id"]).orderBy("slot").collect()
    assert [(r["supplier"], r["voltage_kv"], r["avg_price_baht"]) for r in costs] == [
        ("Supplier A", "22", "3.10"), ("Supplier B", "33", None)
    ]


def test_users_rules(spark):
    spec = presets.DISTRIBUTION
    parsed = parse_pages(rows_for(spark).where("capture_id = 1"), spec, key="capture_id")
    users = explode_child(parsed, spec.grid("users"), ["capture_id"]).orderBy("slot").collect()
    # Row 2 and 3 are continuation lines, row 4 has four cells, the marker row is dropped and
    # row 6 has neither contract nor name.
    assert [(r["slot"], r["contract"], r["user_name"], r["user_type"]) for r in users] == [
        (1, "PPA-1", "User A", "Factory"), (2, "PPA-3", "User C", "Shop")
    ]
    assert users[1]["voltage_kv"] == "11" and users[1]["max_mw"] is None


def test_pages_are_read_a_few_at_a_time():
    held = []

    class Pages(list):
        def slice(self, at, length):
            return Pages(self[at : at + length])

        def to_pylist(self):
            held.append(len(self))
            return list(self)

    read = page_parser(presets.DISTRIBUTION).func
    assert len(read(Pages(["<html></html>"] * 120))) == 120 and max(held) <= PAGES_AT_ONCE
    assert len(read(Pages())) == 0
