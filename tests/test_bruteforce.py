"""Jobs without reference SQL, checked against plain-Python readings of the same tables.

Each brute-force version below restates the job's rules row by row with the standard library
(``json``, ``re``, the standard HTML tokenizer) and no Spark; the job's output must equal it
as a multiset of rows, on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from regframe import presets
from regframe.operators import html as H
from regframe.plans import exports, rooftop

FOLDERS = ["sf0.01", "odd"]
P = presets.FAMILY_PREFIXES
NO_DATA = "ไม่มีข้อมูล"


def _rows(folder, table, columns=None):
    return pq.read_table(f"{folder}/{table}.parquet", columns=columns).to_pylist()


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _assert_same(df, expected):
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    only_job = list((got - want).elements())[:3]
    only_brute = list((want - got).elements())[:3]
    assert got == want, f"{sum(got.values())} vs {sum(want.values())}; job {only_job}; brute {only_brute}"


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


# --- rooftop feed ---------------------------------------------------------------------------

def _rooftop_rows(folder):
    out = []
    for r in _rows(folder, "rooftop_payloads"):
        try:
            items = json.loads(r["payload"]) if r["payload"] is not None else None
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for no, el in enumerate(items, start=1):
            if not isinstance(el, dict):
                continue
            values = []
            for _, key in presets.ROOFTOP_COLUMNS:
                if key in presets.ROOFTOP_FLAGS:
                    values.append("✓" if el.get(key) else "")
                elif key not in el:
                    values.append("")
                elif el[key] is None or isinstance(el[key], str):
                    values.append(el[key])
                else:
                    values.append(json.dumps(el[key], separators=(",", ":"), ensure_ascii=False))
            out.append((r["payload_id"], no, *values))
    return out


def test_rooftop_installations(spark, folder):
    _assert_same(rooftop.rooftop_installations(spark, folder), _rooftop_rows(folder))


# --- exported workbooks ---------------------------------------------------------------------

def _merged(folder):
    out = []
    for r in _rows(folder, "export_rows"):
        cells = {}
        for c in r["cells"]:
            cells.setdefault(c["name"], c["value"])
        kind = re.search(r"(production|distribution)", r["file_name"])
        number = cells.get("_record_number")
        number = int(number) if number is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", number) else None
        out.append(dict(file_name=r["file_name"], row_no=r["row_no"], snapshot_ts=r["snapshot_ts"],
                        kind=kind.group(1) if kind else None, number=number, cells=cells))
    return out


def _slots(cells, prefix):
    slots = {}
    for label, value in cells.items():
        m = re.fullmatch(re.escape(prefix) + r"_([0-9]+)_(.+)", label, re.S)
        if m:
            slots.setdefault(int(m.group(1)), {})[m.group(2)] = value
    return slots


def _of_production(label):
    return label.startswith(tuple(P[f] + "_" for f in ("plans", "processes", "machines")))


def _present(v):
    return v is not None and v != ""


def test_merge_batch_exports(spark, folder):
    expected = [(r["file_name"], r["row_no"], r["snapshot_ts"], r["kind"], r["number"], r["cells"])
                for r in _merged(folder)]
    _assert_same(exports.merge_batch_exports(spark, folder), expected)


def test_plans_long(spark, folder):
    expected = [
        (r["file_name"], r["row_no"], r["number"], i, f)
        for r in _merged(folder)
        for i, f in _slots(r["cells"], P["plans"]).items()
        if any(_present(v) for v in f.values())
    ]
    _assert_same(exports.plans_long(spark, folder), expected)


def test_machines_long(spark, folder):
    expected = []
    for r in _merged(folder):
        base = {k: v for k, v in r["cells"].items() if not _of_production(k)}
        for i, f in _slots(r["cells"], P["machines"]).items():
            if f.get("รายการเครื่องจักร") is not None:
                named = {P["machines"] + "_" + k: v for k, v in f.items()}
                expected.append((r["file_name"], r["row_no"], r["number"], i, base, named))
    _assert_same(exports.machines_long(spark, folder), expected)


def test_users_long(spark, folder):
    expected = []
    for r in _merged(folder):
        if r["kind"] != "distribution":
            continue
        c = r["cells"]
        for i, f in _slots(c, P["users"]).items():
            if any(_present(f.get(label)) for label in presets.USERS.labels):
                expected.append((r["file_name"], r["row_no"], r["number"], i, c.get(presets.LICENCE_TYPE_LABEL),
                                 c.get(presets.LICENCE_NO_LABEL), c.get(presets.LICENSEE_NAME_LABEL), f))
    _assert_same(exports.users_long(spark, folder), expected)


# --- detail pages ---------------------------------------------------------------------------

def _clean(text):
    if text is None:
        return None
    text = re.sub(r"\s+", " ", text.replace("\xa0", "").replace("&nbsp;", "")).strip()
    return text or None


def _tree(html):
    """The standard tokenizer's tree, or None for a page that gives no record."""
    if not html:
        return None
    builder = H._TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder


def _first_span_text(spans, fragment):
    for span in spans:
        sid = span.attrs.get("id") or ""
        if sid and fragment in sid:
            return span.text()
    return None


def _keyed(tree, table_fragment, fragments):
    table = next((t for t in tree.tables if table_fragment in (t.attrs.get("id") or "")), None)
    body = table.first_child("tbody") if table is not None else None
    if body is None:
        return []
    rows = []
    for tr in body.descendants("tr"):
        if "id" in tr.attrs:
            spans = tr.descendants("span")
            rows.append([_clean(_first_span_text(spans, f)) for f in fragments])
    return rows


def _positional(tree, index, min_cells, width):
    tables = [t for t in tree.tables if "rgMasterTable" in t.classes()]
    body = tables[index].first_child("tbody") if len(tables) > index else None
    if body is None:
        return []
    rows = []
    for tr in body.descendants("tr"):
        cells = [_clean(td.text()) for td in tr.descendants("td")]
        joined = "".join(s.strip() for s in tr.strings())
        if len(cells) < min_cells or NO_DATA in joined:
            continue
        rows.append([cells[i] if i < len(cells) else None for i in range(1, width + 1)])
    return rows


PLAN_FIELDS = [f for _, f in presets.PLANS.fields]
PROCESS_FIELDS = [f for _, f in presets.PROCESSES.fields]
MACHINE_FIELDS = [f for _, f in presets.MACHINES.fields]
CONTINUATION = re.compile(r"^\d+\.\d+(\s+[\d,]+\.\d+)?$")


def _children(tree, kind):
    plans = [r for r in _keyed(tree, "RadGridPowerProductionPlan", PLAN_FIELDS) if r[0] is not None]
    processes = [r for r in _keyed(tree, "RadGridPowerProductPorcess", PROCESS_FIELDS)
                 if r[1] is not None or r[6] is not None]
    machines = [r for r in _keyed(tree, "RadGridMachine", MACHINE_FIELDS) if r[1] is not None or r[2] is not None]
    users, costs = [], []
    if kind == "distribution":
        users = [r for r in _positional(tree, 3, 5, 9)
                 if not (r[0] is not None and CONTINUATION.match(r[0])) and (r[0] is not None or r[1] is not None)]
        costs = [r for r in _positional(tree, 4, 3, 3) if r[0] is not None]
    return dict(plans=plans, processes=processes, machines=machines, users=users, costs=costs)


@pytest.fixture(scope="module")
def pages(data_dir):
    out = {}
    for name in FOLDERS:
        folder = os.path.join(data_dir, name)
        out[folder] = [(r, _tree(r["html"])) for r in _rows(folder, "detail_pages")]
    return out


# --- listing pages --------------------------------------------------------------------------

LISTING_GRID = "ctl00_MasterContentPlaceHolder_RadGrid_ctl00"


def _is_view_button(el):
    return el.attrs.get("type") == "image" and "icon_view" in (el.attrs.get("src") or "")


def _listing(folder):
    return [(r, _tree(r["html"])) for r in _rows(folder, "listing_pages")]


def _total_pages(r, tree):
    if tree is None:
        return 1
    info = next((d for d in tree.by_tag.get("div", [])
                 if {"rgWrap", "rgInfoPart"} <= set(d.classes())), None)
    if info is not None:
        m = re.search(r"of\s+(\d+),", info.text())
        if m:
            return int(m.group(1))
    panel = next((e for e in tree.all if "RadGridPagingTemplate2_PagerPanel" in (e.attrs.get("id") or "")), None)
    if panel is not None:
        m = re.search(r"of\s+(\d+)", panel.text())
        if m:
            return int(m.group(1))
    m = re.search(r"of\s+(\d+)\s*,\s*items", r["html"])
    return int(m.group(1)) if m else 1


def test_listing_page_count(spark, folder):
    expected = [(r["listing_id"], r["licence_kind"], r["_page_number"], _total_pages(r, tree))
                for r, tree in _listing(folder)]
    from regframe.plans import listing

    _assert_same(listing.listing_page_count(spark, folder), expected)


def _entries(folder):
    out = []
    for r, tree in _listing(folder):
        grid = None if tree is None else next((t for t in tree.tables if t.attrs.get("id") == LISTING_GRID), None)
        if grid is None:
            continue
        buttons = [el for el in grid.descendants("input") if _is_view_button(el)]
        for row in range(1, len(buttons) + 1):
            out.append((r["listing_id"], r["licence_kind"], r["_page_number"], row,
                        (r["_page_number"] - 1) * 15 + row))
    return out


def test_listing_entries(spark, folder):
    from regframe.plans import listing

    _assert_same(listing.listing_entries(spark, folder), _entries(folder))


def test_listing_detail_reconcile(spark, folder):
    from regframe.plans import listing

    listed = {(e[1], e[2], e[3]) for e in _entries(folder)}
    captured = {(r["licence_kind"], r["_page_number"], r["_row_on_page"])
                for r in _rows(folder, "detail_pages") if r["html"]}
    expected = [(*k, "not_captured") for k in listed - captured] + [(*k, "not_listed") for k in captured - listed]
    _assert_same(listing.listing_detail_reconcile(spark, folder), expected)


def test_licence_wide_snapshot(spark, folder, pages):
    from regframe.plans import publish

    readable = []
    for r, tree in pages[folder]:
        if tree is None:
            continue
        cells = {f: _clean(_first_span_text(tree.spans, f)) for f in presets.FULL_SCALARS}
        for family, rows in _children(tree, r["licence_kind"]).items():
            names = [n for n, _ in presets.DISTRIBUTION.grid(family).fields]
            for i, row in enumerate(rows, start=1):
                cells.update({f"{family}_{i}_{n}": v for n, v in zip(names, row)})
        number = (r["_page_number"] - 1) * 15 + r["_row_on_page"]
        readable.append((r["capture_id"], r["licence_kind"], number, r["_page_number"], r["_row_on_page"],
                         r["_worker_id"], cells))
    readable.sort(key=lambda x: (x[2], x[0]))
    expected = [(*x[:6], rank, x[6]) for rank, x in enumerate(readable, start=1)]
    _assert_same(publish.licence_wide_snapshot(spark, folder), expected)


@pytest.mark.parametrize("max_pages,max_records", [(3, 5), (0, None), (None, 2), (1000, 0)])
def test_limit_pages(spark, folder, max_pages, max_records):
    from regframe.plans import audits

    detected = {}
    for r, tree in _listing(folder):
        detected[r["licence_kind"]] = max(detected.get(r["licence_kind"], 0), _total_pages(r, tree))
    expected = []
    for r in _rows(folder, "detail_pages", ["capture_id", "licence_kind", "_page_number", "_row_on_page"]):
        pages = detected.get(r["licence_kind"], 1)
        if max_pages:
            pages = min(pages, max_pages)
        if r["_page_number"] <= pages and (not max_records or r["_row_on_page"] <= max_records):
            expected.append((r["capture_id"], r["licence_kind"], r["_page_number"], r["_row_on_page"]))
    _assert_same(audits.limit_pages(spark, folder, max_pages, max_records), expected)
