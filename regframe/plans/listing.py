"""Jobs over captured listing pages: pager page counts, entries, the summary grid, and the
match between listed positions and captured detail pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regframe import presets
from regframe.functions.text import clean_text, to_number
from regframe.operators.extract import record_number, spread
from regframe.plans.audits import capture_index
from regframe.sources.tables import read_table

LISTING_TYPE = T.StructType(
    [
        T.StructField("grid", T.BooleanType()),
        T.StructField("info_text", T.StringType()),
        T.StructField("panel_text", T.StringType()),
        T.StructField("entries", T.IntegerType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)
_ARROW = pa.struct(
    [
        ("grid", pa.bool_()),
        ("info_text", pa.string()),
        ("panel_text", pa.string()),
        ("entries", pa.int32()),
        ("rows", pa.list_(pa.list_(pa.string()))),
    ]
)
# Pager text patterns: "..., page P of N, items ...", a pager panel "Page P of N", and a bare
# "of N , items" anywhere in the source. Java regex with Unicode white space and digits.
INFO_PATTERN = r"(?U)of\s+(\d+),"
PANEL_PATTERN = r"(?U)of\s+(\d+)"
SOURCE_PATTERN = r"(?U)of\s+(\d+)\s*,\s*items"


def _is_view_button(el) -> bool:
    return el.attrs.get("type") == "image" and presets.LISTING_VIEW_ICON in (el.attrs.get("src") or "")


def _read_listing(html):
    from regframe.operators.html import Page

    empty = {"grid": False, "info_text": None, "panel_text": None, "entries": 0, "rows": []}
    if not html:
        return empty
    try:
        page = Page(html)
    except Exception:
        return empty
    info = page.first_with_classes("div", ("rgWrap", "rgInfoPart"))
    panel = page.first_with_id_part(presets.PAGER_PANEL_FRAGMENT)
    out = {
        "grid": False,
        "info_text": info.text() if info is not None else None,
        "panel_text": panel.text() if panel is not None else None,
        "entries": 0,
        "rows": [],
    }
    grid = page.element_by_id(presets.LISTING_GRID_ID)
    if grid is None:
        return out
    out["grid"] = True
    out["entries"] = sum(1 for el in grid.descendants("input") if _is_view_button(el))
    rows = []
    for tr in grid.descendants("tr"):
        tds = tr.descendants("td")
        if tds and any(_is_view_button(el) for el in tds[0].descendants("input")):
            tds = tds[1:]
        rows.append([td.text() for td in tds])
    out["rows"] = rows
    return out


def _listing_udf():
    def parse(html: pa.Array) -> pa.Array:
        return pa.array([_read_listing(h) for h in html.to_pylist()], type=_ARROW)

    return F.arrow_udf(parse, LISTING_TYPE).asNondeterministic()


def parse_listing(pages: DataFrame) -> DataFrame:
    """Add the listing parser's output as column ``_listing`` (one parse per page)."""
    from regframe.session import ship_package

    ship_package(pages.sparkSession)
    return spread(pages, "listing_id").withColumn("_listing", _listing_udf()(F.col("html")))


def _first_int(text, pattern: str):
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("int")


def page_counts(pages: DataFrame) -> DataFrame:
    """The live listing's total page count from each captured listing page: the info line,
    else the pager panel, else an ``of N , items`` text in the source, else 1."""
    parsed = parse_listing(pages.select("listing_id", "licence_kind", "_page_number", "html"))
    lst = F.col("_listing")
    total = F.coalesce(
        _first_int(lst["info_text"], INFO_PATTERN),
        _first_int(lst["panel_text"], PANEL_PATTERN),
        _first_int(F.col("html"), SOURCE_PATTERN),
        F.lit(1),
    )
    return parsed.select("listing_id", "licence_kind", "_page_number", total.alias("total_pages"))


def listing_page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total page count reported by each captured listing page."""
    return page_counts(read_table(spark, folder, "listing_pages"))


def entries_of(pages: DataFrame) -> DataFrame:
    """One row per view button in the main grid of each listing page, numbered from 1."""
    parsed = parse_listing(pages.select("listing_id", "licence_kind", "_page_number", "html"))
    n = F.col("_listing")["entries"]
    out = parsed.select(
        "listing_id", "licence_kind", "_page_number",
        F.posexplode(F.array_repeat(F.lit(1), F.coalesce(n, F.lit(0)))).alias("_pos", "_one"),
    )
    row = (F.col("_pos") + 1).cast("int")
    return out.select(
        "listing_id", "licence_kind", "_page_number", row.alias("_row_on_page"),
        record_number("_page_number", row),
    )


def listing_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence entry shown on a captured listing page, with record-number lineage."""
    return entries_of(read_table(spark, folder, "listing_pages"))


def summary_rows(pages: DataFrame, lineage: list[str] | None = None) -> DataFrame:
    """The 12-column summary grid of listing pages as typed rows (full rows only), after
    ``listing_id``, the ``lineage`` columns and the row's ``position``."""
    keys = ["listing_id", *(lineage or [])]
    parsed = parse_listing(pages.select(*keys, "html"))
    full = F.filter(F.col("_listing")["rows"], lambda r: F.size(r) == presets.LISTING_CELLS)
    out = parsed.select(*keys, F.posexplode(full).alias("_pos", "_cells"))
    cols = []
    for i, name in enumerate(presets.LISTING_COLUMNS):
        value = clean_text(F.try_element_at(F.col("_cells"), F.lit(i + 2)))
        if name in presets.LISTING_NUMERIC:
            value = to_number(value)
        cols.append(value.alias(name))
    return out.select(*keys, (F.col("_pos") + 1).cast("int").alias("position"), *cols)


def listing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary grid of every captured listing page."""
    return summary_rows(read_table(spark, folder, "listing_pages"))


def listing_detail_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Listed positions never captured, and captured positions never listed."""
    key = ["licence_kind", "_page_number", "_row_on_page"]
    listed = entries_of(read_table(spark, folder, "listing_pages")).select(*key).distinct()
    captured = capture_index(spark, folder).where("readable").select(*key).distinct()
    both = listed.withColumn("_l", F.lit(True)).join(captured.withColumn("_c", F.lit(True)), key, "full")
    side = F.when(F.col("_c").isNull(), "not_captured").when(F.col("_l").isNull(), "not_listed")
    return both.where(side.isNotNull()).select(*key, side.alias("side"))
