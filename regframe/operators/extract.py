"""Extraction: a table of captured pages to a table of records, child rows or listing entries.

Each page is parsed once, by one vectorised Arrow UDF that returns raw strings in a struct
shaped by the layout. Everything after that (cleaning, placeholder and continuation rules,
slot numbering, counts) is native Spark, so it stays inside whole-stage code generation.

The UDF is marked nondeterministic so the optimizer never duplicates the parse when several
expressions read its output; filters that should reach the Parquet scan are therefore applied
before it. The work is shuffle-free: a page never needs another page.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regframe import presets
from regframe.functions.predicates import is_continuation, keep_any_present, not_placeholder_row
from regframe.functions.text import clean_text
from regframe.spec import KeyedGrid, PositionalGrid, RecordSpec

PARSED = "_page"
#: Pages that a task holds as Python values at once.
PAGES_AT_ONCE = 50

_ROW = T.StructType(
    [T.StructField("cells", T.ArrayType(T.StringType())), T.StructField("text", T.StringType())]
)


def page_struct_type(spec: RecordSpec) -> T.StructType:
    """Spark type of the parser's output for a layout."""
    fields = [
        T.StructField("error", T.BooleanType()),
        T.StructField("scalars", T.ArrayType(T.StringType())),
    ]
    for g in spec.keyed:
        fields.append(T.StructField(g.name, T.ArrayType(T.ArrayType(T.StringType()))))
    for g in spec.positional:
        fields.append(T.StructField(g.name, T.ArrayType(_ROW)))
    return T.StructType(fields)


def _arrow_type(spec: RecordSpec) -> pa.DataType:
    row = pa.struct([("cells", pa.list_(pa.string())), ("text", pa.string())])
    fields = [("error", pa.bool_()), ("scalars", pa.list_(pa.string()))]
    fields += [(g.name, pa.list_(pa.list_(pa.string()))) for g in spec.keyed]
    fields += [(g.name, pa.list_(row)) for g in spec.positional]
    return pa.struct(fields)


def _read_page(html, spec: RecordSpec) -> dict:
    from regframe.operators.html import Page

    failed = {"error": True, "scalars": None}
    for g in spec.keyed + spec.positional:
        failed[g.name] = None
    if html is None or html == "":
        return failed
    try:
        page = Page(html)
        out = {"error": False, "scalars": page.span_texts(spec.scalars) + page.named_texts(spec.exact)}
        for g in spec.keyed:
            out[g.name] = page.keyed_grid(g.table_fragment, [f for _, f in g.fields])
        for g in spec.positional:
            out[g.name] = [
                {"cells": cells, "text": text} for cells, text in page.positional_grid(g.table_index)
            ]
        return out
    except Exception:
        return failed


def page_parser(spec: RecordSpec):
    """An Arrow UDF reading one html column with the layout."""
    arrow_type = _arrow_type(spec)

    def parse(html: pa.Array) -> pa.Array:
        parts = (html.slice(at, PAGES_AT_ONCE) for at in range(0, max(1, len(html)), PAGES_AT_ONCE))
        return pa.concat_arrays([pa.array([_read_page(h, spec) for h in part.to_pylist()], type=arrow_type) for part in parts])

    return F.arrow_udf(parse, page_struct_type(spec)).asNondeterministic()


def spread(df: DataFrame, *keys: str | None, force: bool | None = None) -> DataFrame:
    """Give a Python-heavy step enough tasks.

    A large input already arrives in many file splits and is left alone (no shuffle); a small
    one (one file, one row group) is hash-spread over the cluster's cores by ``key`` so that
    retried tasks see the same rows. A stream cannot report its splits, so its caller decides
    with ``force`` (see ``streaming.extract``); without that, a micro-batch is spread.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    keys = [k for k in keys if k]
    if force is False:
        return df
    if force is None and not df.isStreaming and df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def parse_pages(df: DataFrame, spec: RecordSpec, html: str = "html", key: str | None = None,
                spread_input: bool | None = None) -> DataFrame:
    """Add the parser's raw output as column ``_page``. ``spread_input`` overrides the choice
    of ``spread`` (None: spread only an input with fewer splits than cores)."""
    from regframe.session import ship_package

    ship_package(df.sparkSession)
    return spread(df, key, force=spread_input).withColumn(PARSED, page_parser(spec)(F.col(html)))


def _keyed_rows(raw: Column, grid: KeyedGrid) -> Column:
    rows = F.transform(
        raw,
        lambda r: F.struct(
            *[clean_text(r[i]).alias(name) for i, (name, _) in enumerate(grid.fields)]
        ),
    )
    return F.filter(rows, lambda r: keep_any_present(*[r[c] for c in grid.keep_any]))


def _positional_rows(raw: Column, grid: PositionalGrid) -> Column:
    rows = F.filter(raw, lambda r: not_placeholder_row(r["cells"], r["text"], grid.min_cells))
    rows = F.transform(
        rows,
        lambda r: F.struct(
            *[
                clean_text(F.try_element_at(r["cells"], F.lit(idx + 1))).alias(name)
                for name, idx in grid.fields
            ]
        ),
    )
    if grid.drop_continuation:
        rows = F.filter(rows, lambda r: ~is_continuation(r[grid.drop_continuation]))
    return F.filter(rows, lambda r: keep_any_present(*[r[c] for c in grid.keep_any]))


def child_rows(grid: KeyedGrid | PositionalGrid) -> Column:
    """The cleaned, kept rows of one child grid, as ``array<struct>`` in page order."""
    raw = F.col(PARSED)[grid.name]
    if isinstance(grid, KeyedGrid):
        return _keyed_rows(raw, grid)
    return _positional_rows(raw, grid)


def scalar_fields(spec: RecordSpec) -> Column:
    """The cleaned scalar values as ``map<fragment, value>``; null for a failed page."""
    names = F.array(*[F.lit(s) for s in spec.scalars])
    values = F.transform(F.col(PARSED)["scalars"], lambda v: clean_text(v))
    return F.when(~F.col(PARSED)["error"], F.map_from_arrays(names, values))


def record_number(page: Column | str = "_page_number", row: Column | str = "_row_on_page",
                  page_size: int = presets.PAGE_SIZE) -> Column:
    """Listing position as a record number: ``(page - 1) * page_size + row``, both from 1."""
    page = F.col(page) if isinstance(page, str) else page
    row = F.col(row) if isinstance(row, str) else row
    return ((page.cast("long") - 1) * page_size + row.cast("long")).alias("_record_number")


def explode_child(parsed: DataFrame, grid: KeyedGrid | PositionalGrid, keys: list[str],
                  slot: str = "slot") -> DataFrame:
    """One row per kept child row, numbered ``slot`` from 1 in page order."""
    names = [n for n, _ in grid.fields]
    return (
        parsed.select(*keys, F.posexplode(child_rows(grid)).alias("_pos", "_row"))
        .select(*keys, (F.col("_pos") + 1).cast("int").alias(slot), *[F.col("_row")[n].alias(n) for n in names])
    )
