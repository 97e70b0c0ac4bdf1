"""Workbook (XLSX) export and import as Spark jobs.

Spark has no XLSX source, so both directions run inside tasks with the standard library's
``zipfile`` and XML tools:

* ``write_workbooks``: each partition streams its rows into workbooks of at most
  ``max_rows`` data rows (a sheet holds 1,048,576 rows including the header). Each file is
  written under a temporary name and renamed into place, so a retried task replaces its own
  output. The job returns a manifest DataFrame (file, sheet, rows).
* ``read_workbooks``: Spark lists the files, and a ``mapInArrow`` step turns each first sheet into
  rows of ``(name, value)`` cells by header label, all as text. A task reads a file piece by piece.

The output folder may be any path or URI that ``open_store`` reaches from every executor.
"""

from __future__ import annotations

import io
import os
import re
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regframe.sources.stores import open_store

SHEET_ROW_LIMIT = 1_048_576
MAX_WIDTH_COLUMNS = 16_384
#: Cells that a task holds as Python values at once, about 10 MB, however wide or many its rows are.
CELLS_AT_ONCE = 20_000

MANIFEST = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
    ]
)
ROWS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField(
            "cells",
            T.ArrayType(
                T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
            ),
        ),
    ]
)

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)
_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def _workbook_xml(sheet: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{escape(sheet[:31], {chr(34): "&quot;"})}" sheetId="1" r:id="rId1"/></sheets>'
        "</workbook>"
    )


def column_letter(index: int) -> str:
    """Spreadsheet column name of a 0-based index (0 -> A, 26 -> AA)."""
    out = ""
    n = index + 1
    while n:
        n, rem = divmod(n - 1, 26)
        out = chr(65 + rem) + out
    return out


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and value == value and value not in (float("inf"), float("-inf")):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = _ILLEGAL_XML.sub("", str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text, {chr(13): "&#13;"})}</t></is></c>'


class SheetWriter:
    """One workbook shard. Rows go to a side file first so that column widths measured over
    the shard (header and values, ``min(longest + 2, 50)``) can precede them in the sheet."""

    def __init__(self, final_path: str, sheet: str, header: list[str], widths: list[int] | None,
                 attempt: int = 0, cap: int = 50, pad: int = 2):
        self.final_path = final_path
        self.store, self.target = open_store(final_path)
        self.partial = f"{self.target}.partial-{attempt}"
        self.sheet = sheet
        self.fixed = widths
        self.cap, self.pad = cap, pad
        self.longest = [len(h) for h in header]
        self.letters = [column_letter(i) for i in range(len(header))]
        self.out = tempfile.TemporaryFile("w+", encoding="utf-8")
        self.rows = 0
        self._row(header)

    def _row(self, values, number: int | None = None) -> None:
        n = number or self.rows + 1
        cells = []
        for i, v in enumerate(values):
            if v is None:
                continue
            text_len = len(v) if isinstance(v, str) else len(str(v))
            if text_len > self.longest[i]:
                self.longest[i] = text_len
            cells.append(_cell(f"{self.letters[i]}{n}", v))
        self.out.write(f'<row r="{n}">{"".join(cells)}</row>')
        self.rows += 1

    def add(self, values, number: int | None = None) -> None:
        """Append a row, at sheet row ``number`` or else right below the one before."""
        self._row(values, number)

    def close(self) -> int:
        widths = self.fixed or [min(w + self.pad, self.cap) for w in self.longest]
        with self.store.open_output_stream(self.partial) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
            zf.writestr("_rels/.rels", _ROOT_RELS)
            zf.writestr("xl/workbook.xml", _workbook_xml(self.sheet))
            zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
            with zf.open("xl/worksheets/sheet1.xml", "w") as raw:
                out = io.TextIOWrapper(raw, encoding="utf-8")
                out.write(
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><cols>'
                )
                for i, w in enumerate(widths):
                    out.write(f'<col min="{i + 1}" max="{i + 1}" width="{w}" customWidth="1"/>')
                out.write("</cols><sheetData>")
                self.out.seek(0)
                while chunk := self.out.read(1 << 20):
                    out.write(chunk)
                out.write("</sheetData></worksheet>")
                out.flush()
                out.detach()
        self.out.close()
        self.store.move(self.partial, self.target)
        return self.rows - 1


def _in_slices(batches, width: int):
    """The batches in slices of about ``CELLS_AT_ONCE`` cells, for rows of ``width`` cells."""
    rows = max(1, CELLS_AT_ONCE // max(1, width))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _column_spans(columns: int, keys: int, most: int) -> list[slice]:
    """Which columns after the ``keys`` go to each workbook, if a sheet holds ``most`` with the keys."""
    room = max(1, most - keys)
    return [slice(at, min(at + room, columns)) for at in range(keys, max(columns, keys + 1), room)]


def write_workbooks(df: DataFrame, path: str, sheet: str, prefix: str = "part",
                    widths: dict[str, int] | None = None, max_rows: int = SHEET_ROW_LIMIT - 1,
                    manifest_path: str | None = None, max_columns: int = MAX_WIDTH_COLUMNS,
                    keys: int = 0) -> DataFrame:
    """Write ``df`` as workbook shards under ``path`` and return the manifest.

    ``widths`` maps column names to display widths (see ``column_widths``); the manifest is
    stored next to the shards so the write runs exactly once. Columns beyond ``max_columns`` go to
    further workbooks of the same rows, each of which starts with the first ``keys`` columns.
    """
    header = df.columns
    max_columns = min(max_columns, MAX_WIDTH_COLUMNS)
    if not 0 <= keys < max_columns:
        raise ValueError(f"{keys} key columns leave no room in sheets of {max_columns}")
    spans = _column_spans(len(header), keys, max_columns)
    width_list = [int(widths.get(c, 10)) for c in header] if widths else None
    limit = max(1, min(int(max_rows), SHEET_ROW_LIMIT - 1))
    folder = path.rstrip("/")

    def write_partition(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId()
        attempt = ctx.attemptNumber()
        store, inside = open_store(folder)
        store.create_dir(inside)
        books, shard, done = [], 0, []

        def close_books():
            done.extend((book.final_path, book.close(), len(book.letters)) for book in books)

        def part_of(values, span):
            return values[:keys] + values[span]

        for batch in _in_slices(batches, len(header)):
            columns = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            for r in range(batch.num_rows):
                if not books or books[0].rows - 1 >= limit:
                    close_books()
                    name = os.path.join(folder, f"{prefix}-{part:05d}-{shard:03d}")
                    names = [f"{name}{f'-{k:03d}' * (len(spans) > 1)}.xlsx" for k in range(len(spans))]
                    books = [
                        SheetWriter(n, sheet, part_of(header, s), width_list and part_of(width_list, s), attempt)
                        for n, s in zip(names, spans)
                    ]
                    shard += 1
                values = [col[r] for col in columns]
                for book, span in zip(books, spans):
                    book.add(part_of(values, span))
        close_books()
        yield pa.RecordBatch.from_pydict(
            {
                "file": [d[0] for d in done],
                "sheet": [sheet] * len(done),
                "rows": [d[1] for d in done],
                "columns": [d[2] for d in done],
            },
            schema=pa.schema(
                [("file", pa.string()), ("sheet", pa.string()), ("rows", pa.int64()), ("columns", pa.int32())]
            ),
        )

    from regframe.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    # Positional names: labels may hold dots, which column references would read as nesting.
    safe = df.toDF(*[f"c{i}" for i in range(len(header))])
    manifest = safe.mapInArrow(write_partition, MANIFEST)
    where = manifest_path or f"{folder}/_manifest"
    manifest.write.mode("overwrite").parquet(where)
    return spark.read.parquet(where)


WIDE_MANIFEST = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
    ]
)


def write_wide_files(df: DataFrame, folder: str, name: str, sheet: str, keys: list[str], labels: list[str],
                     cells: str = "cells", max_rows: int = SHEET_ROW_LIMIT - 1) -> DataFrame:
    """Write a table whose values sit in a ``cells`` map as wide CSV parts (UTF-8 with
    byte-order mark) and workbook shards, one pass per partition.

    With hundreds of labels a column-per-label projection costs more to plan than to run;
    here each row places its own cells by label index, so the work is linear in the cells.
    ``keys`` are ordinary columns written first; ``labels`` (schema-sized) follow. Every file
    is written under an attempt-specific name and renamed into place.
    """
    import csv

    header = list(keys) + list(labels)
    spans = _column_spans(len(header), len(keys), MAX_WIDTH_COLUMNS)
    index = {label: len(keys) + i for i, label in enumerate(labels)}
    limit = max(1, min(int(max_rows), SHEET_ROW_LIMIT - 1))
    base = folder.rstrip("/")
    width = len(header)

    def write_partition(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        store, inside = open_store(base)
        store.create_dir(f"{inside}/{name}_csv")
        store.create_dir(f"{inside}/{name}_xlsx")
        csv_final = f"{name}_csv/part-{part:05d}.csv"
        csv_partial = f"{inside}/{csv_final}.partial-{attempt}"
        fh = io.TextIOWrapper(store.open_output_stream(csv_partial), encoding="utf-8-sig", newline="")
        writer = csv.writer(fh)
        writer.writerow(header)
        books, shard, done, n_csv = [], 0, [], 0

        def close_books():
            done.extend((book.final_path, "xlsx", book.close(), len(book.letters)) for book in books)

        for batch in _in_slices(batches, width):
            cols = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            for r in range(batch.num_rows):
                values = [cols[i][r] for i in range(len(keys))] + [None] * len(labels)
                for cell in cols[len(keys)][r] or []:
                    j = index.get(cell["key"])
                    if j is not None and values[j] is None:
                        values[j] = cell["value"]
                writer.writerow(["" if v is None else v for v in values])
                n_csv += 1
                if not books or books[0].rows - 1 >= limit:
                    close_books()
                    path = f"{base}/{name}_xlsx/{name}-{part:05d}-{shard:03d}"
                    names = [f"{path}{f'-{k:03d}' * (len(spans) > 1)}.xlsx" for k in range(len(spans))]
                    books = [SheetWriter(n, sheet, header[: len(keys)] + header[s], None, attempt) for n, s in zip(names, spans)]
                    shard += 1
                for book, span in zip(books, spans):
                    book.add(values[: len(keys)] + values[span])
        fh.close()
        store.move(csv_partial, f"{inside}/{csv_final}")
        done.append((f"{base}/{csv_final}", "csv", n_csv, width))
        close_books()
        yield pa.RecordBatch.from_pydict(
            {"file": [d[0] for d in done], "format": [d[1] for d in done], "rows": [d[2] for d in done],
             "columns": [d[3] for d in done]},
            schema=pa.schema([("file", pa.string()), ("format", pa.string()), ("rows", pa.int64()),
                              ("columns", pa.int32())]),
        )

    from regframe.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    inputs = df.select(*[F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)], F.map_entries(cells).alias("c"))
    manifest = inputs.mapInArrow(write_partition, WIDE_MANIFEST)
    where = f"{base}/{name}_manifest"
    manifest.write.mode("overwrite").parquet(where)
    return spark.read.parquet(where)


_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(_NS + "t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> tuple[str, str]:
    import xml.etree.ElementTree as ET

    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find(f"{_NS}sheets/{_NS}sheet")
    name = sheet.get("name")
    rid = sheet.get(_REL_NS + "id")
    target = "worksheets/sheet1.xml"
    try:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target")
    except KeyError:
        pass
    target = target.lstrip("/")
    return name, target if target.startswith("xl/") else "xl/" + target


def _elements(file, tag: str):
    """Elements ``tag`` of an XML file as they stream in; each is dropped once the next is asked for."""
    import xml.etree.ElementTree as ET

    parents = []
    for event, el in ET.iterparse(file, events=("start", "end")):
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == tag:
            yield el
            parents[-1].remove(el)


def sheet_rows(file):
    """(sheet name, rows) of a workbook's first sheet, where rows is an iterator of
    ``(row number, {column index: text})`` read as the sheet XML streams in. ``file`` must be
    seekable; of a workbook with a table of shared texts, that table is held."""
    zf = zipfile.ZipFile(file)
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as texts:
            shared = [_text_of(si) for si in _elements(texts, _NS + "si")]
    name, target = _first_sheet_path(zf)

    def rows():
        count = 0
        with zf.open(target) as fh:
            for el in _elements(fh, _NS + "row"):
                values = {}
                for pos, c in enumerate(el.iter(_NS + "c")):
                    ref = c.get("r")
                    idx = _col_index(ref) if ref else pos
                    kind = c.get("t")
                    if kind == "inlineStr":
                        text = _text_of(c)
                    else:
                        v = c.find(_NS + "v")
                        text = v.text if v is not None else None
                        if kind == "s" and text is not None:
                            text = shared[int(text)]
                        elif kind == "b" and text is not None:
                            text = "TRUE" if text == "1" else "FALSE"
                    if text is not None and text != "":
                        values[idx] = text
                count += 1
                yield int(el.get("r") or count), values

    return name, rows()


def list_workbooks(spark: SparkSession, path: str | list[str], glob: str = "*.xlsx") -> DataFrame:
    """``path`` and ``content`` of the workbook files; contents are read only if they are used."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    return reader.load(path).select("path", "content")


def _is_seekable(path: str) -> bool:
    """Whether tasks can open files at ``path`` themselves."""
    try:
        open_store(path)
    except (pa.ArrowInvalid, NotImplementedError, OSError):
        return False
    return True


def read_workbooks(spark: SparkSession, path: str | list[str], glob: str = "*.xlsx") -> DataFrame:
    """Many workbook files to one table: per data row of each first sheet, its non-empty
    cells labelled by the header row, as text. Duplicate header labels keep pandas-style
    ``label.1`` suffixes so every cell keeps its own label. Sheets are read as a stream of
    rows and handed back in batches of about ``CELLS_AT_ONCE`` cells, so memory doesn't grow with a file.
    Only files in a store that Spark alone can open are handed to the tasks whole."""
    from regframe.session import ship_package

    ship_package(spark)
    files = list_workbooks(spark, path, glob)
    if _is_seekable(path if isinstance(path, str) else path[0]):
        files = files.select("path")
    cell = pa.struct([("name", pa.string()), ("value", pa.string())])
    schema = pa.schema(
        [("file", pa.string()), ("sheet", pa.string()), ("row_no", pa.int32()), ("cells", pa.list_(cell))]
    )

    def empty():
        return {"file": [], "sheet": [], "row_no": [], "cells": []}

    def parse(batches):
        out, held = empty(), 0
        for batch in batches:
            for i, p in enumerate(batch.column(0).to_pylist()):
                if batch.num_columns > 1:
                    source = io.BytesIO(batch.column(1)[i].as_py())
                else:
                    store, inside = open_store(p)
                    source = store.open_input_file(inside)
                sheet, rows = sheet_rows(source)
                first = next(rows, None)
                if first is None:
                    continue
                header_row = first[1]
                labels: dict[int, str] = {}
                seen: dict[str, int] = {}
                for idx in sorted(header_row):
                    label = header_row[idx]
                    k = seen.get(label, 0)
                    seen[label] = k + 1
                    labels[idx] = label if k == 0 else f"{label}.{k}"
                base = os.path.basename(p)
                for row_no, values in rows:
                    out["file"].append(base)
                    out["sheet"].append(sheet)
                    out["row_no"].append(row_no)
                    out["cells"].append(
                        [{"name": labels.get(i, column_letter(i)), "value": values[i]} for i in sorted(values)]
                    )
                    held += 1 + len(values)
                    if held >= CELLS_AT_ONCE:
                        yield pa.RecordBatch.from_pydict(out, schema=schema)
                        out, held = empty(), 0
        if out["file"]:
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return files.mapInArrow(parse, ROWS)
