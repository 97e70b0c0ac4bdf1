"""Publishing jobs: the wide licence snapshot, CSV and workbook exports.

A result is first stored as Parquet in the work folder (cutting lineage, so each sink reads
the stored table instead of recomputing the parse); CSV and workbook shards are then written
from it under one ``yyyyMMdd_HHmmss`` stamp. Empty input publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe import presets
from regframe.functions.text import clean_text
from regframe.operators import reshape
from regframe.operators.extract import PARSED, child_rows, parse_pages, record_number, scalar_fields
from regframe.operators.order import store_ranked
from regframe.plans.exports import MACHINE_NAME
from regframe.session import fresh_path
from regframe.sources.csv import read_csv_export, write_csv
from regframe.sources.tables import read_table
from regframe.sources.snapshot import stage, stamp_now, widths_by_rows, write_wide_snapshot
from regframe.sources.workbooks import read_workbooks, write_workbooks

FAMILIES = ("plans", "processes", "machines", "users", "costs")
PUBLISHED_CHILDREN = (
    "capture_id bigint, family string, slot int, licence_no string, licensee_name string, fields map<string,string>"
)


def _child_map(family: str, prefix: str, names: dict[str, str]) -> F.Column:
    """The rows of a child grid as ``prefix_i_name`` values; ``names`` maps its columns to names."""
    entries = F.flatten(
        F.transform(
            F.col(family),
            lambda r, i: F.array(
                *[
                    F.struct(
                        F.concat(F.lit(f"{prefix}_"), (i + 1).cast("string"), F.lit(f"_{name}")).alias("key"),
                        r[column].alias("value"),
                    )
                    for column, name in names.items()
                ]
            ),
        )
    )
    return F.map_from_entries(entries)


def licence_arrays(pages: DataFrame, spec=presets.DISTRIBUTION) -> DataFrame:
    """One row per readable capture: lineage, the cleaned scalars as an array aligned with the
    layout, and each child grid's kept rows (users and costs only on distribution pages)."""
    lineage = ["capture_id", "licence_kind", "_page_number", "_row_on_page", "_worker_id"]
    parsed = parse_pages(pages.select(*lineage, "html"), spec, key="capture_id")
    ok = parsed.where(~F.col(PARSED)["error"])
    children = []
    for family in FAMILIES:
        if family not in spec.children:
            continue
        rows = child_rows(spec.grid(family))
        if family in ("users", "costs"):
            rows = F.when(F.col("licence_kind") == "distribution", rows).otherwise(F.slice(rows, 1, 0))
        children.append(rows.alias(family))
    scalars = F.transform(F.col(PARSED)["scalars"], lambda v: clean_text(v))
    return ok.select(*lineage, record_number(), scalars.alias("scalars"), *children)


def cells_of(spec=presets.DISTRIBUTION, labelled: bool = False) -> F.Column:
    """The ``cells`` map of a stored record: scalar fragments and ``family_i_field`` values, or the
    same under the export labels."""
    scalars = [presets.SCALAR_LABELS.get(x, x) for x in spec.scalars] if labelled else spec.scalars
    maps = [F.map_from_arrays(F.array(*map(F.lit, scalars)), F.col("scalars"))]
    for family in FAMILIES:
        if family in spec.children:
            grid = spec.grid(family)
            columns = [n for n, _ in grid.fields]
            names = dict(zip(columns, grid.labels if labelled else columns, strict=True))
            maps.append(_child_map(family, grid.label_prefix if labelled else family, names))
    return F.map_concat(*maps)


def _wide_labels(spec, widths: dict[str, int]) -> list[str]:
    """Export labels of a wide table with so many slots of each family."""
    labels = [presets.SCALAR_LABELS.get(x, x) for x in spec.scalars]
    for family in FAMILIES:
        if family not in spec.children:
            continue
        grid = spec.grid(family)
        for i in range(1, widths.get(family, 0) + 1):
            labels += [f"{grid.label_prefix}_{i}_{label}" for label in grid.labels]
    return labels


def licence_wide_snapshot(spark: SparkSession, folder: str, stamp: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Publish the wide licence table of each kind under one stamp: scalars, lineage and
    numbered child columns, ranked by record number (nulls last, ties by capture id). The files'
    headers are the export labels, so that they can be merged and unpivoted like exports."""
    spec = presets.DISTRIBUTION
    stamp = stamp or stamp_now()
    base = out or fresh_path(spark, "licence_snapshot")
    # Parse once into the work folder; the range sort below samples its input, and sampling
    # a stored table is far cheaper than re-running the page parse.
    licence_arrays(read_table(spark, folder, "detail_pages"), spec).write.parquet(f"{base}/_parsed")
    parsed = spark.read.parquet(f"{base}/_parsed")
    order = [F.asc_nulls_last("_record_number"), F.asc("capture_id")]
    stored = store_ranked(parsed, order, f"{base}/_table")
    result = stored.select(
        "capture_id", "licence_kind", "_record_number", "_page_number", "_row_on_page", "_worker_id", "rank",
        cells_of(spec).alias("cells"),
    )
    if stored.isEmpty():
        return result
    labelled = stored.withColumn("cells", cells_of(spec, labelled=True))
    stats = stored.groupBy("licence_kind").agg(*[F.max(F.size(f)).alias(f) for f in FAMILIES]).collect()
    keys = ["rank", "capture_id", "_record_number", "_page_number", "_row_on_page", "_worker_id"]
    for row in stats:
        kind = row["licence_kind"]
        widths = {f: max(int(row[f] or 0), 0) for f in FAMILIES}
        sheet = presets.SHEET_DISTRIBUTION if kind == "distribution" else presets.SHEET_PRODUCTION
        part = labelled.where(F.col("licence_kind") == kind)
        write_wide_snapshot(part, base, f"licences_{kind}_{stamp}", sheet, keys, _wide_labels(spec, widths),
                            stamp, order=["rank"], staged=True)
    return result


def published_children(spark: SparkSession, path: str) -> DataFrame:
    """Machines and electricity users listed in the published licence workbooks under ``path``."""
    capture = reshape.first_value("cells", "capture_id").cast("long").alias("capture_id")
    # A licence with more columns than a sheet can hold is spread over several workbooks.
    licences = read_workbooks(spark, path).groupBy(capture).agg(F.flatten(F.collect_list("cells")).alias("cells"))
    licences = stage(licences.select("capture_id", reshape.cells_map("cells").alias("cells")), "published_licences")

    def children(grid, keep) -> DataFrame:
        slots = reshape.with_family_slots(licences, grid.label_prefix, "slots")
        rows = slots.select("capture_id", "cells", F.inline(F.filter("slots", lambda s: keep(s["fields"]))))
        return rows.select(
            "capture_id", F.lit(grid.name).alias("family"), "slot", F.col("cells")[presets.LICENCE_NO_LABEL].alias("licence_no"),
            F.col("cells")[presets.LICENSEE_NAME_LABEL].alias("licensee_name"), "fields",
        )

    machines = children(presets.MACHINES, reshape.label_not_null(MACHINE_NAME))
    return machines.unionByName(children(presets.USERS, reshape.any_present(presets.USERS.labels)))


def published_snapshot_readback(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the captured licences, then list their machines and electricity users from the
    published workbooks alone. Without a readable capture nothing is published or listed."""
    base, stamp = out or fresh_path(spark, "licence_snapshot"), stamp_now()
    if licence_wide_snapshot(spark, folder, stamp, base).isEmpty():
        return spark.createDataFrame([], PUBLISHED_CHILDREN)
    return published_children(spark, f"{base}/snapshot_ts={stamp}")


def users_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The electricity-user long table as a flat sheet (see ``exports.user_sheet``)."""
    from regframe.plans.exports import merge_batch_exports, user_sheet, users_from

    return user_sheet(users_from(merge_batch_exports(spark, folder)))


def write_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the electricity-user table as CSV (header, no index, UTF-8 with byte-order mark)
    and return what the files hold, read back as text."""
    path = out or fresh_path(spark, "users_csv")
    write_csv(users_sheet(spark, folder), path)
    return read_csv_export(spark, path)


def write_workbooks_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the electricity-user table as workbook shards on sheet 'Electricity Users' with
    computed column widths; returns the manifest of written files."""
    path = out or fresh_path(spark, "users_xlsx")
    sheet = users_sheet(spark, folder)
    stored_path = f"{path}/_table"
    sheet.write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    return write_workbooks(stored, f"{path}/shards", presets.SHEET_USERS, prefix="electricity_users",
                           widths=widths_by_rows(stored))
