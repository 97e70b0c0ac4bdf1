"""The licence register: exact fields, what changed between captures and between exports, one current
row per licence, and capacity by province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regframe import presets
from regframe.functions.text import clean_text
from regframe.operators.extract import PARSED, parse_pages, record_number, scalar_fields
from regframe.operators.reshape import batch_from_file, merged_exports
from regframe.plans.listing import summary_rows
from regframe.session import fresh_path
from regframe.sources.tables import read_table

CAPTURE_FIELDS = {
    "licence_no": "lblLicensesNo_1", "licensee_name": "LicenseeName", "plant_name": "PowerPlantName", "capacity_mw": "GenPower_MW",
}
EXPORT_LABELS = {
    "licence_no": "เลขทะเบียนใบอนุญาต", "licensee_name": "ชื่อผู้รับใบอนุญาต", "plant_name": "ชื่อสถานประกอบกิจการ", "capacity_mw": "กำลังผลิต_MW",
}


def both_readings(pages: DataFrame) -> DataFrame:
    """Each page's scalar fields by whole span id (``exact``) and by the looser match (``loose``),
    from one parse; null for a failed page."""
    names = presets.DISTRIBUTION.scalars
    parsed = parse_pages(pages, presets.DISTRIBUTION.narrowed(children=()).reading(names, names), key="capture_id")
    error, labels = F.col(PARSED)["error"], F.array(*map(F.lit, names))

    def part(first: int):
        return F.when(~error, F.map_from_arrays(labels, clean_text(F.slice(F.col(PARSED)["scalars"], first, len(names)), each=True)))

    lineage = [c for c in pages.columns if c != "html"]
    return parsed.select(*lineage, record_number(), error.alias("_error"), part(len(names) + 1).alias("exact"), part(1).alias("loose"))


def extract_exact_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The licence fields of every capture by whole span id, so that TaxID never takes TaxID2's
    value, and the names of the fields that the looser match reads differently."""
    pages = read_table(spark, folder, "detail_pages").select("capture_id", "_page_number", "_row_on_page", "html")
    # Both maps hold the fields in the same order, so values are compared by position, without a search for each name.
    differs = F.filter(F.map_keys("exact"), lambda k, i: ~F.map_values("exact")[i].eqNullSafe(F.map_values("loose")[i]))
    return both_readings(pages).select("capture_id", "_record_number", "_error", F.col("exact").alias("fields"), F.array_sort(differs).alias("differs"))


def licence_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each field whose value a capture changed, against the last earlier capture of
    the same licence position that had a value for it. Each capture is sent once, as one row."""
    names = presets.DISTRIBUTION.scalars
    pages = read_table(spark, folder, "detail_pages")
    pages = pages.select("capture_id", "licence_kind", "_page_number", "_row_on_page", "captured_at", "html")
    parsed = parse_pages(pages, presets.DISTRIBUTION.narrowed(children=()).reading((), names), key="capture_id")
    captures = parsed.filter(~F.col(PARSED)["error"]).select(
        "capture_id", "licence_kind", record_number(), "captured_at", clean_text(F.col(PARSED)["scalars"], each=True).alias("new")
    )
    earlier = Window.partitionBy("licence_kind", "_record_number").orderBy("captured_at", "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.last(F.col("new")[i], ignorenulls=True).over(earlier) for i in range(len(names))]
    fields = F.arrays_zip(F.array(*map(F.lit, names)).alias("field"), F.col("old"), F.col("new"))
    changes = captures.withColumn("old", F.array(*known)).withColumn("change", F.explode(F.filter(fields, lambda c: c["old"] != c["new"])))
    return changes.select(
        "capture_id", F.col("change.field").alias("field"), "licence_kind", "_record_number", "captured_at",
        F.col("change.old").alias("old_value"), F.col("change.new").alias("new_value"),
    )


def _filled(cells: Column) -> Column:
    """A row's cells that hold a value, each as one text of label and value. The capturing worker's
    number is left out, as it says nothing about the licence."""
    entries = F.filter(F.map_entries(cells), lambda c: (c["key"] != "_worker_id") & ~F.coalesce(c["value"], F.lit("")).isin("", "nan"))
    return F.transform(entries, lambda c: F.concat(c["key"], F.lit("\0"), c["value"]))


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the newest export of each batch added, removed or changed against the export
    before it, with the labels whose values differ.

    A batch exported once gives nothing, nor do rows without a record number. The last row of a
    record in a file counts. Missing, empty and ``nan`` values are the same.
    """
    rows = read_table(spark, folder, "export_rows")
    newest_first = Window.partitionBy("batch").orderBy(F.desc("taken"), F.desc("file_name"))
    files = rows.groupBy("file_name").agg(F.max("snapshot_ts").alias("taken")).withColumn("batch", batch_from_file("file_name"))
    files = files.withColumn("age", F.row_number().over(newest_first)).withColumn("exports", F.count(F.lit(1)).over(Window.partitionBy("batch")))
    compared = files.filter((F.col("age") <= 2) & (F.col("exports") > 1)).select("file_name", "batch", "age")
    records = merged_exports(rows).filter(F.col("_record_number").isNotNull()).join(compared, "file_name")

    def of_export(age: int) -> Column:
        return F.max_by(F.when(F.col("age") == age, F.col("cells")), F.when(F.col("age") == age, F.col("row_no")))

    pairs = records.groupBy("batch", "_record_number").agg(of_export(1).alias("new"), of_export(2).alias("old"))
    differing = F.concat(F.array_except(_filled(F.col("new")), _filled(F.col("old"))), F.array_except(_filled(F.col("old")), _filled(F.col("new"))))
    labels = F.array_sort(F.array_distinct(F.transform(differing, lambda c: F.substring_index(c, "\0", 1))))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    number = F.coalesce("new", "old")[EXPORT_LABELS["licence_no"]]
    return pairs.withColumn("labels", F.coalesce(labels, F.array().cast("array<string>"))).select(
        "batch", "_record_number", change.alias("change"), F.when(~number.isin("", "nan"), number).alias("licence_no"), "labels"
    ).filter((F.col("change") != "changed") | (F.size("labels") > 0))


def licence_register(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per licence: its latest capture with a licence number, or else its latest
    exported row with one. A row's values all come from the same capture or exported row."""
    pages = read_table(spark, folder, "detail_pages").select("capture_id", "licence_kind", "_page_number", "_row_on_page", "captured_at", "html")
    spec = presets.DISTRIBUTION.narrowed(children=()).reading(tuple(CAPTURE_FIELDS.values()))
    captured = parse_pages(pages, spec, key="capture_id").withColumn("loose", scalar_fields(spec)).select(
        "licence_kind", record_number(), F.lit("capture").alias("source"), F.col("captured_at").alias("source_at"),
        F.col("capture_id").alias("by_id"), F.lit("").alias("by_file"),
        *(F.col("loose")[field].alias(name) for name, field in CAPTURE_FIELDS.items()),
    )
    exported = merged_exports(read_table(spark, folder, "export_rows")).filter(F.col("_record_number").isNotNull()).select(
        F.col("kind").alias("licence_kind"), "_record_number", F.lit("export").alias("source"), F.col("snapshot_ts").alias("source_at"),
        F.col("row_no").cast("long").alias("by_id"), F.col("file_name").alias("by_file"),
        *(F.when(~F.col("cells")[label].isin("nan", ""), F.col("cells")[label]).alias(name) for name, label in EXPORT_LABELS.items()),
    )
    rows = captured.unionByName(exported).filter(F.col("licence_no").isNotNull())
    latest = F.struct((F.col("source") == "capture").alias("captured"), "source_at", "by_file", "by_id")
    columns = ["source", "source_at", *CAPTURE_FIELDS]
    newest = rows.groupBy("licence_kind", "_record_number").agg(F.max_by(F.struct(*columns), latest).alias("row"))
    return newest.select("licence_kind", "_record_number", "row.*")


def capacity_by_province_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licensed capacity per province and main fuel, from the latest capture of each
    listing page that shows any licence."""
    pages = read_table(spark, folder, "listing_pages")
    path = fresh_path(spark, "listing-rows")
    summary_rows(pages, ["licence_kind", "_page_number", "captured_at"]).select(
        "listing_id", "licence_kind", "_page_number", "captured_at", "province", "main_fuel", "capacity_mw"
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    page = ["licence_kind", "_page_number"]
    latest = rows.groupBy(*page).agg(F.max_by("listing_id", F.struct("captured_at", "listing_id")).alias("listing_id"))
    current = rows.join(latest, [*page, "listing_id"])
    groups = current.groupBy("licence_kind", "province", "main_fuel").agg(
        F.count(F.lit(1)).alias("licences"), F.count("capacity_mw").alias("with_capacity"), F.sum("capacity_mw").alias("total_mw")
    )
    of_kind = current.groupBy("licence_kind").agg(F.sum("capacity_mw").alias("kind_mw"))
    share = F.when(F.col("kind_mw") != 0, F.col("total_mw") / F.col("kind_mw"))
    return groups.join(of_kind, "licence_kind").select(
        "licence_kind", "province", "main_fuel", "licences", "with_capacity", "total_mw", share.alias("share")
    )
