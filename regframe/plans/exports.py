"""Jobs over exported batch workbook rows: merge, unpivots, capacity parsing and audits.

All of them start from ``merged_exports``: one row per workbook row with a ``cells`` map. The
unpivots are per-row array work (no shuffle); aggregates use partial aggregation, so a batch
or a value holding a third of all rows still splits across tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regframe import presets
from regframe.functions.predicates import is_continuation, present
from regframe.functions.text import quantity_number, quantity_unit, to_number
from regframe.operators import reshape
from regframe.operators.order import store_ranked, with_one_row
from regframe.session import fresh_path
from regframe.sources.record_table import add_recovered, read_record_table, write_record_table
from regframe.sources.snapshot import stage, write_snapshot, write_wide_snapshot
from regframe.sources.tables import read_table
from regframe.sources.workbooks import list_workbooks, read_workbooks

P = presets.FAMILY_PREFIXES
MACHINE_NAME = "รายการเครื่องจักร"
MACHINE_CAPACITY = "ขนาดพิกัด_Rated_Capacity"
USER_CONTRACT = "ชื่อ_เลขที่สัญญา"
USER_NAME = "ชื่อคู่สัญญาผู้ใช้ไฟฟ้า"
USER_TYPE = "ประเภทผู้ใช้ไฟฟ้า"
CAPACITY_NUMBER_LABEL = "เครื่องจักร_ขนาดพิกัด_ตัวเลข"
CAPACITY_UNIT_LABEL = "เครื่องจักร_ขนาดพิกัด_หน่วย"
COST_SUPPLIER = "รับซื้อไฟฟ้าจาก"
COST_VOLTAGE = "ที่แรงดัน_kV"
COST_PRICE = "ราคารับซื้อไฟฟ้าเฉลี่ย_บาท_หน่วย"


def merge_batch_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported workbook row, merged by column label; duplicates and re-exports kept.

    Per-row work on the cells is heavy, so a small input is spread over the cores first,
    hashed on the unique (file, row) pair so that no hot file lands in one task."""
    from regframe.operators.extract import spread

    rows = spread(read_table(spark, folder, "export_rows"), "file_name", "row_no")
    return reshape.merged_exports(rows)


def publish_merged_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The merged export table, stored, and published as one wide CSV and workbook set (one
    column per label, rows sorted by record number with nulls last)."""
    stored = stage(merge_batch_exports(spark, folder), "merged_exports")
    keys = ["file_name", "row_no", "kind", "snapshot_ts"]
    order = ["kind", F.asc_nulls_last("_record_number"), "file_name", "row_no"]
    write_wide_snapshot(stored, out or fresh_path(spark, "merged_snapshot"), "merged_batches", presets.SHEET_MERGED,
                        keys, order=order, staged=True)
    return stored


def machines_from(merged: DataFrame) -> DataFrame:
    """Machine slots with a machine name, numbered by their slot in the wide table. ``base`` has the
    row's other columns, those of users and costs included, but no plans and processes."""
    base = reshape.base_cells("cells", (P["plans"], P["processes"], P["machines"]))
    with_base = merged.withColumn("base", base)
    return reshape.unpivot_family(
        with_base,
        P["machines"],
        reshape.label_not_null(MACHINE_NAME),
        ["file_name", "row_no", "_record_number", "base"],
        "machine_no",
        field_prefix=P["machines"] + "_",
    ).select("file_name", "row_no", "_record_number", "machine_no", "base", "fields")


def machines_long(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per machine slot that names a machine, with the row's base columns; published
    as a flat CSV and workbook of machines (base labels, then the machine fields)."""
    stored = stage(machines_from(merge_batch_exports(spark, folder)), "machines_long")
    keys = ["file_name", "row_no", "_record_number", "machine_no"]
    both = stored.select(*keys, F.map_concat("base", "fields").alias("cells"))
    write_wide_snapshot(both, out or fresh_path(spark, "machines_snapshot"), "machines", presets.SHEET_MACHINES,
                        keys, order=["file_name", "row_no", "machine_no"], staged=True)
    return stored


def exports_in_workbooks(spark: SparkSession, path: str | list[str], pattern: str = "*.xlsx") -> DataFrame:
    """The rows of the workbook files under ``path`` whose names fit ``pattern``, merged by column
    label. A file's snapshot time is the stamp in its name, null where the name has none."""
    stamp = F.nullif(F.regexp_extract("file", r"_([0-9]{8}_[0-9]{6})\.xlsx$", 1), F.lit(""))
    rows = read_workbooks(spark, path, pattern).select(
        F.col("file").alias("file_name"), "row_no", F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")).alias("snapshot_ts"), "cells"
    )
    return reshape.merged_exports(rows)


def machine_table(spark: SparkSession, path: str, out: str | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """One row per named machine in the exported workbook files under ``path``, its rated capacity
    also as number and unit. Published as CSV and workbook, where those two columns stand right
    after the capacity."""
    machines = machines_from(exports_in_workbooks(spark, path, pattern))
    capacity_label = f"{P['machines']}_{MACHINE_CAPACITY}"
    capacity = F.col("fields")[capacity_label]
    both = machines.select("*", quantity_number(capacity).alias("capacity_number"), quantity_unit(capacity).alias("capacity_unit"))
    stored = stage(both, "machine_table")
    keys = ["file_name", "row_no", "_record_number", "machine_no"]
    given = stored.select(F.map_concat("base", "fields").alias("cells"))
    labels = [x for x in reshape.distinct_labels(given) if x not in keys]
    labels = reshape.placed_after(labels, capacity_label, [CAPACITY_NUMBER_LABEL, CAPACITY_UNIT_LABEL])
    split = F.create_map(F.lit(CAPACITY_NUMBER_LABEL), F.col("capacity_number").cast("string"), F.lit(CAPACITY_UNIT_LABEL), "capacity_unit")
    wide = stored.select(*keys, F.map_concat("base", "fields", split).alias("cells"))
    write_wide_snapshot(wide, out or fresh_path(spark, "machine_table_snapshot"), "machines", presets.SHEET_MACHINES, keys, labels,
                        order=["file_name", "row_no", "machine_no"], staged=True)
    return stored


def users_from(merged: DataFrame) -> DataFrame:
    """Electricity-user slots of distribution rows with any of the nine user values present."""
    dist = merged.where(F.col("kind") == "distribution")
    out = reshape.unpivot_family(
        dist,
        P["users"],
        reshape.any_present(presets.USERS.labels),
        ["file_name", "row_no", "_record_number"],
        "_user_number",
    )
    cells = F.col("cells")
    return out.select(
        "file_name",
        "row_no",
        "_record_number",
        "_user_number",
        cells[presets.LICENCE_TYPE_LABEL].alias("licence_type"),
        cells[presets.LICENCE_NO_LABEL].alias("licence_no"),
        cells[presets.LICENSEE_NAME_LABEL].alias("licensee_name"),
        "fields",
    )


def users_long(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per electricity-user slot with a value, licence columns copied alongside;
    published as sheet 'Electricity Users' and CSV."""
    stored = stage(users_from(merge_batch_exports(spark, folder)), "users_long")
    write_snapshot(user_sheet(stored), out or fresh_path(spark, "users_snapshot"), "electricity_users",
                   presets.SHEET_USERS, staged=True)
    return stored


def user_sheet(users: DataFrame) -> DataFrame:
    """The user long table as a flat sheet: lineage, licence columns, the nine user fields by
    their export labels, then the user number."""
    fields = [F.col("fields")[label].alias(label) for label in presets.USERS.labels]
    return users.select(
        "file_name", "row_no", "_record_number",
        F.col("licence_type").alias(presets.LICENCE_TYPE_LABEL),
        F.col("licence_no").alias(presets.LICENCE_NO_LABEL),
        F.col("licensee_name").alias(presets.LICENSEE_NAME_LABEL),
        *fields, "_user_number",
    )


def newest_files(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Paths of the workbook files under ``path`` that fit ``pattern``, the newest one of each batch.

    A batch is a file name without its stamp; whole stamps are compared. A name without a stamp is
    a batch of its own.
    """
    stamp = F.regexp_extract("name", r"_([0-9]{8}_[0-9]{6})\.xlsx$", 1)
    batch = F.regexp_replace("name", r"_[0-9]{8}_[0-9]{6}\.xlsx$", "")
    files = list_workbooks(spark, path, pattern).withColumn("name", F.element_at(F.split("path", "/"), -1))
    newest = files.groupBy(batch.alias("batch")).agg(F.max_by("path", F.struct(stamp, "path")).alias("path"))
    return sorted(r["path"] for r in newest.collect())


def current_users(spark: SparkSession, path: str, pattern: str = "lic_distribution_batch_*.xlsx",
                  file_name: str | None = None, out: str | None = None) -> DataFrame:
    """One row per electricity user in the newest workbook file of each distribution batch.

    Only files under ``path`` whose names fit ``pattern`` count. If ``file_name`` is given, that
    file alone counts, even if newer ones exist. Published as sheet 'Electricity Users' and CSV.
    """
    chosen = newest_files(spark, path, file_name or pattern)
    if not chosen:
        raise FileNotFoundError(f"no workbook under {path} fits {file_name or pattern}")
    stored = stage(users_from(exports_in_workbooks(spark, chosen)), "current_users")
    write_snapshot(user_sheet(stored), out or fresh_path(spark, "current_users_snapshot"), "electricity_users",
                   presets.SHEET_USERS, staged=True)
    return stored


def plans_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per production-plan slot holding any value."""
    merged = merge_batch_exports(spark, folder)
    return reshape.unpivot_family(
        merged, P["plans"], reshape.any_value, ["file_name", "row_no", "_record_number"], "plan_no"
    ).select("file_name", "row_no", "_record_number", "plan_no", "fields")


def costs_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per operating-cost slot of distribution rows that names a supplier."""
    merged = merge_batch_exports(spark, folder).where(F.col("kind") == "distribution")
    out = reshape.unpivot_family(
        merged, P["costs"], reshape.label_present(COST_SUPPLIER), ["file_name", "row_no"], "cost_no"
    )
    f = F.col("fields")
    return out.select(
        "file_name",
        "row_no",
        "cost_no",
        f[COST_SUPPLIER].alias("supplier"),
        f[COST_VOLTAGE].alias("voltage_kv"),
        f[COST_PRICE].alias("avg_price_baht"),
        to_number(f[COST_PRICE]).alias("avg_price"),
    )


def capacity_split(machines: DataFrame) -> DataFrame:
    """Each machine's free-text rated capacity as a leading number and an ASCII unit."""
    cap = F.col("fields")[P["machines"] + "_" + MACHINE_CAPACITY]
    return machines.select(
        "file_name",
        "row_no",
        "machine_no",
        cap.alias("rated_capacity"),
        quantity_number(cap).alias("capacity_number"),
        quantity_unit(cap).alias("capacity_unit"),
    )


def machine_capacity_split(spark: SparkSession, folder: str) -> DataFrame:
    """Machine rows with their rated capacity split into number and unit. Reads the machine
    slots directly, without publishing the machine files again."""
    return capacity_split(machines_from(merge_batch_exports(spark, folder)))


def capacity_parse_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many machine rows gave a capacity number, and a unit, in count and percent."""
    split = machine_capacity_split(spark, folder)
    agg = split.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("capacity_number").alias("with_number"),
        F.count("capacity_unit").alias("with_unit"),
    )
    return agg.select(
        "rows",
        "with_number",
        "with_unit",
        F.try_divide(F.col("with_number") * 100.0, F.col("rows")).alias("pct_number"),
        F.try_divide(F.col("with_unit") * 100.0, F.col("rows")).alias("pct_unit"),
    )


def value_distribution(df: DataFrame, value: str, top_k: int = 15) -> DataFrame:
    """Count per non-null value with its share of all rows (nulls included in the total), a
    rank by count (ties by value) and a top-k flag.

    Rows are grouped first (partial aggregation, so a value holding a third of all rows is
    combined within each task), and the per-value counts are stored. Ranks come from a range
    sort of the stored counts with per-partition offsets, and the totals from a one-row
    aggregate: no step gathers all distinct values into one task.
    """
    spark = df.sparkSession
    counts = stage(df.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("rows_with")),
                   "value_counts")
    totals = counts.agg(F.sum("rows_with").alias("_total"), F.count("value").alias("distinct_values"))
    ranked = store_ranked(counts.where(F.col("value").isNotNull()), [F.desc("rows_with"), F.asc("value")],
                          fresh_path(spark, "value_ranks"))
    return with_one_row(ranked, totals).select(
        "value",
        "rows_with",
        F.try_divide(F.col("rows_with").cast("double"), F.col("_total")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
        "distinct_values",
    ).withColumn("top", F.col("rank") <= top_k)


def capacity_unit_distribution(spark: SparkSession, folder: str, top_k: int = 15) -> DataFrame:
    """Each capacity unit's machine-row count, share of all machine rows, rank and top-15 flag."""
    dist = value_distribution(machine_capacity_split(spark, folder), "capacity_unit", top_k)
    return dist.select(
        F.col("value").alias("capacity_unit"),
        "rows_with",
        "share",
        "rank",
        "top",
        F.col("distinct_values").alias("distinct_units"),
    )


def user_type_distribution(spark: SparkSession, folder: str, top_k: int = 15) -> DataFrame:
    """Each electricity-user type's row count, share of all user rows, rank and top-15 flag."""
    users = users_from(merge_batch_exports(spark, folder)).select(F.col("fields")[USER_TYPE].alias("user_type"))
    dist = value_distribution(users, "user_type", top_k)
    return dist.select("value", "rows_with", "share", "rank", "top")


def top_values(df: DataFrame, value: str, k: int) -> DataFrame:
    """The k most frequent non-null values, ranked by count then value.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one small merge, so
    only k rows per task reach the final step.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("rows_with"))
        .orderBy(F.desc("rows_with"), F.asc(value))
        .limit(k)
    )
    order = Window.orderBy(F.desc("rows_with"), F.asc(value))
    return counts.select(F.row_number().over(order).cast("int").alias("rank"), value, "rows_with")


def top_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten electricity users named in the most user rows."""
    users = users_from(merge_batch_exports(spark, folder)).select(F.col("fields")[USER_NAME].alias("user_name"))
    return top_values(users, "user_name", k)


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    # Both sides are single-row aggregates.
    return with_one_row(left, right)


def _contract(slot):
    return slot["fields"][USER_CONTRACT]


def _offending(slot):
    return present(_contract(slot)) & is_continuation(_contract(slot))


def continuation_counts(merged: DataFrame, examples: int = 5) -> DataFrame:
    """Contracts present in user slots, how many are spilled continuation numbers, and the first
    few offenders by file, row and slot. Counts are summed per row (no explode); only the
    offending slots are exploded, and a top-k keeps the first few."""
    with_slots = reshape.with_family_slots(merged, P["users"], "_users")
    counts = with_slots.agg(
        F.coalesce(F.sum(F.size(F.filter("_users", lambda s: present(_contract(s))))), F.lit(0)).alias("contracts"),
        F.coalesce(F.sum(F.size(F.filter("_users", _offending))), F.lit(0)).alias("offenders"),
    )
    first = (
        with_slots.select("file_name", "row_no", F.inline(F.filter("_users", _offending)))
        .select("file_name", "row_no", "slot", _contract(F.struct("fields")).alias("contract"))
        .orderBy("file_name", "row_no", "slot")
        .limit(examples)
        .agg(F.sort_array(F.collect_list(F.struct("file_name", "row_no", "slot", "contract"))).alias("_ex"))
        .select(F.transform("_ex", lambda e: e["contract"]).alias("examples"))
    )
    return _one_row_join(counts, first).select(
        F.col("contracts").cast("long"), F.col("offenders").cast("long"), "examples"
    )


def continuation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts present in user slots and those that look like spilled continuation lines."""
    return continuation_counts(merge_batch_exports(spark, folder))


def named_users(merged: DataFrame) -> DataFrame:
    """User slots that carry a user name, the merged row count, and slots per row."""
    named = F.size(F.filter("_users", lambda s: present(s["fields"][USER_NAME])))
    agg = reshape.with_family_slots(merged, P["users"], "_users").agg(
        F.coalesce(F.sum(named), F.lit(0)).cast("long").alias("named_users"),
        F.count(F.lit(1)).alias("licences"),
    )
    return agg.select(
        "named_users",
        "licences",
        F.try_divide(F.col("named_users").cast("double"), F.col("licences")).alias("per_licence"),
    )


def named_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Named user slots in total and per merged licence row."""
    return named_users(merge_batch_exports(spark, folder))


def quality_verdict(spark: SparkSession, folder: str, limit: int = 800) -> DataFrame:
    """Pass when no continuation offenders exist and named users stay below ``limit``; both
    counts come from one pass over the user slots."""
    merged = reshape.with_family_slots(merge_batch_exports(spark, folder), P["users"], "_users")
    both = merged.agg(
        F.coalesce(F.sum(F.size(F.filter("_users", _offending))), F.lit(0)).cast("long").alias("offenders"),
        F.coalesce(F.sum(F.size(F.filter("_users", lambda s: present(s["fields"][USER_NAME])))), F.lit(0))
        .cast("long").alias("named_users"),
    )
    failed = F.col("offenders") > 0
    warned = F.col("named_users") >= limit
    return both.select(
        "offenders",
        "named_users",
        (~failed & ~warned).alias("passed"),
        failed.alias("failed"),
        warned.alias("warned"),
    )


def expansion_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Parents, children and children per parent of the machine and user unpivots, in one scan."""
    merged = merge_batch_exports(spark, folder)
    merged = reshape.with_family_slots(merged, P["machines"], "_machines")
    merged = reshape.with_family_slots(merged, P["users"], "_users")
    machines = F.size(F.filter("_machines", lambda s: s["fields"][MACHINE_NAME].isNotNull()))
    users = F.size(F.filter("_users", lambda s: reshape.any_present(presets.USERS.labels)(s["fields"])))
    is_dist = F.col("kind") == "distribution"
    agg = merged.agg(
        F.count(F.lit(1)).alias("m_parents"),
        F.coalesce(F.sum(machines), F.lit(0)).alias("m_children"),
        F.count_if(is_dist).alias("u_parents"),
        F.coalesce(F.sum(F.when(is_dist, users)), F.lit(0)).alias("u_children"),
    )
    out = agg.selectExpr(
        "stack(2, 'machines', m_parents, m_children, 'users', u_parents, u_children) "
        "as (family, parents, children)"
    )
    return out.select(
        "family",
        F.col("parents").cast("long"),
        F.col("children").cast("long"),
        F.try_divide(F.col("children").cast("double"), F.col("parents")).alias("per_parent"),
    )


def widths_of(rows: DataFrame, cap: int = 50, pad: int = 2) -> DataFrame:
    """Display width per cell label: ``min(max(label length, longest value) + pad, cap)``."""
    cells = rows.select(F.inline("cells"))
    per = cells.groupBy("name").agg(F.max(F.coalesce(F.length("value"), F.lit(0))).alias("longest"))
    return per.select(
        F.col("name").alias("column_name"),
        F.least(F.greatest(F.length("name"), F.col("longest")) + pad, F.lit(cap)).cast("int").alias("width"),
    )


def column_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook display width of each column of the merged export table."""
    return widths_of(read_table(spark, folder, "export_rows"))


def family_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Largest slot number of each numbered family over all export labels (0 if none)."""
    names = read_table(spark, folder, "export_rows").select(F.explode(F.col("cells")["name"]).alias("name"))
    families = ("plans", "machines", "users", "costs")
    aggs = []
    for i, fam in enumerate(families):
        pattern = "^\\Q" + P[fam] + "\\E_([0-9]+)_"
        slot = F.when(F.col("name").rlike(pattern), F.regexp_extract("name", pattern, 1).cast("int"))
        aggs.append(F.coalesce(F.max(slot), F.lit(0)).alias(f"w{i}"))
    one = names.agg(*aggs)
    pairs = ", ".join(f"'{P[fam]}', w{i}" for i, fam in enumerate(families))
    return one.selectExpr(f"stack({len(families)}, {pairs}) as (family, width)").select(
        "family", F.col("width").cast("int")
    )


def batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct column labels and cells per exported file, plus a total row."""
    rows = read_table(spark, folder, "export_rows").select("file_name", "cells")
    sizes = rows.rollup("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.size("cells")), F.lit(0)).alias("cells"),
        F.grouping("file_name").alias("_g"),
    )
    labels = (
        rows.select("file_name", F.explode(F.col("cells")["name"]).alias("name"))
        .rollup("file_name")
        .agg(F.count_distinct("name").alias("columns"), F.grouping("file_name").alias("_g"))
    )
    joined = sizes.alias("s").join(
        labels.alias("l"),
        (F.col("s._g") == F.col("l._g")) & F.col("s.file_name").eqNullSafe(F.col("l.file_name")),
        "left",
    )
    return joined.select(
        F.col("s.file_name").alias("file_name"),
        F.col("s.rows").cast("long").alias("rows"),
        F.coalesce(F.col("l.columns"), F.lit(0)).cast("long").alias("columns"),
        F.col("s.cells").cast("long").alias("cells"),
    )


def duplicates_of(merged: DataFrame) -> DataFrame:
    """Per kind and record number (null being one group), rows beyond the first."""
    return (
        merged.groupBy("kind", "_record_number")
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .where(F.col("extra") > 0)
        .select("kind", "_record_number", F.col("extra").cast("long"))
    )


def duplicate_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Record numbers held by more than one merged export row, per kind; nothing removed."""
    return duplicates_of(merge_batch_exports(spark, folder))


def preview(df: DataFrame, columns: list[str], order: list[str], n: int = 10,
            not_null: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` of whichever asked-for columns exist."""
    if not_null and not_null in df.columns:
        df = df.where(F.col(not_null).isNotNull())
    keep = [c for c in columns if c in df.columns]
    return df.orderBy(*order).limit(n).select(*keep)


def preview_records(spark: SparkSession, folder: str, n: int = 10,
                    not_null: str | None = "capacity_number") -> DataFrame:
    """The first machine capacity rows by file, row and machine number."""
    split = machine_capacity_split(spark, folder)
    cols = ["file_name", "row_no", "machine_no", "rated_capacity", "capacity_number", "capacity_unit"]
    return preview(split, cols, ["file_name", "row_no", "machine_no"], n, not_null)


def missing_record_numbers(spark: SparkSession, folder: str, upper: str | int = "rows") -> DataFrame:
    """Record numbers in 1..N that no exported row holds, per kind. N is the row count by
    default (so duplicates and nulls can create or hide gaps), or ``'max'``, or a number."""
    from regframe.operators.reconcile import missing_numbers

    merged = merge_batch_exports(spark, folder).select("kind", "_record_number")
    return missing_numbers(merged, "kind", "_record_number", upper=upper)


def named_like(pattern: str, name: str = "file_name") -> Column:
    """Whether a file name fits ``pattern``, in which ``*`` stands for any text."""
    for sign, escaped in (("\\", r"\\"), ("%", r"\%"), ("_", r"\_"), ("*", "%")):
        pattern = pattern.replace(sign, escaped)
    return F.col(name).like(pattern)


def backfill(table: str, recovered: DataFrame, first_page: int, last_page: int) -> DataFrame:
    """Add recovered rows to the stored record table, which rewrites only the ranges they fall
    into, and report per kind the duplicates, gaps and whether the page range is complete. The
    report never blocks the write."""
    from regframe.operators.reconcile import backfill_stats

    spark = recovered.sparkSession
    add_recovered(spark, table, recovered)
    return backfill_stats(read_record_table(spark, table), "kind", "_record_number", first_page, last_page)


def backfill_report(spark: SparkSession, folder: str, first_page: int = 34, last_page: int = 34,
                    recovered: str | None = None, out: str | None = None) -> DataFrame:
    """Backfill recovered export files into the merged ones and report per kind.

    ``recovered`` is a file-name pattern; without it, files whose batch is exactly the page range
    are the recovered ones. All others are stored first, as the table that is backfilled.
    """
    pattern = recovered or f"*_batch_{first_page}_to_{last_page}_*.xlsx"
    merged = stage(merge_batch_exports(spark, folder), "merged-exports")
    table = out or fresh_path(spark, "backfilled_exports")
    write_record_table(merged.where(~named_like(pattern)), table)
    return backfill(table, merged.where(named_like(pattern)), first_page, last_page)


def latest_rows(rows: DataFrame, file_name: str | None = None) -> DataFrame:
    """Rows of the newest export of each batch (whole timestamps compared), or of the one
    named file. The file list is a small aggregate; AQE broadcasts it when it is small."""
    from regframe.operators.reconcile import latest_per_group

    if file_name is not None:
        chosen = rows.where(F.col("file_name") == file_name)
    else:
        files = rows.select("file_name", "snapshot_ts").distinct()
        newest = latest_per_group(files, reshape.batch_from_file("file_name"), "snapshot_ts", "file_name")
        chosen = rows.join(newest, "file_name", "left_semi")
    return chosen.select("file_name", "row_no", "snapshot_ts", "cells")


def latest_snapshot(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Rows of the newest export snapshot per batch, unless a snapshot file is named."""
    return latest_rows(read_table(spark, folder, "export_rows"), file_name)


# Reference SQL (DuckDB) over the captured tables, stating what the jobs above return.
# Unicode white space for RE2: ASCII white space, vertical tab, NEL, the separators U+001C..F
# and every Unicode space separator.
_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
_EXPORTS = r"""
rows AS (
  SELECT file_name, row_no, snapshot_ts, cells,
         nullif(regexp_extract(file_name, '(production|distribution)', 1), '') AS kind,
         (SELECT CASE WHEN regexp_full_match(trim(c.value), '[+-]?[0-9]+') THEN TRY_CAST(trim(c.value) AS BIGINT) END
            FROM (SELECT unnest(cells) AS c) WHERE c.name = '_record_number' LIMIT 1) AS _record_number
  FROM export_rows
),
cells AS (SELECT file_name, row_no, kind, _record_number, unnest(cells) AS c FROM rows)"""


def _slots(prefix: str, name: str) -> str:
    return f"""{name} AS (
  SELECT file_name, row_no, kind, _record_number,
         CAST(regexp_extract(c.name, '^{prefix}_([0-9]+)_', 1) AS INTEGER) AS slot,
         regexp_extract(c.name, '^{prefix}_[0-9]+_(.+)$', 1) AS field, c.value AS value
  FROM cells WHERE regexp_matches(c.name, '^{prefix}_[0-9]+_.')
)"""


_USER_SLOTS = _slots(P["users"], "user_cells")
_MACHINE_SLOTS = _slots(P["machines"], "machine_cells")
_COST_SLOTS = _slots(P["costs"], "cost_cells")
_CONTINUATION = r"[\p{Nd}]+\.[\p{Nd}]+([\s\x0b\x85\p{Z}]+[\p{Nd},]+\.[\p{Nd}]+)?"
_USER_FIELDS = ", ".join("'" + label + "'" for label in presets.USERS.labels)

_CONTRACTS = f"""
WITH {_EXPORTS},
{_USER_SLOTS},
contracts AS (
  SELECT file_name, row_no, slot, value AS contract FROM user_cells
  WHERE field = '{USER_CONTRACT}' AND value IS NOT NULL AND value <> ''
)"""

CONTINUATION_AUDIT_SQL = _CONTRACTS + f"""
SELECT CAST(count(*) AS BIGINT) AS contracts,
       CAST(count(*) FILTER (WHERE regexp_full_match(contract, '{_CONTINUATION}')) AS BIGINT) AS offenders,
       coalesce(list(contract ORDER BY file_name, row_no, slot)
                FILTER (WHERE regexp_full_match(contract, '{_CONTINUATION}'))[1:5], []) AS examples
FROM contracts
"""

NAMED_USER_COUNT_SQL = f"""
WITH {_EXPORTS},
{_USER_SLOTS}
SELECT n.named_users, r.licences, n.named_users / nullif(r.licences, 0) AS per_licence
FROM (SELECT CAST(count(*) AS BIGINT) AS named_users FROM user_cells
      WHERE field = '{USER_NAME}' AND value IS NOT NULL AND value <> '') n,
     (SELECT CAST(count(*) AS BIGINT) AS licences FROM rows) r
"""

QUALITY_VERDICT_SQL = _CONTRACTS + f""",
o AS (SELECT CAST(count(*) FILTER (WHERE regexp_full_match(contract, '{_CONTINUATION}')) AS BIGINT) AS offenders FROM contracts),
n AS (SELECT CAST(count(*) AS BIGINT) AS named_users FROM user_cells
      WHERE field = '{USER_NAME}' AND value IS NOT NULL AND value <> '')
SELECT offenders, named_users, (offenders = 0 AND named_users < 800) AS passed,
       offenders > 0 AS failed, named_users >= 800 AS warned
FROM o, n
"""

_MACHINES = f"""
WITH {_EXPORTS},
{_MACHINE_SLOTS},
machines AS (
  SELECT m.file_name, m.row_no, m.slot AS machine_no,
         max(CASE WHEN m.field = '{MACHINE_CAPACITY}' THEN m.value END) AS rated_capacity
  FROM machine_cells m
  GROUP BY 1, 2, 3
  HAVING count(*) FILTER (WHERE m.field = '{MACHINE_NAME}' AND m.value IS NOT NULL) > 0
),
split AS (
  SELECT file_name, row_no, machine_no, rated_capacity,
         TRY_CAST(nullif(replace(regexp_extract(s, '^([0-9,]+\\.?[0-9]*){_WS}*([A-Za-z/]+)?', 1), ',', ''), '') AS DOUBLE) AS capacity_number,
         nullif(regexp_extract(s, '^([0-9,]+\\.?[0-9]*){_WS}*([A-Za-z/]+)?', 2), '') AS capacity_unit
  FROM (SELECT *, regexp_replace(rated_capacity, '^{_WS}+|{_WS}+$', '', 'g') AS s FROM machines)
)"""

MACHINE_CAPACITY_SPLIT_SQL = _MACHINES + """
SELECT file_name, row_no, CAST(machine_no AS INTEGER) AS machine_no, rated_capacity, capacity_number, capacity_unit
FROM split
"""

CAPACITY_PARSE_COVERAGE_SQL = _MACHINES + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(capacity_number) AS BIGINT) AS with_number,
       CAST(count(capacity_unit) AS BIGINT) AS with_unit,
       100.0 * count(capacity_number) / nullif(count(*), 0) AS pct_number,
       100.0 * count(capacity_unit) / nullif(count(*), 0) AS pct_unit
FROM split
"""

CAPACITY_UNIT_DISTRIBUTION_SQL = _MACHINES + """
, counts AS (SELECT capacity_unit, count(*) AS rows_with FROM split GROUP BY 1)
SELECT capacity_unit, CAST(rows_with AS BIGINT) AS rows_with,
       rows_with / (SELECT CAST(count(*) AS DOUBLE) FROM split) AS share,
       CAST(row_number() OVER (ORDER BY rows_with DESC, capacity_unit) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY rows_with DESC, capacity_unit) <= 15 AS top,
       CAST(count(*) OVER () AS BIGINT) AS distinct_units
FROM counts WHERE capacity_unit IS NOT NULL
"""

PREVIEW_RECORDS_SQL = _MACHINES + """
SELECT file_name, row_no, CAST(machine_no AS INTEGER) AS machine_no, rated_capacity, capacity_number, capacity_unit
FROM split WHERE capacity_number IS NOT NULL
ORDER BY file_name, row_no, machine_no LIMIT 10
"""

_USERS = f"""
WITH {_EXPORTS},
{_USER_SLOTS},
users AS (
  SELECT file_name, row_no, slot,
         max(CASE WHEN field = '{USER_NAME}' THEN value END) AS user_name,
         max(CASE WHEN field = '{USER_TYPE}' THEN value END) AS user_type
  FROM user_cells WHERE kind = 'distribution'
  GROUP BY 1, 2, 3
  HAVING count(*) FILTER (WHERE field IN ({_USER_FIELDS}) AND value IS NOT NULL AND value <> '') > 0
)"""

TOP_USERS_SQL = _USERS + """
SELECT CAST(row_number() OVER (ORDER BY rows_with DESC, user_name) AS INTEGER) AS rank, user_name, rows_with
FROM (SELECT user_name, CAST(count(*) AS BIGINT) AS rows_with FROM users WHERE user_name IS NOT NULL GROUP BY 1)
ORDER BY rows_with DESC, user_name LIMIT 10
"""

USER_TYPE_DISTRIBUTION_SQL = _USERS + """
, counts AS (SELECT user_type AS value, count(*) AS rows_with FROM users GROUP BY 1)
SELECT value, CAST(rows_with AS BIGINT) AS rows_with,
       rows_with / (SELECT CAST(count(*) AS DOUBLE) FROM users) AS share,
       CAST(row_number() OVER (ORDER BY rows_with DESC, value) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY rows_with DESC, value) <= 15 AS top
FROM counts WHERE value IS NOT NULL
"""

EXPANSION_STATS_SQL = f"""
WITH {_EXPORTS},
{_USER_SLOTS},
{_MACHINE_SLOTS},
m AS (SELECT count(DISTINCT (file_name, row_no, slot)) AS n FROM machine_cells
      WHERE field = '{MACHINE_NAME}' AND value IS NOT NULL),
u AS (SELECT count(DISTINCT (file_name, row_no, slot)) AS n FROM user_cells
      WHERE kind = 'distribution' AND field IN ({_USER_FIELDS}) AND value IS NOT NULL AND value <> '')
SELECT 'machines' AS family, CAST((SELECT count(*) FROM rows) AS BIGINT) AS parents,
       CAST((SELECT n FROM m) AS BIGINT) AS children,
       (SELECT n FROM m) / nullif((SELECT CAST(count(*) AS DOUBLE) FROM rows), 0) AS per_parent
UNION ALL
SELECT 'users', CAST((SELECT count(*) FROM rows WHERE kind = 'distribution') AS BIGINT),
       CAST((SELECT n FROM u) AS BIGINT),
       (SELECT n FROM u) / nullif((SELECT CAST(count(*) AS DOUBLE) FROM rows WHERE kind = 'distribution'), 0)
"""

COSTS_LONG_SQL = f"""
WITH {_EXPORTS},
{_COST_SLOTS}
SELECT file_name, row_no, CAST(slot AS INTEGER) AS cost_no, supplier, voltage_kv, avg_price_baht,
       CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS avg_price
FROM (
  SELECT file_name, row_no, slot,
         max(CASE WHEN field = '{COST_SUPPLIER}' THEN value END) AS supplier,
         max(CASE WHEN field = '{COST_VOLTAGE}' THEN value END) AS voltage_kv,
         max(CASE WHEN field = '{COST_PRICE}' THEN value END) AS avg_price_baht,
         replace(regexp_replace(max(CASE WHEN field = '{COST_PRICE}' THEN value END), '^{_WS}+|{_WS}+$', '', 'g'), ',', '') AS p
  FROM cost_cells WHERE kind = 'distribution' GROUP BY 1, 2, 3
) WHERE supplier IS NOT NULL AND supplier <> ''
"""

_PLAN_SLOTS = _slots(P["plans"], "plan_cells")
_PRODUCTION_LABEL = "^(" + "|".join(P[f] for f in ("plans", "processes", "machines")) + ")_"

MERGE_BATCH_EXPORTS_SQL = f"""
WITH {_EXPORTS}
SELECT file_name, row_no, snapshot_ts, kind, _record_number,
       map_from_entries(list_transform(cells, lambda c: struct_pack(k := c.name, v := c.value))) AS cells
FROM rows
"""

PLANS_LONG_SQL = f"""
WITH {_EXPORTS},
{_PLAN_SLOTS}
SELECT file_name, row_no, _record_number, CAST(slot AS INTEGER) AS plan_no,
       map_from_entries(list(struct_pack(k := field, v := value))) AS fields
FROM plan_cells
GROUP BY file_name, row_no, _record_number, slot
HAVING count(*) FILTER (WHERE value IS NOT NULL AND value <> '') > 0
"""

MACHINES_LONG_SQL = f"""
WITH {_EXPORTS},
{_MACHINE_SLOTS},
base AS (
  SELECT file_name, row_no, map_from_entries(list(struct_pack(k := c.name, v := c.value))) AS base
  FROM cells WHERE NOT regexp_matches(c.name, '{_PRODUCTION_LABEL}')
  GROUP BY 1, 2
),
m AS (
  SELECT file_name, row_no, _record_number, slot,
         map_from_entries(list(struct_pack(k := '{P["machines"]}_' || field, v := value))) AS fields
  FROM machine_cells
  GROUP BY 1, 2, 3, 4
  HAVING count(*) FILTER (WHERE field = '{MACHINE_NAME}' AND value IS NOT NULL) > 0
)
SELECT m.file_name, m.row_no, m._record_number, CAST(m.slot AS INTEGER) AS machine_no,
       coalesce(b.base, MAP()) AS base, m.fields
FROM m LEFT JOIN base b USING (file_name, row_no)
"""

USERS_LONG_SQL = f"""
WITH {_EXPORTS},
{_USER_SLOTS},
licence AS (
  SELECT file_name, row_no,
         max(CASE WHEN c.name = '{presets.LICENCE_TYPE_LABEL}' THEN c.value END) AS licence_type,
         max(CASE WHEN c.name = '{presets.LICENCE_NO_LABEL}' THEN c.value END) AS licence_no,
         max(CASE WHEN c.name = '{presets.LICENSEE_NAME_LABEL}' THEN c.value END) AS licensee_name
  FROM cells GROUP BY 1, 2
),
u AS (
  SELECT file_name, row_no, _record_number, slot,
         map_from_entries(list(struct_pack(k := field, v := value))) AS fields
  FROM user_cells WHERE kind = 'distribution'
  GROUP BY 1, 2, 3, 4
  HAVING count(*) FILTER (WHERE field IN ({_USER_FIELDS}) AND value IS NOT NULL AND value <> '') > 0
)
SELECT u.file_name, u.row_no, u._record_number, CAST(u.slot AS INTEGER) AS _user_number,
       l.licence_type, l.licence_no, l.licensee_name, u.fields
FROM u JOIN licence l USING (file_name, row_no)
"""

COLUMN_WIDTHS_SQL = """
SELECT name AS column_name,
       CAST(least(greatest(length(name), max(coalesce(length(value), 0))) + 2, 50) AS INTEGER) AS width
FROM (SELECT unnest(cells, recursive := true) FROM export_rows)
GROUP BY name
"""

FAMILY_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{P[fam]}' AS family, CAST(coalesce(max(CAST(regexp_extract(c.name, '^{P[fam]}_([0-9]+)_', 1) AS INTEGER)), 0) AS INTEGER) AS width
FROM (SELECT unnest(cells) AS c FROM export_rows) WHERE regexp_matches(c.name, '^{P[fam]}_[0-9]+_')"""
    for fam in ("plans", "machines", "users", "costs")
)

BATCH_PROFILE_SQL = """
WITH c AS (SELECT file_name, unnest(cells) AS c FROM export_rows),
sizes AS (SELECT file_name, count(*) AS rows, sum(len(cells)) AS cells FROM export_rows GROUP BY ROLLUP (file_name)),
labels AS (SELECT file_name, count(DISTINCT c.name) AS columns FROM c GROUP BY ROLLUP (file_name))
SELECT s.file_name, CAST(s.rows AS BIGINT) AS rows, CAST(coalesce(l.columns, 0) AS BIGINT) AS columns,
       CAST(coalesce(s.cells, 0) AS BIGINT) AS cells
FROM sizes s LEFT JOIN labels l ON s.file_name IS NOT DISTINCT FROM l.file_name
"""

DUPLICATE_RECORD_KEYS_SQL = f"""
WITH {_EXPORTS}
SELECT kind, _record_number, CAST(count(*) - 1 AS BIGINT) AS extra
FROM rows GROUP BY kind, _record_number HAVING count(*) > 1
"""

MISSING_RECORD_NUMBERS_SQL = f"""
WITH {_EXPORTS},
bounds AS (SELECT kind, count(*) AS n FROM rows GROUP BY kind),
expected AS (SELECT kind, unnest(generate_series(1, n)) AS record_number FROM bounds WHERE n >= 1)
SELECT e.kind, CAST(e.record_number AS BIGINT) AS record_number FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.kind = e.kind AND r._record_number = e.record_number)
"""

BACKFILL_REPORT_SQL = f"""
WITH {_EXPORTS},
per AS (SELECT kind, count(*) AS rows,
               count(DISTINCT _record_number) + (count(*) FILTER (WHERE _record_number IS NULL) > 0)::INT AS distinct_n
        FROM rows GROUP BY kind)
SELECT p.kind, CAST(p.rows AS BIGINT) AS rows, CAST(p.rows - p.distinct_n AS BIGINT) AS duplicates,
       CAST(p.rows - (SELECT count(DISTINCT r._record_number) FROM rows r
                      WHERE r.kind = p.kind AND r._record_number BETWEEN 1 AND p.rows) AS BIGINT) AS gaps,
       CAST((SELECT count(*) FROM rows r WHERE r.kind = p.kind AND r._record_number BETWEEN 496 AND 510) AS BIGINT) AS range_rows,
       CAST((SELECT count(DISTINCT r._record_number) FROM rows r WHERE r.kind = p.kind AND r._record_number BETWEEN 496 AND 510) AS BIGINT) AS range_distinct,
       CAST(15 AS BIGINT) AS range_expected,
       (SELECT count(DISTINCT r._record_number) FROM rows r WHERE r.kind = p.kind AND r._record_number BETWEEN 496 AND 510) = 15 AS range_complete
FROM per p
"""

LATEST_SNAPSHOT_SQL = """
WITH files AS (SELECT DISTINCT file_name, snapshot_ts,
                      regexp_replace(file_name, '_[0-9]{8}_[0-9]{6}\\.xlsx$', '') AS batch FROM export_rows),
newest AS (SELECT file_name FROM files f
           WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM files g WHERE g.batch = f.batch))
SELECT file_name, row_no, snapshot_ts, cells FROM export_rows WHERE file_name IN (SELECT file_name FROM newest)
"""
