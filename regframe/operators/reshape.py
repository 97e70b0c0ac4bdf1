"""Reshaping between the nested, wide and long forms of licence records.

Workbook rows arrive as ``cells``: an array of ``(name, value)`` pairs whose labels follow
``{prefix}_{i}_{field}`` for the numbered child families. All unpivots here are per-row array
expressions followed by ``inline``/``posexplode``: no shuffle, no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regframe import presets
from regframe.functions.predicates import present
from regframe.functions.text import to_integer


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unique_cells(cells: Column | str) -> Column:
    """The cells with each label kept once (its first occurrence), so a map can be built
    even from a sheet whose header repeats a label.

    Cells are sorted by (label, position) and compared with their predecessor, taken from a
    copy shifted by one; nothing inside a lambda re-reads the sorted array.
    """
    indexed = F.transform(
        _col(cells), lambda c, i: F.struct(c["name"].alias("name"), i.alias("i"), c["value"].alias("value"))
    )
    ordered = F.array_sort(indexed)
    shifted = F.slice(F.concat(F.array(F.lit(None).cast("struct<name:string,i:int,value:string>")), ordered),
                      1, F.size(ordered))
    pairs = F.arrays_zip(ordered.alias("cur"), shifted.alias("prev"))
    kept = F.filter(pairs, lambda p: p["prev"].isNull() | (p["prev"]["name"] != p["cur"]["name"]))
    return F.transform(kept, lambda p: F.struct(p["cur"]["name"].alias("name"), p["cur"]["value"].alias("value")))


def cells_map(cells: Column | str) -> Column:
    """``array<struct<name, value>>`` to ``map<name, value>``, first label wins. Rows whose
    labels are already unique (the normal case) skip the de-duplication."""
    c = _col(cells)
    unique = F.size(F.array_distinct(c["name"])) == F.size(c)
    return F.when(unique, F.map_from_entries(c)).otherwise(F.map_from_entries(unique_cells(c)))


def kind_from_file(file_name: Column | str) -> Column:
    """Licence kind named in an export file name."""
    return F.nullif(F.regexp_extract(_col(file_name), r"(production|distribution)", 1), F.lit(""))


def batch_from_file(file_name: Column | str) -> Column:
    """An export file's batch: its name without the trailing ``_yyyyMMdd_HHmmss.xlsx``."""
    return F.regexp_replace(_col(file_name), r"_[0-9]{8}_[0-9]{6}\.xlsx$", "")


def first_value(cells: Column | str, label: str) -> Column:
    """The value of the first cell carrying ``label`` (null when none does), read from the
    cell array without building a map."""
    hit = F.filter(_col(cells), lambda c: c["name"] == F.lit(label))
    return F.try_element_at(hit, F.lit(1))["value"]


def merged_exports(rows: DataFrame) -> DataFrame:
    """All workbook rows as one table by column label: the union of labels, with a label
    absent from a row simply missing from its ``cells`` map. Nothing is removed."""
    return rows.select(
        "file_name",
        "row_no",
        "snapshot_ts",
        kind_from_file("file_name").alias("kind"),
        to_integer(first_value("cells", presets.RECORD_NUMBER_LABEL)).alias("_record_number"),
        cells_map("cells").alias("cells"),
    )


def merge_records(*tables: DataFrame) -> DataFrame:
    """All rows of record tables whose columns differ. Columns are matched by name at every level:
    a field that a table lacks, be it in a struct or in the rows of a child array, is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def with_family_slots(df: DataFrame, prefix: str, out: str, cells: str = "cells") -> DataFrame:
    """Add column ``out``: the child slots of one numbered family in the row's cells map, as
    ``array<struct<slot int, fields map<field, value>>>`` sorted by slot.

    Labels are split with prefix and substring tests (no regex per cell). The family's
    entries are materialised in a column first, so grouping them by slot reads that column
    instead of re-filtering the whole row for every slot.
    """
    pref = prefix + "_"
    entries = F.filter(F.map_entries(F.col(cells)), lambda e: e["key"].startswith(pref))
    rest = F.transform(
        entries, lambda e: F.struct(F.substr(e["key"], F.lit(len(pref) + 1)).alias("rest"), e["value"].alias("value"))
    )
    split = F.transform(
        rest,
        lambda r: F.struct(
            F.substring_index(r["rest"], "_", 1).alias("slot"),
            F.substr(r["rest"], F.length(F.substring_index(r["rest"], "_", 1)) + 2).alias("field"),
            r["value"].alias("value"),
        ),
    )
    valid = F.filter(split, lambda t: t["slot"].rlike("^[0-9]+$") & (t["field"] != ""))
    tmp = f"_{out}_entries"
    tagged = F.transform(
        valid, lambda t: F.struct(t["slot"].cast("int").alias("slot"), t["field"].alias("field"), t["value"].alias("value"))
    )
    staged = df.withColumn(tmp, tagged)
    slots = F.array_sort(F.array_distinct(F.transform(F.col(tmp), lambda t: t["slot"])))
    grouped = F.transform(
        slots,
        lambda n: F.struct(
            n.alias("slot"),
            F.map_from_entries(
                F.transform(
                    F.filter(F.col(tmp), lambda t: t["slot"] == n),
                    lambda t: F.struct(t["field"].alias("key"), t["value"].alias("value")),
                )
            ).alias("fields"),
        ),
    )
    return staged.withColumn(out, grouped).drop(tmp)


def base_cells(cells: Column | str, drop_prefixes: tuple[str, ...]) -> Column:
    """The row's cells whose labels belong to none of the given child families."""
    return F.map_filter(_col(cells), lambda k, v: ~F.greatest(*(k.startswith(p + "_") for p in drop_prefixes), F.lit(False)))


def unpivot_family(
    merged: DataFrame,
    prefix: str,
    keep,
    keys: list[str],
    ordinal: str,
    field_prefix: str = "",
) -> DataFrame:
    """One row per child slot of a numbered family kept by ``keep(fields_map)``; the ordinal is
    the slot number from the label, so holes left by dropped slots stay visible."""
    with_slots = with_family_slots(merged, prefix, "_slots")
    kept = F.filter(F.col("_slots"), lambda s: keep(s["fields"]))
    out = with_slots.select(*keys, "cells", F.inline(kept))
    fields = F.col("fields")
    if field_prefix:
        fields = F.transform_keys(fields, lambda k, v: F.concat(F.lit(field_prefix), k))
    return out.withColumn(ordinal, F.col("slot").cast("int")).withColumn("fields", fields).drop("slot")


def any_present(labels: tuple[str, ...]):
    """A slot filter: at least one of the labels is neither null nor empty."""
    def keep(fields: Column) -> Column:
        out = F.lit(False)
        for label in labels:
            out = out | F.coalesce(present(fields[label]), F.lit(False))
        return out
    return keep


def any_value(fields: Column) -> Column:
    """A slot filter: some field of the slot is neither null nor empty."""
    return F.exists(F.map_values(fields), lambda v: present(v))


def label_present(label: str):
    def keep(fields: Column) -> Column:
        return F.coalesce(present(fields[label]), F.lit(False))
    return keep


def label_not_null(label: str):
    def keep(fields: Column) -> Column:
        return fields[label].isNotNull()
    return keep


def wide_from_cells(df: DataFrame, labels: list[str], keep: list[str], cells: str = "cells") -> DataFrame:
    """A cells map to one column per label, after the ``keep`` columns (a label absent from
    a row is null). ``labels`` is schema-sized: the distinct labels of the table."""
    return df.select(*[F.col(c) for c in keep], *[F.col(cells)[label].alias(label) for label in labels])


def distinct_labels(df: DataFrame, cells: str = "cells") -> list[str]:
    """The distinct keys of a map column, sorted as base columns, then families by slot and
    field. Only the label list (schema-sized) reaches the driver."""
    keys = df.select(F.explode(F.map_keys(F.col(cells))).alias("k")).distinct()
    labels = [r["k"] for r in keys.collect()]
    return sorted(labels, key=label_order)


def label_order(label: str):
    import re

    for rank, prefix in enumerate(presets.FAMILY_PREFIXES.values(), start=1):
        m = re.match("^" + re.escape(prefix) + r"_([0-9]+)_(.+)$", label)
        if m:
            return (rank, int(m.group(1)), m.group(2))
    return (0, 0, label)


def placed_after(labels: list[str], anchor: str, new: list[str]) -> list[str]:
    """``labels`` with the ``new`` ones right after ``anchor``, or at the end where it is missing."""
    at = labels.index(anchor) + 1 if anchor in labels else len(labels)
    return labels[:at] + new + labels[at:]
