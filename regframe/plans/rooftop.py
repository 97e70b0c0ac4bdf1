"""The rooftop-solar feed: JSON array payloads to one row per installation.

A payload counts only if it is valid JSON as a whole. Values keep the spelling of their
numbers, and of a key that an object repeats the last value counts. Spark's own JSON readers
take single quotes and text after the array, and drop objects with a repeated key, so a small
Arrow step reads each payload; the rules for flags are native expressions.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe import presets
from regframe.session import fresh_path, ship_package
from regframe.sources.tables import read_table

# JSON texts of values that count as false.
_FALSY_JSON = ("null", '""', "false", "[]", "{}")


def truthy_json(text: Column) -> Column:
    """Whether a JSON value, given as its compact JSON text, counts as true: absent (null text),
    ``null``, ``""``, ``false``, ``[]``, ``{}`` and numeric zero are false; everything else
    (``"0"`` and ``" "`` included) is true."""
    zero = text.rlike("^-?[0-9]") & (text.try_cast("double") == 0)
    falsy = text.isNull() | text.isin(*_FALSY_JSON) | F.coalesce(zero, F.lit(False))
    return ~falsy


def presence_flag(text: Column) -> Column:
    """The published flag: the check mark when the value is truthy, else the empty string."""
    return F.when(truthy_json(text), F.lit(presets.FLAG_MARK)).otherwise(F.lit(""))


class _Number(str):
    """A JSON number as it is spelled."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def _compact(value) -> str:
    """A JSON value's text without white space."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _valid_text(text: str | None) -> str | None:
    """``text`` with U+FFFD for halves of surrogate pairs, which JSON can spell and UTF-8 can't."""
    return text and text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def read_elements(payload: str | None) -> list[dict]:
    """Array position and published values of each object in a payload: texts, and compact JSON for flags."""
    try:
        elements = json.loads(payload or "null", parse_float=_Number, parse_int=_Number, parse_constant=_no_constant)
        rows = []
        for no, element in enumerate(elements if isinstance(elements, list) else [], start=1):
            if isinstance(element, dict):
                values = []
                for _, key in presets.ROOFTOP_COLUMNS:
                    value = element.get(key, "")
                    as_text = key not in presets.ROOFTOP_FLAGS and (value is None or type(value) is str)
                    values.append(_valid_text(value if as_text else _compact(value)))
                rows.append({"no": no, "values": values})
        return rows
    except (ValueError, RecursionError):
        return []


def feed_elements(payloads: DataFrame, payload: str = "payload", keys: list[str] | None = None) -> DataFrame:
    """One row per object element of each JSON array payload, ``no`` being its array position
    from 1; other payloads and elements give nothing."""
    ship_package(payloads.sparkSession)
    kind = pa.list_(pa.struct([("no", pa.int32()), ("values", pa.list_(pa.string()))]))

    def read(texts: pa.Array) -> pa.Array:
        return pa.array([read_elements(t) for t in texts.to_pylist()], kind)

    elements = F.arrow_udf(read, "array<struct<no:int,values:array<string>>>").asNondeterministic()
    return payloads.select(*(keys or ["payload_id"]), F.inline(elements(F.col(payload))))


def project_installations(elements: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The 18 published columns: values keep absent as ``""`` and null as null; flags show
    the check mark."""
    cols = []
    for i, (name, key) in enumerate(presets.ROOFTOP_COLUMNS):
        value = F.col("values")[i]
        cols.append((presence_flag(value) if key in presets.ROOFTOP_FLAGS else value).alias(name))
    return elements.select(*(keys or ["payload_id"]), "no", *cols)


def rooftop_installations_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each installation once per feed download, with the first of its positions and how often the
    download holds it. Rows that agree in every published column are the same installation."""
    rows = project_installations(feed_elements(read_table(spark, folder, "rooftop_payloads").select("payload_id", "payload")))
    names = [name for name, _ in presets.ROOFTOP_COLUMNS]
    once = rows.groupBy("payload_id", *names).agg(F.min("no").alias("no"), F.count(F.lit(1)).alias("copies"))
    return once.select("payload_id", "no", *names, "copies")


def rooftop_installations(spark: SparkSession, folder: str, out: str | None = None,
                          stamp: str | None = None) -> DataFrame:
    """Every downloaded rooftop-solar feed as one row per installation, published as CSV and
    workbook under one stamp with the registry's column labels; returns the stored table."""
    from regframe.sources.snapshot import stage, write_snapshot

    payloads = read_table(spark, folder, "rooftop_payloads").select("payload_id", "payload")
    stored = stage(project_installations(feed_elements(payloads)), "rooftop")
    labelled = stored.select(
        "payload_id", *[F.col(c).alias(presets.ROOFTOP_LABELS[c]) for c in stored.columns if c != "payload_id"]
    )
    write_snapshot(labelled, out or fresh_path(spark, "rooftop_snapshot"), "rooftop_pv", presets.SHEET_ROOFTOP, stamp,
                   staged=True)
    return stored


# Reference SQL (DuckDB) over the captured tables, stating what ``rooftop_installations``
# returns. A JSON value's text is DuckDB's compact serialisation; flags follow the same
# truthiness as ``truthy_json``.
def _value_sql(key: str, name: str) -> str:
    v = f"json_extract(el, '$.\"{key}\"')"
    return f"""CASE WHEN {v} IS NULL THEN ''
            WHEN json_type({v}) = 'NULL' THEN NULL
            WHEN json_type({v}) = 'VARCHAR' THEN {v} ->> '$'
            ELSE CAST({v} AS VARCHAR) END AS {name}"""


def _flag_sql(key: str, name: str) -> str:
    v = f"json_extract(el, '$.\"{key}\"')"
    return f"""CASE WHEN {v} IS NULL OR json_type({v}) = 'NULL' THEN ''
            WHEN json_type({v}) = 'VARCHAR' THEN CASE WHEN ({v} ->> '$') = '' THEN '' ELSE '{presets.FLAG_MARK}' END
            WHEN json_type({v}) = 'BOOLEAN' THEN CASE WHEN CAST({v} AS VARCHAR) = 'true' THEN '{presets.FLAG_MARK}' ELSE '' END
            WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                 THEN CASE WHEN CAST({v} AS DOUBLE) = 0 THEN '' ELSE '{presets.FLAG_MARK}' END
            WHEN json_type({v}) = 'ARRAY' THEN CASE WHEN json_array_length({v}) = 0 THEN '' ELSE '{presets.FLAG_MARK}' END
            WHEN json_type({v}) = 'OBJECT' THEN CASE WHEN CAST({v} AS VARCHAR) = '{{}}' THEN '' ELSE '{presets.FLAG_MARK}' END
            ELSE '{presets.FLAG_MARK}' END AS {name}"""


ROOFTOP_INSTALLATIONS_SQL = f"""
WITH p AS (
  SELECT payload_id, CAST(payload AS JSON) AS j FROM rooftop_payloads
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'ARRAY'
),
n AS (SELECT payload_id, j, unnest(range(1, CAST(json_array_length(j) AS BIGINT) + 1)) AS i FROM p),
e AS (SELECT payload_id, i, json_extract(j, '$[' || (i - 1) || ']') AS el FROM n)
SELECT payload_id, CAST(i AS INTEGER) AS no,
       {", ".join(_flag_sql(k, c) if k in presets.ROOFTOP_FLAGS else _value_sql(k, c) for c, k in presets.ROOFTOP_COLUMNS)}
FROM e WHERE json_type(el) = 'OBJECT'
"""
