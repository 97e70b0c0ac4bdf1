"""Capture audits over detail pages and batch plans: gaps, repeats, re-fetches, page ranges,
coverage and run timing. None of these parse html. Those that count readable captures read the
capture index, which the first of them stores."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe import presets
from regframe.operators.extract import record_number
from regframe.operators.reconcile import missing_numbers
from regframe.session import work_dir
from regframe.sources.stores import read_version, write_version
from regframe.sources.tables import read_table, table_path

POSITION = ["licence_kind", "_page_number", "_row_on_page"]
KINDS = ("production", "distribution")


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every detail capture without its page: position, time and whether it is ``readable``, that is,
    has html that is neither null nor empty.

    Finding that out reads all pages, so the index is stored in the work folder, under a name made
    from the path, size and time of each file of the table. A changed table gets a new index.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(folder, "detail_pages"))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    index = f"{work_dir(spark)}/capture-index-{files.agg(F.sum(each)).first()[0]}"
    try:
        return read_version(spark, index)
    except FileNotFoundError:
        readable = F.coalesce(F.length("html") > 0, F.lit(False)).alias("readable")
        pages = read_table(spark, folder, "detail_pages").select("capture_id", *POSITION, "captured_at", readable)
        write_version(pages, index, time.time_ns())
        return read_version(spark, index)


def capture_missing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record numbers in 1..N (N the largest of the kind) that no readable capture holds."""
    pages = capture_index(spark, folder).where("readable")
    records = pages.select("licence_kind", record_number())
    return missing_numbers(records, "licence_kind", "_record_number", upper="max")


def capture_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Listing positions captured more than once, with how many of the captures are readable."""
    pages = capture_index(spark, folder)
    return (
        pages.groupBy(*POSITION)
        .agg(
            (F.count(F.lit(1)) - 1).alias("extra"),
            F.count_if("readable").alias("readable"),
        )
        .where(F.col("extra") > 0)
        .select(*POSITION, F.col("extra").cast("long"), F.col("readable").cast("long"))
    )


def latest_captures(pages: DataFrame) -> DataFrame:
    """Per listing position, the newest readable capture (ties by greatest id), and the number
    of captures of the position. One aggregation: the newest is a ``max`` over a struct."""
    newest = F.max(F.when(F.col("readable"), F.struct("captured_at", "capture_id")))
    out = pages.groupBy(*POSITION).agg(newest.alias("_n"), F.count(F.lit(1)).alias("captures"))
    return out.where(F.col("_n").isNotNull()).select(
        *POSITION,
        F.col("_n")["capture_id"].alias("capture_id"),
        F.col("_n")["captured_at"].alias("captured_at"),
        F.col("captures").cast("long"),
    )


def record_refetch_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One capture per listing position: the latest readable one."""
    return latest_captures(capture_index(spark, folder))


def page_range(pages: DataFrame, kind: str, first: int, last: int | None = None) -> DataFrame:
    """Captures of one kind on pages ``first..last`` (one page when ``last`` is omitted)."""
    last = first if last is None else last
    return pages.where((F.col("licence_kind") == kind) & F.col("_page_number").between(first, last))


def select_page_range(spark: SparkSession, folder: str, kind: str = "production", first: int = 34,
                      last: int | None = None) -> DataFrame:
    """Detail captures of a page range with all their columns, for a batch run or a re-scrape; by
    default the stuck production page 34."""
    return page_range(read_table(spark, folder, "detail_pages"), kind, first, last)


def limit_pages(spark: SparkSession, folder: str, max_pages: int | None = 3,
                max_records: int | None = 5) -> DataFrame:
    """A capped trial run: per kind the first ``min(max_pages, detected)`` pages and the first
    ``max_records`` rows of each; 0 or None means no limit. Detected pages come from the
    listing pager (1 when no listing page of the kind exists)."""
    from regframe.plans.listing import page_counts

    detected = page_counts(read_table(spark, folder, "listing_pages")).groupBy("licence_kind").agg(
        F.max("total_pages").alias("_detected")
    )
    pages = read_table(spark, folder, "detail_pages").select("capture_id", *POSITION)
    joined = pages.join(detected, "licence_kind", "left")
    limit = F.coalesce(F.col("_detected"), F.lit(1))
    if max_pages:
        limit = F.least(limit, F.lit(int(max_pages)))
    cond = F.col("_page_number") <= limit
    if max_records:
        cond = cond & (F.col("_row_on_page") <= int(max_records))
    return joined.where(cond).select("capture_id", *POSITION)


def plan_pages(plan: DataFrame) -> DataFrame:
    """Planned batches of a known kind, one row per page, with the records expected there."""
    kind = F.substring_index("batch_id", "_", 1)
    pages = F.col("last_page") - F.col("first_page") + 1
    planned = plan.where(kind.isin(*KINDS) & (F.col("last_page") >= F.col("first_page"))).select(
        "batch_id", kind.alias("licence_kind"), "first_page", "last_page", "expected_records",
        pages.alias("pages"),
    )
    rows = planned.select("*", F.explode(F.sequence("first_page", "last_page")).alias("page"))
    tail = F.col("expected_records") - 15 * (F.col("pages") - 1)
    expected = F.when(
        (F.col("page") == F.col("last_page")) & tail.between(1, presets.PAGE_SIZE), tail
    ).otherwise(F.lit(presets.PAGE_SIZE))
    return rows.withColumn("expected", expected.cast("long"))


def captured_per_page(pages: DataFrame) -> DataFrame:
    """Distinct readable rows per (kind, page)."""
    return (
        pages.where("readable")
        .groupBy("licence_kind", F.col("_page_number").alias("page"))
        .agg(F.count_distinct("_row_on_page").alias("captured"))
    )


def pages_to_recover(spark: SparkSession, folder: str) -> DataFrame:
    """Planned pages whose readable captures hold fewer distinct rows than expected."""
    planned = plan_pages(read_table(spark, folder, "batch_plan"))
    got = captured_per_page(capture_index(spark, folder))
    joined = planned.join(got, ["licence_kind", "page"], "left")
    captured = F.coalesce(F.col("captured"), F.lit(0)).cast("long")
    return joined.where(captured < F.col("expected")).select(
        "batch_id", "licence_kind", F.col("page").cast("int"), captured.alias("captured"), "expected"
    )


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per planned batch and overall: pages full and short, records present and missing."""
    planned = plan_pages(read_table(spark, folder, "batch_plan"))
    got = captured_per_page(capture_index(spark, folder))
    joined = planned.join(got, ["licence_kind", "page"], "left").withColumn(
        "present", F.coalesce(F.col("captured"), F.lit(0))
    )
    agg = joined.rollup("batch_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("present") >= presets.PAGE_SIZE).alias("pages_full"),
        (F.count(F.lit(1)) * presets.PAGE_SIZE).alias("expected"),
        F.sum("present").alias("present"),
    )
    return agg.select(
        "batch_id",
        F.col("pages").cast("long"),
        F.col("pages_full").cast("long"),
        (F.col("pages") - F.col("pages_full")).cast("long").alias("pages_short"),
        F.col("expected").cast("long"),
        F.col("present").cast("long"),
        (F.col("expected") - F.col("present")).cast("long").alias("missing"),
        F.try_divide(F.col("present") * 100.0, F.col("expected")).alias("percent"),
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Captures per kind, worker and page with subtotals per worker, per kind and overall:
    counts, first and last capture time, distinct pages and seconds per page."""
    pages = read_table(spark, folder, "detail_pages").select(
        "licence_kind", "_worker_id", "_page_number", "captured_at"
    )
    agg = pages.rollup("licence_kind", "_worker_id", "_page_number").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("licence_kind", "_page_number").alias("pages"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "page")
        .when(F.col("_gid") == 1, "worker")
        .when(F.col("_gid") == 3, "kind")
        .otherwise("all")
    )
    seconds = (F.unix_micros("last_at") - F.unix_micros("first_at")) / 1e6
    return agg.select(
        level.alias("level"),
        "licence_kind",
        "_worker_id",
        "_page_number",
        F.col("captures").cast("long"),
        F.col("pages").cast("long"),
        "first_at",
        "last_at",
        F.try_divide(seconds, F.col("pages")).alias("seconds_per_page"),
    )


# Reference SQL (DuckDB) over the captured tables, stating what the jobs above return.
_READABLE = "html IS NOT NULL AND length(html) > 0"

CAPTURE_MISSING_RECORDS_SQL = f"""
WITH r AS (SELECT licence_kind, (_page_number - 1) * 15 + _row_on_page AS rn FROM detail_pages WHERE {_READABLE}),
b AS (SELECT licence_kind, max(rn) AS n FROM r GROUP BY 1),
e AS (SELECT licence_kind, unnest(generate_series(1, n)) AS record_number FROM b WHERE n >= 1)
SELECT licence_kind, CAST(record_number AS BIGINT) AS record_number FROM e
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.licence_kind = e.licence_kind AND r.rn = e.record_number)
"""

CAPTURE_DUPLICATES_SQL = f"""
SELECT licence_kind, _page_number, _row_on_page, CAST(count(*) - 1 AS BIGINT) AS extra,
       CAST(count(*) FILTER (WHERE {_READABLE}) AS BIGINT) AS readable
FROM detail_pages GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

RECORD_REFETCH_LATEST_SQL = f"""
SELECT licence_kind, _page_number, _row_on_page,
       arg_max(capture_id, (captured_at, capture_id)) FILTER (WHERE {_READABLE}) AS capture_id,
       max(captured_at) FILTER (WHERE {_READABLE}) AS captured_at,
       CAST(count(*) AS BIGINT) AS captures
FROM detail_pages GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE {_READABLE}) > 0
"""

SELECT_PAGE_RANGE_SQL = """
SELECT capture_id, licence_kind, _page_number, _row_on_page, _worker_id, captured_at, html FROM detail_pages
WHERE licence_kind = 'production' AND _page_number BETWEEN 34 AND 34
"""

_PLAN_PAGES = f"""
planned AS (
  SELECT batch_id, split_part(batch_id, '_', 1) AS licence_kind, first_page, last_page, expected_records,
         last_page - first_page + 1 AS pages
  FROM batch_plan
  WHERE split_part(batch_id, '_', 1) IN ('production', 'distribution') AND last_page >= first_page
),
plan_pages AS (
  SELECT *, unnest(generate_series(first_page, last_page)) AS page FROM planned
),
expect AS (
  SELECT *, CASE WHEN page = last_page AND expected_records - 15 * (pages - 1) BETWEEN 1 AND 15
                 THEN expected_records - 15 * (pages - 1) ELSE 15 END AS expected
  FROM plan_pages
),
got AS (
  SELECT licence_kind, _page_number AS page, count(DISTINCT _row_on_page) AS captured
  FROM detail_pages WHERE {_READABLE} GROUP BY 1, 2
)"""

PAGES_TO_RECOVER_SQL = f"""
WITH {_PLAN_PAGES}
SELECT e.batch_id, e.licence_kind, CAST(e.page AS INTEGER) AS page,
       CAST(coalesce(g.captured, 0) AS BIGINT) AS captured, CAST(e.expected AS BIGINT) AS expected
FROM expect e LEFT JOIN got g ON g.licence_kind = e.licence_kind AND g.page = e.page
WHERE coalesce(g.captured, 0) < e.expected
"""

COVERAGE_REPORT_SQL = f"""
WITH {_PLAN_PAGES},
j AS (SELECT e.batch_id, coalesce(g.captured, 0) AS present
      FROM expect e LEFT JOIN got g ON g.licence_kind = e.licence_kind AND g.page = e.page)
SELECT batch_id, CAST(count(*) AS BIGINT) AS pages,
       CAST(count(*) FILTER (WHERE present >= 15) AS BIGINT) AS pages_full,
       CAST(count(*) - count(*) FILTER (WHERE present >= 15) AS BIGINT) AS pages_short,
       CAST(count(*) * 15 AS BIGINT) AS expected, CAST(sum(present) AS BIGINT) AS present,
       CAST(count(*) * 15 - sum(present) AS BIGINT) AS missing,
       100.0 * sum(present) / (count(*) * 15) AS percent
FROM j GROUP BY ROLLUP (batch_id)
"""

RUN_SUMMARY_SQL = """
SELECT CASE grouping(licence_kind, _worker_id, _page_number) WHEN 0 THEN 'page' WHEN 1 THEN 'worker'
            WHEN 3 THEN 'kind' ELSE 'all' END AS level,
       licence_kind, _worker_id, _page_number, CAST(count(*) AS BIGINT) AS captures,
       CAST(count(DISTINCT (licence_kind, _page_number)) AS BIGINT) AS pages,
       min(captured_at) AS first_at, max(captured_at) AS last_at,
       (epoch_us(max(captured_at)) - epoch_us(min(captured_at))) / 1e6 / count(DISTINCT (licence_kind, _page_number)) AS seconds_per_page
FROM detail_pages GROUP BY ROLLUP (licence_kind, _worker_id, _page_number)
"""
