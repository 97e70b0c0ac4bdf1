"""Each job with a reference query returns exactly what the SQL states, on the sf0.01 tables
and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from regframe.plans import audits, exports, logs, rooftop
from tests.compare import same

CASES = [
    (exports.continuation_audit, exports.CONTINUATION_AUDIT_SQL),
    (exports.named_user_count, exports.NAMED_USER_COUNT_SQL),
    (exports.quality_verdict, exports.QUALITY_VERDICT_SQL),
    (exports.expansion_stats, exports.EXPANSION_STATS_SQL),
    (exports.capacity_parse_coverage, exports.CAPACITY_PARSE_COVERAGE_SQL),
    (exports.column_widths, exports.COLUMN_WIDTHS_SQL),
    (exports.family_widths, exports.FAMILY_WIDTHS_SQL),
    (exports.top_users, exports.TOP_USERS_SQL),
    (exports.backfill_report, exports.BACKFILL_REPORT_SQL),
    (exports.missing_record_numbers, exports.MISSING_RECORD_NUMBERS_SQL),
    (exports.duplicate_record_keys, exports.DUPLICATE_RECORD_KEYS_SQL),
    (exports.machine_capacity_split, exports.MACHINE_CAPACITY_SPLIT_SQL),
    (exports.capacity_unit_distribution, exports.CAPACITY_UNIT_DISTRIBUTION_SQL),
    (exports.user_type_distribution, exports.USER_TYPE_DISTRIBUTION_SQL),
    (exports.batch_profile, exports.BATCH_PROFILE_SQL),
    (exports.costs_long, exports.COSTS_LONG_SQL),
    (exports.merge_batch_exports, exports.MERGE_BATCH_EXPORTS_SQL),
    (exports.plans_long, exports.PLANS_LONG_SQL),
    (exports.machines_long, exports.MACHINES_LONG_SQL),
    (exports.users_long, exports.USERS_LONG_SQL),
    (exports.preview_records, exports.PREVIEW_RECORDS_SQL),
    (exports.latest_snapshot, exports.LATEST_SNAPSHOT_SQL),
    (audits.pages_to_recover, audits.PAGES_TO_RECOVER_SQL),
    (audits.capture_missing_records, audits.CAPTURE_MISSING_RECORDS_SQL),
    (audits.capture_duplicates, audits.CAPTURE_DUPLICATES_SQL),
    (audits.run_summary, audits.RUN_SUMMARY_SQL),
    (audits.coverage_report, audits.COVERAGE_REPORT_SQL),
    (audits.record_refetch_latest, audits.RECORD_REFETCH_LATEST_SQL),
    (audits.select_page_range, audits.SELECT_PAGE_RANGE_SQL),
    (logs.batch_progress, logs.BATCH_PROGRESS_SQL),
    (logs.stalled_polls, logs.STALLED_POLLS_SQL),
    (logs.log_markers, logs.LOG_MARKERS_SQL),
    (rooftop.rooftop_installations, rooftop.ROOFTOP_INSTALLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    ok, message = same(job(spark, path), path, sql)
    assert ok, message
