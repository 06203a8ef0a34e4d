"""Every table job runs on the odd copy of the tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from emberlog.plans import batches, files, records, reports, store, trailing, windows

JOBS = [
    records.decode_payloads, records.parse_log_records, records.validate_log_records,
    records.rejected_log_records, records.level_variants, records.payload_key_census,
    records.dedupe_redelivered_records, records.log_type_variants, batches.batch_error_counts, batches.rejection_counts_per_batch,
    batches.batch_offsets_check, trailing.trailing_error_counts, trailing.trailing_counts_by_log_type,
    trailing.rule_table_alerts, trailing.stored_table_trailing_alerts, trailing.event_clock_alerts,
    windows.error_window_series, windows.alert_episodes, windows.alert_with_cooldown, windows.error_incidents,
    windows.trailing_count_percentiles, reports.top_error_messages, reports.top_active_users,
    reports.approx_top_error_messages, reports.ingest_lag_percentiles, files.parse_file_lines,
    files.file_trailing_alerts, store.store_dedupe, store.store_duplicate_rows, store.publish_logs_to_topic,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_runs_on_odd_tables(spark, data_root, job):
    job(spark, os.path.join(data_root, "odd")).collect()


def test_validation_splits_every_record(spark, data_root):
    odd = os.path.join(data_root, "odd")
    total = records.decode_payloads(spark, odd).count()
    valid = records.validate_log_records(spark, odd).count()
    rejected = records.rejected_log_records(spark, odd).count()
    assert valid + rejected == total
    by_reason = records.quarantine_reasons_daily(spark, odd).groupBy().sum("records").first()[0]
    assert by_reason == rejected
