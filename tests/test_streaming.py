"""Final results of the streaming jobs equal the batch answer over the whole tables."""

from __future__ import annotations

import pytest

from clicklens.streaming import jobs
from clicklens.streaming import reference_sql as ref
from oracle import assert_matches_sql

CASES = [
    ("stream_key_day_counters", jobs.stream_key_day_counters, ref.STREAM_KEY_DAY_COUNTERS_SQL),
    ("stream_hourly_shop_activity", jobs.stream_hourly_shop_activity, ref.STREAM_HOURLY_SHOP_ACTIVITY_SQL),
    ("stream_user_gaps", jobs.stream_user_gaps, ref.STREAM_USER_GAPS_SQL),
    ("stream_target_day_sequence", jobs.stream_target_day_sequence, ref.STREAM_TARGET_DAY_SEQUENCE_SQL),
    ("stream_attach_history", jobs.stream_attach_history, ref.STREAM_ATTACH_HISTORY_SQL),
    ("ingest_log_lines_restartable", jobs.ingest_log_lines_restartable, ref.INGEST_LOG_LINES_RESTARTABLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_final_result_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_watermarked_hours_are_subset_of_all_hours(spark, sf001):
    closed = jobs.stream_watermarked_hourly_counts(spark, sf001)
    everything = jobs.stream_hourly_shop_activity(spark, sf001)
    missing = closed.join(everything, ["shop_id", "day", "hour", "clicks", "conversions"], "left_anti")
    assert missing.count() == 0
    assert closed.count() > 0
