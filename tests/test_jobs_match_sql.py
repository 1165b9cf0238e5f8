"""Each batch job returns what its reference SQL says, on real tables.

The data folders hold the click logs at two sizes and an odd copy with NULLs,
NaN, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from clicklens.plans import jobs
from clicklens.plans import reference_sql as ref
from oracle import assert_matches_sql

CASES = [
    ("union_logs", jobs.union_logs, ref.UNION_LOGS_SQL),
    ("local_day_hour", jobs.local_day_hour, ref.LOCAL_DAY_HOUR_SQL),
    ("epoch_to_local_time", jobs.epoch_to_local_time, ref.EPOCH_TO_LOCAL_TIME_SQL),
    ("day_index", jobs.day_index, ref.DAY_INDEX_SQL),
    ("decode_levels", jobs.decode_level_codes, ref.DECODE_LEVELS_SQL),
    ("encode_ids", jobs.encode_ids, ref.ENCODE_IDS_SQL),
    ("encode_brand_keep_missing", jobs.encode_brand_keep_missing, ref.ENCODE_BRAND_KEEP_MISSING_SQL),
    ("id_dictionaries", jobs.id_dictionaries, ref.ID_DICTIONARIES_SQL),
    ("split_labelled_by_time", jobs.split_labelled_by_time, ref.SPLIT_LABELLED_BY_TIME_SQL),
    ("sort_by_time", jobs.sort_by_time, ref.SORT_BY_TIME_SQL),
    ("next_event_gap", jobs.next_event_gap, ref.NEXT_EVENT_GAP_SQL),
    ("prev_event_gap", jobs.prev_event_gap, ref.PREV_EVENT_GAP_SQL),
    ("occurrence_index", jobs.occurrence_index, ref.OCCURRENCE_INDEX_SQL),
    ("group_count", jobs.group_count, ref.GROUP_COUNT_SQL),
    ("sequence_features_k5", jobs.sequence_features_k5, ref.SEQUENCE_FEATURES_K5_SQL),
    ("daily_key_activity", jobs.daily_key_activity, ref.DAILY_KEY_ACTIVITY_SQL),
    ("history_count", jobs.history_count, ref.HISTORY_COUNT_SQL),
    ("history_conversions", jobs.history_conversions, ref.HISTORY_CONVERSIONS_SQL),
    ("history_features_k9", jobs.history_features_k9, ref.HISTORY_FEATURES_K9_SQL),
    ("history_features_by_day", jobs.history_features_by_day, ref.HISTORY_FEATURES_BY_DAY_SQL),
    ("user_click_history_slice", jobs.user_click_history_slice, ref.USER_CLICK_HISTORY_SLICE_SQL),
    ("group_count_distinct", jobs.group_count_distinct, ref.GROUP_COUNT_DISTINCT_SQL),
    ("group_mean", jobs.group_mean, ref.GROUP_MEAN_SQL),
    ("group_variance", jobs.group_variance, ref.GROUP_VARIANCE_SQL),
    ("history_mean", jobs.history_mean, ref.HISTORY_MEAN_SQL),
    ("history_variance", jobs.history_variance, ref.HISTORY_VARIANCE_SQL),
    ("history_count_distinct", jobs.history_count_distinct, ref.HISTORY_COUNT_DISTINCT_SQL),
    ("history_stats_features", jobs.history_stats_features, ref.HISTORY_STATS_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
