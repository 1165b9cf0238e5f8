"""Jobs that store tables, score files and text deliveries, checked against reference SQL."""

from __future__ import annotations

import pytest

from clicklens.operators.groups import feature_max
from clicklens.operators.search_match import match_counts
from clicklens.plans import deliveries, jobs
from clicklens.plans import reference_sql as ref
from oracle import assert_matches_sql

CASES = [
    ("align_scores", jobs.align_scores, ref.ALIGN_SCORES_SQL),
    ("log_loss", jobs.log_loss, ref.LOG_LOSS_SQL),
    ("submission_file", jobs.submission_file, ref.SUBMISSION_FILE_SQL),
    ("blend_model_runs", jobs.blend_model_runs, ref.BLEND_MODEL_RUNS_SQL),
    ("query_item_match", jobs.query_item_match, ref.QUERY_ITEM_MATCH_SQL),
    ("duplicate_click_ids", jobs.duplicate_click_ids, ref.DUPLICATE_CLICK_IDS_SQL),
    ("prepare_clicks", jobs.prepare_clicks, ref.PREPARE_CLICKS_SQL),
    ("reload_prepared_day", jobs.reload_prepared_day, ref.RELOAD_PREPARED_DAY_SQL),
    ("parse_click_log_lines", deliveries.parse_log_lines, ref.PARSE_CLICK_LOG_LINES_SQL),
    ("quarantine_bad_lines", deliveries.quarantine_bad_lines, ref.QUARANTINE_BAD_LINES_SQL),
    ("upsert_log_corrections", deliveries.upsert_log_corrections, ref.UPSERT_LOG_CORRECTIONS_SQL),
    ("prepare_clicks_from_lines", deliveries.prepare_clicks_from_lines, ref.PREPARE_CLICKS_FROM_LINES_SQL),
    ("feature_columns", jobs.feature_columns, ref.FEATURE_COLUMNS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql, rel=1e-9)


def test_search_entries_of_odd_forms(spark):
    # Made-up lists: white space, repeats, entries without a colon or with two, and missing columns.
    rows = [(1, "7; 8 ;8;-1;", "1;2;3", "8:2, 3;9;7:x:y,2;-1:-1"), (2, None, "", "5:"), (3, "5", None, None)]
    df = spark.createDataFrame(rows, "instance_id long, item_category_list string, item_property_list string, "
                                     "predict_category_property string")
    assert [tuple(r) for r in match_counts(df).orderBy("instance_id").collect()] == [
        (1, 2, 3, 2, 3, 3, 2), (2, None, 1, None, 0, 0, 0), (3, 1, None, None, None, None, None)]
