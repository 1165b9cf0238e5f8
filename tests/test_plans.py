"""Physical plans: pruned scans, pushed filters, one exchange for the user windows, no Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clicklens.operators import sequence
from clicklens.plans import deliveries, jobs
from clicklens.schema import K5
from clicklens.sources.logs import read_clicks_with_time

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_windows_share_one_exchange(spark, sf001):
    day7 = read_clicks_with_time(spark, sf001).where(F.col("day") == 7)
    plan = plan_of(sequence.add_sequence_features(day7, K5))
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert len(re.findall(r"\bWindow \[", plan)) == 5


def test_target_day_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.history_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(context_timestamp), GreaterThanOrEqual(context_timestamp," in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.sort_by_time(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("item_property_list" not in s for s in schemas)


def test_reload_reads_one_day_partition(spark, sf0001):
    df = jobs.reload_prepared_day(spark, sf0001)
    plan = plan_of(df)
    assert re.search(r"PartitionFilters: \[[^\]]*\(day#\d+ = 7\)", plan), plan
    assert df.where(F.col("day") != 7).count() == 0


@pytest.mark.parametrize("job", [jobs.history_features_k9, jobs.sequence_features_k5, jobs.group_mean,
                                 jobs.encode_ids, jobs.duplicate_click_ids, jobs.log_loss,
                                 deliveries.parse_log_lines])
def test_no_python_in_plans(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES)


def test_user_keyed_history_shares_one_exchange(spark, sf001):
    from clicklens.operators import history
    from clicklens.schema import K9
    clicks = read_clicks_with_time(spark, sf001)
    rows = history.target_day_rows(clicks, 7).select("instance_id", "user_id", "item_id", "shop_id", "item_brand_id")
    counts = history.history_counts(history.daily_key_activity(history.days_between(clicks, 0, 6), K9), 7, (2, 7))
    plan = plan_of(history.attach_history_counts_shared(rows, counts.checkpoint(), K9, (2, 7)))
    windows = re.findall(r"\bWindow \[[^\n]*windowspecdefinition\((user_id#\d+L)", plan)
    assert len(windows) == 5
    # The five windows sit on one exchange of the union of rows and history counts.
    window_block = plan[plan.index("Window ["):]
    first_exchange = window_block.index("Exchange hashpartitioning(")
    assert window_block[first_exchange:].startswith("Exchange hashpartitioning(user_id#")
    between = window_block[:first_exchange]
    assert between.count("Exchange") == 0


def test_history_counts_are_shuffled_without_the_columns_of_clicks(spark):
    from clicklens.operators import history
    rows = spark.range(3).select("id", F.col("id").alias("user_id"), *[F.lit(i).alias(f"c{i}") for i in range(50)])
    counts = spark.createDataFrame([("user_id", 1, 5, 1)], "key_set string, user_id long, q7 long, c7 long")
    out = history.attach_history_counts_shared(rows, counts, [["user_id"]], (7,))
    plan = spark._jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "formatted")
    widths = re.findall(r"Exchange\nInput \[(\d+)\]: [^\n]*\nArguments: hashpartitioning\(user_id", plan)
    assert [int(w) for w in widths] == [4]  # the key, the click, the key set and its counts
    assert {(r.id, r.c49, r.user_id_7_query, r.user_id_7_conver) for r in out.collect()} \
        == {(0, 49, None, None), (1, 49, 5, 1), (2, 49, None, None)}
