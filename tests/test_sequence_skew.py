"""The skew-safe sequence features equal the plain window plan, also when every user is hot."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicklens.operators import history, sequence
from clicklens.schema import K5
from clicklens.sources.logs import read_clicks_with_time


def sorted_rows(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


@pytest.mark.parametrize("hot_rows", [0, 3, 10_000_000])
def test_skew_safe_matches_plain(spark, sf001, hot_rows):
    day7 = read_clicks_with_time(spark, sf001).where(F.col("day") == 7) \
        .select("instance_id", "user_id", "item_id", "shop_id", "item_brand_id", "context_id", "context_timestamp")
    plain = sequence.add_sequence_features(day7, K5)
    safe = sequence.add_sequence_features_skew_safe(day7, K5, hot_rows=hot_rows, slice_rows=40)
    assert safe.columns == plain.columns
    assert sorted_rows(safe) == sorted_rows(plain)


def test_slices_split_a_hot_user(spark):
    # Made-up clicks for the test: one user with 400 clicks, a few sharing a second, and two light users.
    rows = [(i, 1, i % 3, i % 2, -1, i, 1000 + i // 2) for i in range(400)]
    rows += [(1000 + i, 2 + i % 2, 1, 1, 5, 9000 + i, 1000 + 7 * i) for i in range(10)]
    df = spark.createDataFrame(rows, "instance_id long, user_id long, item_id long, shop_id long, "
                                     "item_brand_id long, context_id long, context_timestamp long")
    plain = sequence.add_sequence_features(df, K5)
    safe = sequence.add_sequence_features_skew_safe(df, K5, hot_rows=50, slice_rows=13)
    assert sorted_rows(safe) == sorted_rows(plain)


def test_more_clicks_mean_more_tasks_and_not_larger_ones(spark):
    users = F.col("id") % 5000
    rows = spark.range(1_000_000).select(users.alias("user_id"), F.col("id").alias("context_timestamp"))
    counts = spark.range(5000).selectExpr("'user_id' key_set", "id user_id", "1L q7", "0L c7")
    sequences = sequence.add_sequence_features_skew_safe(rows, [["user_id"]], ["context_timestamp"])
    attached = history.attach_history_counts_shared(rows, counts, [["user_id"]], (7,))
    for found in (sequences, attached):
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 1_000_000
        assert max(sizes) < 100_000
