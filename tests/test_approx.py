"""Sketch-based distinct counts stay within 5% of the exact counts, exact up to 20."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklens.plans import jobs


def _check(approx, exact, cols, key="instance_id"):
    a = {r[key]: r for r in approx.collect()}
    e = {r[key]: r for r in exact.collect()}
    assert a.keys() == e.keys()
    for k, er in e.items():
        ar = a[k]
        for c in cols:
            if er[c] is None:
                assert ar[c] is None
            elif er[c] <= 20:
                assert ar[c] == er[c]
            else:
                assert abs(ar[c] - er[c]) <= 0.05 * er[c]


def test_approx_day_counts(spark, sf001):
    cols = ["user_id_by_item_id_countuniq", "user_id_by_shop_id_countuniq", "user_id_by_item_brand_id_countuniq"]
    approx = jobs.approx_group_count_distinct(spark, sf001).dropDuplicates(["instance_id"])
    exact = jobs.group_count_distinct(spark, sf001).dropDuplicates(["instance_id"])
    _check(approx, exact, cols)


def test_approx_history_counts(spark, sf001):
    cols = ["user_id_item_id_7_uniq", "user_id_shop_id_7_uniq", "user_id_item_brand_id_7_uniq"]
    approx = jobs.approx_history_count_distinct(spark, sf001).dropDuplicates(["instance_id"])
    exact = jobs.history_count_distinct(spark, sf001).dropDuplicates(["instance_id"])
    _check(approx, exact, cols)


def test_sketch_on_a_large_group(spark):
    from clicklens.operators.groups import add_group_count_distinct
    # Made-up rows for the test: one user with 50,000 distinct items, each clicked twice.
    df = spark.range(100000).select(F.lit(1).cast("long").alias("user_id"), (F.col("id") % 50000).alias("item_id"))
    row = add_group_count_distinct(df, [("user_id", "item_id")], approx=True).first()
    assert abs(row.user_id_by_item_id_countuniq - 50000) <= 0.05 * 50000
