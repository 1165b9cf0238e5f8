"""History statistics put together from daily ones equal those computed from the clicks."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from clicklens.operators.daily_stats import attach_stats_before, daily_key_stats
from clicklens.plans import jobs


def assert_close(got, want, columns):
    """Equal row by row: counts within 5 %, up to 20 exactly; other numbers within 1e-6, or 1e-9 near 0."""
    def key(r):
        return [(v is None, v or 0) for v in r[:5]]
    got, want = sorted(map(tuple, got), key=key), sorted(map(tuple, want), key=key)
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[:5] == w[:5]
        for name, a, b in zip(columns[5:], g[5:], w[5:]):
            if a is None or b is None:
                assert a is b, name
            elif name.endswith("_uniq"):
                assert abs(a - b) <= (0.05 * b if b > 20 else 0), name
            else:
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_day_equals_the_job_for_that_day(spark, data_root, folder):
    by_day = jobs.history_stats_by_day(spark, f"{data_root}/{folder}").where("day = 7").drop("day")
    one_day = jobs.history_stats_features(spark, f"{data_root}/{folder}")
    assert by_day.columns == one_day.columns
    assert_close(by_day.collect(), one_day.collect(), by_day.columns)


def made_up_clicks(spark):
    # Made-up clicks for the test: one user has most of them, days are left out, and values and keys are missing.
    return spark.range(900).select(
        F.col("id").alias("instance_id"), (F.col("id") * 37 % 101 % 12).cast("int").alias("day"),
        F.when(F.col("id") % 3 > 0, 1).when(F.col("id") % 50 > 0, F.col("id") % 41).cast("long").alias("user_id"),
        F.when(F.col("id") % 7 > 0, F.col("id") * 13 % 97 + 1000).alias("price"),
        F.when(F.col("id") % 11 > 0, F.col("id") % 300).alias("item_id")).where("day not in (2, 3, 8)")


def test_every_day_equals_statistics_of_its_clicks(spark):
    clicks = made_up_clicks(spark)
    pairs, counted, gap = [("user_id", "price")], [("user_id", "item_id")], 3
    got = attach_stats_before(clicks, daily_key_stats(clicks, pairs, counted), gap, pairs, counted).collect()
    rows = clicks.collect()
    assert len(got) == len(rows)
    for r in got:
        past = [x for x in rows if r.user_id is not None and x.user_id == r.user_id and r.day - gap <= x.day < r.day]
        prices = [x.price for x in past if x.price is not None]
        assert r.user_id_price_3_mean == (pytest.approx(statistics.mean(prices)) if prices else None)
        assert r.user_id_price_3_var == (
            pytest.approx(statistics.variance(prices), abs=1e-8) if len(prices) > 1 else None)
        items = len({x.item_id for x in past} - {None})
        assert r.user_id_item_id_3_uniq == (pytest.approx(items, rel=0.05 if items > 20 else 0) if past else None)


def test_later_clicks_change_nothing(spark):
    clicks = made_up_clicks(spark)
    pairs, counted = [("user_id", "price")], [("user_id", "item_id")]
    day5 = clicks.where("day = 5")
    whole = attach_stats_before(day5, daily_key_stats(clicks, pairs, counted), 4, pairs, counted)
    cut = attach_stats_before(day5, daily_key_stats(clicks.where("day <= 5"), pairs, counted), 4, pairs, counted)
    assert sorted(whole.collect(), key=str) == sorted(cut.collect(), key=str)
