"""Hand-computed cases for the rules that are easy to get wrong."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklens.functions import time as tfn
from clicklens.functions.levels import decode_level
from clicklens.operators import history, sequence
from clicklens.operators.encode import encode_ids
from clicklens.sources.logs import union_logs
from clicklens.sources.text_log import parse_click_lines

DAY0 = 1743350400  # local midnight of day 0 (2025-03-31 at UTC+8) in epoch seconds

# Made-up clicks for the test, in file order that is deliberately not time order:
# (instance_id, user_id, item_id, day, second, is_trade, item_price_level)
CLICKS = [
    (1, 1, 10, 0, 100, 1, 2),
    (2, 1, 10, 4, 100, 0, 4),
    (3, 1, 11, 5, 100, 1, 6),
    (4, 2, 10, 6, 100, None, 3),
    (5, 3, 12, 1, 100, 1, 5),
    (6, 1, 10, 7, 500, 0, 2),
    (7, 1, 11, 7, 200, 1, 6),
    (8, 1, 10, 7, 500, None, 4),
    (9, 2, 10, 7, 50, 0, 3),
    (10, 3, 12, 7, 300, 0, 5),
    (11, 4, 10, 7, 400, None, 1),
    (12, 1, 10, 8, 10, 1, 9),
]

# instance_id: prev, next, index, count, rows 2d, conv 2d, rows 7d, conv 7d, distinct items, mean, var
EXPECTED = {
    6: (300, 0, 1, 3, 1, 1, 3, 2, 2, 4.0, 4.0),
    7: (None, 300, 0, 3, 1, 1, 3, 2, 2, 4.0, 4.0),
    8: (0, None, 2, 3, 1, 1, 3, 2, 2, 4.0, 4.0),
    9: (None, None, 0, 1, 1, 0, 1, 0, 1, 3.0, None),
    10: (None, None, 0, 1, None, None, 1, 1, 1, 5.0, None),
    11: (None, None, 0, 1, None, None, None, None, None, None, None),
}


def clicks(spark):
    df = spark.createDataFrame(CLICKS, "instance_id long, user_id long, item_id long, day int, "
                                       "second long, is_trade int, item_price_level int")
    df = df.withColumn("context_timestamp", F.lit(DAY0) + F.col("day") * 86400 + F.col("second"))
    return df.withColumns({"shop_id": F.lit(1).cast("long"), "item_brand_id": F.lit(-1).cast("long"),
                           "context_id": F.col("instance_id") * 3}) \
        .withColumn("day", tfn.day_index("context_timestamp"))


def test_history_and_sequence_by_hand(spark):
    df = clicks(spark).repartition(3)
    users = [["user_id"]]
    rows = history.target_day_rows(df, 7)
    rows = sequence.add_sequence_features_skew_safe(rows, users, hot_rows=1, slice_rows=2)
    activity = history.daily_key_activity(history.days_between(df, 0, 6), users)
    rows = history.attach_history_counts(rows, history.history_counts(activity, 7, (2, 7)), users, (2, 7))
    rows = history.attach_history_stats(rows, history.history_slice(df, 7, 7), 7,
                                        [("user_id", "item_price_level")], [("user_id", "item_price_level")],
                                        [("user_id", "item_id")])
    got = {r.instance_id: (r.user_id_prevQuery, r.user_id_nextQuery, r.user_id_by_context_timestamp_cumcount,
                           r.user_idcount, r.user_id_2_query, r.user_id_2_conver, r.user_id_7_query,
                           r.user_id_7_conver, r.user_id_item_id_7_uniq, r.user_id_item_price_level_7_mean,
                           r.user_id_item_price_level_7_var) for r in rows.collect()}
    assert got == EXPECTED


def test_history_ignores_input_order(spark):
    df = clicks(spark)
    keys = [["user_id"], ["item_id"]]
    a = history.history_counts(history.daily_key_activity(history.days_between(df, 0, 6), keys), 7, (2, 7))
    b = history.history_counts(history.daily_key_activity(
        history.days_between(df.orderBy(F.desc("second")).repartition(5), 0, 6), keys), 7, (2, 7))
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_dense_codes(spark):
    df = spark.createDataFrame([(1, 10, 10), (2, 2, 2), (3, -1, -1), (4, 10, 10)],
                               "instance_id long, item_id long, item_brand_id long")
    out = {r.instance_id: (r.item_id, r.item_brand_id)
           for r in encode_ids(df, ["item_id"], ["item_brand_id"]).collect()}
    assert out == {1: (2, 1), 2: (1, 0), 3: (0, -1), 4: (2, 1)}
    no_missing = spark.createDataFrame([(1, 10), (2, 2)], "instance_id long, item_brand_id long")
    assert {r.instance_id: r.item_brand_id for r in encode_ids(no_missing, [], ["item_brand_id"]).collect()} \
        == {1: 1, 2: 0}


def test_codes_exact_beyond_double_precision(spark):
    df = spark.createDataFrame([(1, 9007199254740993), (2, 9007199254740992)], "instance_id long, item_id long")
    out = {r.instance_id: r.item_id for r in encode_ids(df, ["item_id"], []).collect()}
    assert out == {1: 1, 2: 0}


def test_level_decoding(spark):
    vals = [-1, 1003, 4012, 4999, 5000, 12345, 7, None]
    df = spark.createDataFrame([(v,) for v in vals], "c int")
    assert [r[0] for r in df.select(decode_level("c")).collect()] == [-1, 3, 12, 99, 0, 345, None, None]


def test_local_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1743955199,), (1743955200,)], "t long")
    results = []
    for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        results.append([tuple(r) for r in df.select(
            tfn.day_index("t"), tfn.local_hour("t"), tfn.day_of_month("t"),
            tfn.epoch_to_local_time("t").cast("string")).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert results[0] == [(6, 23, 6, "2025-04-06 23:59:59"), (7, 0, 7, "2025-04-07 00:00:00")]


def test_day_index_with_another_anchor(spark):
    # 2023-12-31, 2024-01-01 and 2024-01-31 at local noon; anchor 2023-12-31 is epoch day 19722.
    ts = [1704024000 - 28800 + 12 * 3600 - 3600 * 4, 1704110400 - 28800 + 12 * 3600 - 3600 * 4,
          1706702400 - 28800 + 12 * 3600 - 3600 * 4]
    df = spark.createDataFrame([(t,) for t in ts], "t long")
    got = [r[0] for r in df.select(tfn.day_index("t", anchor_epoch_day=19722)).collect()]
    assert got == [0, 1, 31]
    patched = [r[0] for r in df.select(tfn.patched_day_of_month("t")).collect()]
    assert patched == [0, 1, 0]


def test_text_splits_on_any_white_space(spark):
    # Made-up delivery lines for the test.
    header = "instance_id user_id context_timestamp shop_score_service is_trade"
    clean = [(header,), ("1 2 3 0.5 1",), ("4 5 6 NaN 0",)]
    messy = [(" " + header.replace(" ", "\t"),), ("1\t 2  3 0.5 1\r",), ("", ), ("4 5 6  NaN\t0  ",)]

    def parse(lines):
        df = spark.createDataFrame([("f", i + 1, s) for i, (s,) in enumerate(lines)],
                                   "file_name string, line_no long, line string")
        return sorted((r.instance_id, r.user_id, r.context_timestamp, r.shop_score_service, r.is_trade)
                      for r in parse_click_lines(df).collect())

    assert parse(clean) == parse(messy) == [(1, 2, 3, 0.5, 1), (4, 5, 6, None, 0)]


def test_union_fills_missing_label(spark):
    a = spark.createDataFrame([(1, 1)], "instance_id long, is_trade int")
    b = spark.createDataFrame([(2,)], "instance_id long")
    got = {r.instance_id: r.is_trade for r in union_logs([a, b]).collect()}
    assert got == {1: 1, 2: None}
