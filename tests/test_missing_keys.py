"""Clicks without an item, shop or brand: both paths of each feature keep them and agree."""

from __future__ import annotations

from clicklens.operators import history, sequence
from clicklens.schema import K5, key_set_label
from clicklens.sources.text_log import certain_headers, split_fields

SCHEMA = ("instance_id long, user_id long, item_id long, shop_id long, item_brand_id long, context_id long, "
          "context_timestamp long")


def clicks(spark):
    # Made-up clicks for the test: one busy user, some keys missing, some seconds shared.
    rows = [(i, 1 if i % 3 else 2, None if i % 5 == 0 else i % 4, None if i % 7 == 0 else i % 2, i % 3, i, 1000 + i // 3)
            for i in range(120)]
    return spark.createDataFrame(rows, SCHEMA)


def in_order(df):
    return sorted(df.collect(), key=repr)


def test_sliced_sequences_keep_clicks_without_a_key(spark):
    df = clicks(spark)
    plain = sequence.add_sequence_features(df, K5)
    sliced = sequence.add_sequence_features_skew_safe(df, K5, hot_rows=5, slice_rows=4)
    assert sliced.columns == plain.columns
    assert in_order(sliced) == in_order(plain)


def test_a_missing_key_has_no_history_however_busy_the_user(spark):
    rows = clicks(spark)
    sets = [["user_id"], ["user_id", "item_id"]]
    both = key_set_label(sets[1])
    counts = spark.createDataFrame(
        [("user_id", 1, None, 5, 1), (both, 1, None, 3, 1), (both, 1, 2, 2, 0)]
        + [(both, 2, i, 1, 0) for i in range(50)],
        "key_set string, user_id long, item_id long, q7 long, c7 long")
    plain = history.attach_history_counts(rows, counts, sets, (7,))
    known = [c for c in plain.columns if c not in rows.columns]
    assert known and all(plain.where(f"`{c}` is not null").count() for c in known)
    for hot_rows in (10_000, 60, 45, 5):  # nobody is hot, one by clicks, one only by history, both
        got = history.attach_history_counts_shared(rows, counts, sets, (7,), hot_rows=hot_rows)
        assert in_order(got.select(*plain.columns)) == in_order(plain)


def test_a_header_is_certain_only_with_all_lines_before_it(spark):
    # Made-up deliveries for the test: a body without its header, and a header after an empty line.
    lines = spark.createDataFrame([("late", 2, "1 2"), ("late", 3, "3 4"), ("whole", 1, " "), ("whole", 2, "a b"),
                                   ("whole", 3, "5 6")], "file_name string, line_no long, line string")
    assert [(r.file_name, r.header) for r in certain_headers(split_fields(lines)).collect()] == [("whole", ["a", "b"])]
