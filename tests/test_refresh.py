"""Text files read at any split size, and a click table that takes in each delivery once."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklens.functions.time import with_day_hour
from clicklens.operators.history import daily_key_activity
from clicklens.plans.deliveries import clicks_from_text_files, merge_corrections, parse_log_lines
from clicklens.plans.refresh import ClickTable, refresh_daily_activity
from clicklens.schema import LOG_COLUMN_NAMES
from clicklens.session import input_state, join_path, new_run_dir
from clicklens.sources.logs import union_logs
from clicklens.sources.text_log import classify_lines, parse_click_lines, read_text_deliveries, write_text_deliveries


def rows(df):
    return Counter(map(str, df.collect()))


def test_files_have_the_clicks_of_the_lines_at_any_split_size(spark, sf0001):
    wanted = rows(parse_log_lines(spark, sf0001).drop("line_no"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("3000", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert rows(clicks_from_text_files(spark, sf0001)) == wanted
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_a_newline_ends_a_line(spark):
    # Made-up lines: carriage returns inside and at the end of a line are white space between fields.
    lines = ["instance_id user_id\r", "1 2\r", "3\r4", "", "5 \r 6"]
    df = spark.createDataFrame([("007", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    path = join_path(new_run_dir(spark, "lines"), "files")
    write_text_deliveries(df, path)
    read = read_text_deliveries(spark, path)
    assert rows(read) == rows(df)
    assert sorted((r.instance_id, r.user_id) for r in parse_click_lines(read).collect()) == [(1, 2), (3, 4), (5, 6)]


def test_a_delivery_counts_once_and_in_any_order(spark, sf0001):
    train, lines = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("train_log", "log_lines"))
    scoring = spark.read.parquet(f"{sf0001}/test_log_a.parquet")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    corrected = rows(merge_corrections(train, lines))
    found = []
    for batches in ([files], [[f] for f in reversed(files)]):
        table = ClickTable(spark, new_run_dir(spark, "click-table"))
        table.start(train, scoring)
        for batch in batches:
            table.take_in(lines.where(F.col("file_name").isin(batch)))
        found.append(rows(table.read().select(*LOG_COLUMN_NAMES, "is_training")))
        assert rows(table.training_log()) == corrected
        table.take_in(lines)
        assert rows(table.read().select(*LOG_COLUMN_NAMES, "is_training")) == found[-1]
        assert table.version == len(batches) + 1
    assert found[0] == found[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_activity_kept_by_deliveries_equals_a_count_from_scratch(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    train, lines, *scoring = (spark.read.parquet(f"{data}/{t}.parquet")
                              for t in ("train_log", "log_lines", "test_log_a", "test_log_b"))
    labelled = F.array_contains("header", "is_trade")
    further = classify_lines(lines).where(F.col("is_valid") & ~labelled)
    clicks = union_logs([merge_corrections(train, lines), *scoring, further.select(LOG_COLUMN_NAMES)])
    counted = daily_key_activity(with_day_hour(clicks))
    wanted = [r for r in counted.collect() if r.day is not None and None not in [r[k] for k in r.key_set.split("+")]]
    got = refresh_daily_activity(spark, data)
    assert got.columns == counted.columns
    assert Counter(map(str, wanted)) == rows(got)


def test_a_small_delivery_writes_little(spark, sf001):
    train, lines = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("train_log", "log_lines"))
    table = ClickTable(spark, new_run_dir(spark, "click-table"))
    table.start(train, spark.read.parquet(f"{sf001}/test_log_a.parquet"))

    def size() -> int:
        return sum(f[1] for part in ("clicks", "activity") for folder in table._parts()
                   for f in input_state(spark, join_path(folder, part)))
    before, clicks = size(), table.read().count()
    table.take_in(lines.where("line_no <= 10"))
    assert table.read().count() >= clicks
    assert size() < 1.5 * before


def test_only_restated_clicks_are_shuffled(spark, sf0001):
    train = spark.range(0, 40_000, 1, 4).withColumnRenamed("id", "instance_id")
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    merged = merge_corrections(train, lines).where("instance_id < 40000 and user_id is null")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        parts = (merged.groupBy(F.spark_partition_id().alias("part"))
                 .agg(F.count("*").alias("n"), F.min("instance_id").alias("low"), F.max("instance_id").alias("high")))
        found = parts.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r.n for r in found) == 40_000
    # rows that stay where they were are still in their old partitions of 10,000 ids
    assert sum(r.n for r in found if r.low // 10_000 == r.high // 10_000) > 39_000
