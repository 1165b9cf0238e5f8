"""Stops and restarts: stored keys stay fixed, streams neither lose nor double-count rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clicklens.functions.time import with_day_hour
from clicklens.operators.history import daily_key_activity
from clicklens.operators.rowkey import with_stored_row_key
from clicklens.sources.logs import conform_log, read_click_logs
from clicklens.sources.text_log import parse_click_lines
from clicklens.streaming import jobs


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="clicklens-test-")


def deliver(df, folder: str, name: str, part: int, parts: int) -> None:
    """Write one slice of ``df`` (by a hash of the row) as a new delivery folder."""
    sliced = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part)
    sliced.coalesce(1).write.parquet(os.path.join(folder, name))


def deliver_lines(lines, folder: str, name: str, first: int, last: int) -> None:
    """Write lines ``first..last`` of every file as a new delivery folder (headers come first)."""
    lines.where(F.col("line_no").between(first, last)).coalesce(1).write.parquet(os.path.join(folder, name))


def sorted_rows(df, cols):
    return sorted(map(str, df.select(cols).collect()))


def test_row_keys_are_unique_and_stable(spark, sf001):
    clicks = read_click_logs(spark, sf001)
    keyed = with_stored_row_key(clicks, fresh_dir())
    n = clicks.count()
    assert keyed.count() == n
    assert keyed.select("row_key").distinct().count() == n
    assert keyed.where(F.col("row_key") < 0).count() == 0
    assert sorted_rows(keyed, ["row_key", "instance_id"]) == sorted_rows(keyed, ["row_key", "instance_id"])


def test_counters_survive_a_restart(spark, sf001):
    train = spark.read.parquet(f"{sf001}/train_log.parquet")
    src, folder = fresh_dir(), fresh_dir()
    keys = ["key_set", "user_id", "item_id", "shop_id", "item_brand_id", "day"]

    def run():
        stream = with_day_hour(conform_log(spark.readStream.schema(train.schema).option("recursiveFileLookup", "true").parquet(src)))
        return jobs.running_counters(spark, jobs.key_day_counter_stream(stream), keys, folder)

    # First delivery, then a stop; two more deliveries arrive before the restart.
    deliver(train, src, "a", 0, 3)
    run()
    deliver(train, src, "b", 1, 3)
    deliver(train, src, "c", 2, 3)
    after_restart = run()
    # A run with nothing new must leave the totals as they are.
    again = run()
    want = daily_key_activity(with_day_hour(conform_log(train)))
    cols = keys + ["clicks", "conversions"]
    assert sorted_rows(after_restart, cols) == sorted_rows(want, cols) == sorted_rows(again, cols)


def test_ingest_survives_a_restart(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    src, folder = fresh_dir(), fresh_dir()

    def run():
        return jobs.ingest_log_lines(spark, spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(src), folder)

    deliver_lines(lines, src, "a", 1, 40)
    run()
    deliver_lines(lines, src, "b", 41, 10**9)
    got = run()
    want = parse_click_lines(lines)
    assert got.count() == want.count()
    assert got.select("file_name", "line_no").distinct().count() == got.count()
    assert sorted_rows(got, want.columns) == sorted_rows(want, want.columns)


def test_late_rows_correct_later_rows(spark, sf001):
    from clicklens.streaming import reference_sql as ref
    from oracle import rows_of_sql
    train = spark.read.parquet(f"{sf001}/train_log.parquet")
    src, folder = fresh_dir(), fresh_dir()

    def run():
        stream = with_day_hour(conform_log(
            spark.readStream.schema(train.schema).option("recursiveFileLookup", "true").parquet(src)))
        return jobs.user_day_gaps(spark, stream, folder)

    # The second delivery holds the earliest-second half of every minute, so its rows are late
    # and fall between rows that were already placed.
    early = train.where(F.pmod(F.col("context_timestamp"), F.lit(60)) >= 30)
    late = train.where(F.pmod(F.col("context_timestamp"), F.lit(60)) < 30)
    early.coalesce(1).write.parquet(os.path.join(src, "a"))
    run()
    late.coalesce(1).write.parquet(os.path.join(src, "b"))
    got = run()
    want, cols = rows_of_sql(sf001, ref.STREAM_USER_GAPS_SQL)
    assert got.columns == cols
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, want))


def test_late_clicks_of_a_closed_hour_are_dropped(spark):
    # Made-up clicks for the test: (shop, minute since local midnight of day 0, purchase).
    midnight = 20178 * 86400 - 8 * 3600
    schema = "shop_id long, context_timestamp long, is_trade int"
    src, folder = fresh_dir(), fresh_dir()

    def run(name, clicks):
        rows = [(shop, midnight + 60 * minute, bought) for shop, minute, bought in clicks]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, name))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        return sorted(map(tuple, jobs.appended_rows(jobs.closed_hours(stream, "2 hours"), folder).collect()))

    first = [(1, 0, 10, 2, 1)]  # the watermark is 12:30; hour 14 is open
    assert run("a", [(1, 605, 1), (1, 650, None), (1, 870, 0)]) == first
    # 10:20 comes too late; 13:10 does not.
    assert run("b", [(1, 620, 1), (2, 790, 1), (1, 875, 1), (1, 1080, 0)]) == [*first, (1, 0, 14, 2, 1), (2, 0, 13, 1, 1)]
