"""Streaming jobs that go on in a later run: added files count once more, rewritten ones not twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklens.session import join_path, new_run_dir
from clicklens.streaming.jobs import ingest_log_lines_restartable, stream_key_day_counters


def clicks(spark, folder):
    users = stream_key_day_counters(spark, folder).where("key_set = 'user_id'")
    return users.agg(F.sum("clicks")).first()[0]


def test_rewritten_and_appended_tables(spark, sf0001):
    folder = new_run_dir(spark, "replaced-input")
    for name, count in (("train_log", clicks), ("log_lines", lambda s, f: ingest_log_lines_restartable(s, f).count())):
        rows = spark.read.parquet(join_path(sf0001, f"{name}.parquet"))
        path = join_path(folder, f"{name}.parquet")
        rows.coalesce(1).write.parquet(path)
        first = count(spark, folder)
        assert count(spark, folder) == first > 0
        rows.coalesce(1).write.mode("overwrite").parquet(path)
        assert count(spark, folder) == first
        if name == "train_log":
            rows.limit(10).coalesce(1).write.mode("append").parquet(path)
            assert count(spark, folder) == first + 10
