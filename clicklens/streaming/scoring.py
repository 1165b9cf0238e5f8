"""Scoring clicks as they arrive, with the features known at arrival.

A click that has just arrived has its own attributes and the history of its
keys over earlier days; same-day features that look ahead (next gap, group
size) are not known yet. The arrival feature function uses only those: row-
local expressions (decoded levels, NaN as NULL, local hour) and left joins to
the static history counts. Because it is the same function in batch and in
streaming, a model trained on labelled target-day clicks in batch scores the
stream with ``transform``. Raw ids serve as plain ordered numbers, which splits
the same way as their dense codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.levels import decode_levels, nan_to_null
from clicklens.operators import history
from clicklens.plans import model as M
from clicklens.plans.conversion import JOB_PARAMS
from clicklens.schema import DOUBLE_COLUMNS, HISTORY_GAPS, K9, LIST_COLUMNS, LOG_COLUMN_NAMES, TARGET_DAY
from clicklens.session import join_path, new_run_dir
from clicklens.sources.logs import read_click_logs
from clicklens.functions.time import with_day_hour
from clicklens.streaming.jobs import appended_rows, click_stream

ATTRIBUTE_COLUMNS = [c for c in LOG_COLUMN_NAMES
                     if c not in LIST_COLUMNS and c not in ("instance_id", "context_timestamp", "is_trade")]


def arrival_feature_names(key_sets=None, gaps=HISTORY_GAPS) -> list[str]:
    return ATTRIBUTE_COLUMNS + ["hour"] + history.history_count_columns(key_sets or K9, gaps, True, True, True)


def arrival_features(clicks: DataFrame, counts: DataFrame, key_sets=None, gaps=HISTORY_GAPS) -> DataFrame:
    """Clicks with the features known at arrival; works on batch and streaming frames."""
    key_sets = key_sets or K9
    base = nan_to_null(decode_levels(clicks), DOUBLE_COLUMNS)
    with_history = history.attach_history_counts(base, counts, key_sets, gaps)
    return with_history.select("instance_id", "is_trade", *arrival_feature_names(key_sets, gaps))


def stream_score_arrivals(spark: SparkSession, data_dir: str, params: M.BoostingParams = JOB_PARAMS) -> DataFrame:
    """Scores of the scoring-log clicks, computed in the stream as the clicks arrive."""
    folder = new_run_dir(spark, "stream_score_arrivals")
    clicks = with_day_hour(read_click_logs(spark, data_dir))
    activity = history.daily_key_activity(
        history.days_between(clicks, TARGET_DAY - max(HISTORY_GAPS), TARGET_DAY - 1), K9)
    counts_path = join_path(folder, "history_counts")
    history.history_counts(activity, TARGET_DAY, HISTORY_GAPS).write.mode("errorifexists").parquet(counts_path)
    counts = spark.read.parquet(counts_path)

    train_path = join_path(folder, "training_rows")
    arrival_features(history.target_day_rows(clicks, TARGET_DAY).where(F.col("is_trade").isNotNull()), counts) \
        .withColumn("hour", F.col("hour").cast("int")).write.mode("errorifexists").parquet(train_path)
    training = spark.read.parquet(train_path)
    names = arrival_feature_names()
    final = M.train_final(training, names, params)
    final.model.save(join_path(folder, "model"))

    arriving = arrival_features(click_stream(spark, data_dir, ("test_log_a", "test_log_b")), counts)
    scored = M.positive_probability(final.model, M.assemble(arriving, names, keep=["instance_id"])) \
        .select("instance_id", F.col("p").cast("double").alias("predicted_score"))
    return appended_rows(scored, join_path(folder, "scores"))
