"""Ready-to-run jobs over a folder of click tables.

Every job takes a session and the folder that holds ``train_log``,
``test_log_a``, ``test_log_b`` (and, for some jobs, ``log_lines``,
``submission_ids`` and ``past_scores``) as Parquet, and returns a DataFrame.
Jobs that must store something write below the session's shared work folder
(``spark.checkpoint.dir``) in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clicklens.functions import time as tfn
from clicklens.functions.levels import decode_levels, nan_to_null
from clicklens.operators import groups, history, sequence
from clicklens.operators.daily_stats import attach_stats_before, daily_key_stats
from clicklens.operators.encode import apply_id_dictionaries, fit_id_dictionaries
from clicklens.operators.history import target_day_rows
from clicklens.operators.search_match import match_counts
from clicklens.schema import (
    BRAND_COLUMN, DENSE_ID_COLUMNS, DISTINCT_PAIRS, DOUBLE_COLUMNS, HISTORY_GAPS, K5, K9,
    LEVEL_CODE_COLUMNS, RAW_KEY_COLUMNS, STAT_PAIRS, TARGET_DAY, VALIDATION_HOUR,
)
from clicklens.session import stored
from clicklens.sources.logs import read_click_logs, read_clicks_with_time, read_table

ROW_IDS = ["instance_id", *RAW_KEY_COLUMNS]


def _day7(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_day_rows(read_clicks_with_time(spark, data_dir), TARGET_DAY)


# ---- clicks, time and codes ------------------------------------------------

def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks of the three logs, aligned by column name, repeats kept."""
    return read_click_logs(spark, data_dir)


def local_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local day index, hour and day of month of every click."""
    c = read_click_logs(spark, data_dir)
    return c.select("instance_id", "context_timestamp",
                    tfn.day_index("context_timestamp").alias("day"),
                    tfn.local_hour("context_timestamp").alias("hour"),
                    tfn.day_of_month("context_timestamp").alias("day_of_month"))


def epoch_to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-less local date-time of every click."""
    c = read_click_logs(spark, data_dir)
    return c.select("instance_id", "context_timestamp",
                    tfn.epoch_to_local_time("context_timestamp").alias("local_time"))


def day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days-since-anchor index next to the patched day-of-month axis."""
    c = read_click_logs(spark, data_dir)
    return c.select("instance_id", tfn.day_index("context_timestamp").alias("day"),
                    tfn.patched_day_of_month("context_timestamp").alias("reference_day"))


def query_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click: the categories and properties that the item has, that the search asked for, and that agree."""
    return match_counts(read_click_logs(spark, data_dir))


def decode_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded level numbers of the five level-code columns of every click."""
    c = read_click_logs(spark, data_dir)
    return decode_levels(c).select("instance_id", *LEVEL_CODE_COLUMNS)


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted dictionaries of the six id columns: ``(column_name, raw_id, code)``."""
    return fit_id_dictionaries(read_click_logs(spark, data_dir))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five id columns of every click replaced by dense codes fitted on all logs."""
    c = read_click_logs(spark, data_dir).select("instance_id", *DENSE_ID_COLUMNS)
    dicts = fit_id_dictionaries(c, DENSE_ID_COLUMNS, [])
    return apply_id_dictionaries(c, dicts, DENSE_ID_COLUMNS) \
        .select("instance_id", "item_id", "item_city_id", "user_id", "context_id", "shop_id")


def encode_brand_keep_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense brand codes that keep -1 as the unknown brand."""
    c = read_click_logs(spark, data_dir).select("instance_id", BRAND_COLUMN)
    dicts = fit_id_dictionaries(c, [], [BRAND_COLUMN])
    return apply_id_dictionaries(c, dicts, [BRAND_COLUMN])


def split_labelled_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-day clicks tagged 'train', 'validation' or 'score'."""
    d = _day7(spark, data_dir)
    split = (F.when(F.col("is_trade").isNull(), F.lit("score"))
             .when(F.col("hour") < VALIDATION_HOUR, F.lit("train"))
             .otherwise(F.lit("validation")))
    return d.select("instance_id", "hour", split.alias("split"))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-day clicks with their rank in time order."""
    d = _day7(spark, data_dir).select("instance_id", "context_timestamp")
    return sequence.time_rank(d).select("instance_id", "context_timestamp", "time_rank")


# ---- same-day sequence features -------------------------------------------

def _sequence(spark, data_dir, features, order=None):
    d = _day7(spark, data_dir)
    out = sequence.add_sequence_features_skew_safe(d, K5, order, features)
    added = [c for c in out.columns if c not in d.columns]
    return out.select(*ROW_IDS, *added)


def next_event_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds until the next click of each user-based group."""
    return _sequence(spark, data_dir, (sequence.NEXT,))


def prev_event_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous click of each user-based group."""
    return _sequence(spark, data_dir, (sequence.PREV,))


def occurrence_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each click in its user-based groups."""
    return _sequence(spark, data_dir, (sequence.CUMCOUNT,))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each click's user-based groups on the target day."""
    return _sequence(spark, data_dir, (sequence.COUNT,))


def sequence_features_k5(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 20 same-day sequence features of the five user-based key sets."""
    d = _day7(spark, data_dir)
    out = sequence.add_sequence_features_skew_safe(d, K5, None, sequence.ALL_FEATURES)
    names = [sequence.next_name(k) for k in K5] + [sequence.prev_name(k) for k in K5]
    for k in K5:
        names += [sequence.cumcount_name(k), sequence.count_name(k)]
    return out.select(*ROW_IDS, *names)


def hot_user_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 sequence features of the busy day's log, in which one user makes a third of all clicks."""
    rows = read_table(spark, data_dir, "busy_day_log")
    rows = rows.where(tfn.day_index("context_timestamp") == TARGET_DAY)
    out = sequence.add_sequence_features_skew_safe(rows, K5, None, sequence.ALL_FEATURES)
    names = [sequence.next_name(k) for k in K5] + [sequence.prev_name(k) for k in K5]
    for k in K5:
        names += [sequence.cumcount_name(k), sequence.count_name(k)]
    return out.select("instance_id", "user_id", "item_id", "shop_id", "item_brand_id", *names)


# ---- history counts --------------------------------------------------------

def daily_key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and purchases per key of every key set per day."""
    return history.daily_key_activity(read_clicks_with_time(spark, data_dir), K9)


def _history_counts(spark, data_dir, gaps=HISTORY_GAPS, key_sets=None):
    key_sets = key_sets or K9
    clicks = read_clicks_with_time(spark, data_dir)
    rows = target_day_rows(clicks, TARGET_DAY).select(*ROW_IDS)
    activity = history.daily_key_activity(
        history.days_between(clicks, TARGET_DAY - max(gaps), TARGET_DAY - 1), key_sets)
    counts = history.history_counts(activity, TARGET_DAY, gaps).checkpoint()
    return history.attach_history_counts_shared(rows, counts, key_sets, gaps)


def history_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of each key set over the previous 2 and 7 days, per target-day click."""
    out = _history_counts(spark, data_dir)
    return out.select(*ROW_IDS, *history.history_count_columns(K9, HISTORY_GAPS, True, False, False))


def history_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of each key set over the previous 2 and 7 days, per target-day click."""
    out = _history_counts(spark, data_dir)
    return out.select(*ROW_IDS, *history.history_count_columns(K9, HISTORY_GAPS, False, True, False))


def history_features_k9(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 36 history counts of every target-day click."""
    out = _history_counts(spark, data_dir)
    return out.select(*ROW_IDS, *history.history_count_columns(K9, HISTORY_GAPS, True, True, True))


def history_features_by_day(spark: SparkSession, data_dir: str, first_day: int = 0,
                            last_day: int = TARGET_DAY) -> DataFrame:
    """The 36 history counts of every click from ``first_day`` to ``last_day``, each for its own day.

    One daily-activity table, stored once, serves all days.
    """
    clicks = read_clicks_with_time(spark, data_dir)
    rows = history.days_between(clicks, first_day, last_day).select(*ROW_IDS, F.col("day").cast("int").alias("day"))
    activity = history.daily_key_activity(history.days_between(clicks, first_day - max(HISTORY_GAPS), last_day), K9)
    counts = history.history_counts_by_day(activity).where(F.col("day") >= first_day).checkpoint()
    out = history.attach_history_counts_shared(rows, counts, K9, HISTORY_GAPS, also_on=("day",))
    return out.select("instance_id", "day", *RAW_KEY_COLUMNS,
                      *history.history_count_columns(K9, HISTORY_GAPS, True, True, True))


def user_click_history_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target-day click: the user's neighbouring gaps, position, day count and history."""
    clicks = read_clicks_with_time(spark, data_dir)
    users = [["user_id"]]
    rows = target_day_rows(clicks, TARGET_DAY).select(
        "instance_id", "user_id", "item_id", "shop_id", "context_id", "context_timestamp")
    rows = sequence.add_sequence_features_skew_safe(
        rows, users, ["context_timestamp", "instance_id", "item_id", "shop_id", "context_id"],
        sequence.ALL_FEATURES)
    activity = history.daily_key_activity(
        history.days_between(clicks, TARGET_DAY - max(HISTORY_GAPS), TARGET_DAY - 1), users)
    counts = history.history_counts(activity, TARGET_DAY, HISTORY_GAPS)
    out = history.attach_history_counts_shared(rows, counts, users, HISTORY_GAPS)
    return out.select("instance_id", "user_id", "user_id_prevQuery", "user_id_nextQuery",
                      "user_id_by_context_timestamp_cumcount", "user_idcount",
                      "user_id_2_query", "user_id_2_conver", "user_id_7_query", "user_id_7_conver")


# ---- group and history statistics -----------------------------------------

def _decoded(df: DataFrame) -> DataFrame:
    return nan_to_null(decode_levels(df), DOUBLE_COLUMNS)


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items, shops and brands of each click's user on the target day."""
    d = _day7(spark, data_dir).select("instance_id", "user_id", "item_id", "shop_id", "item_brand_id")
    out = groups.add_group_count_distinct(d, DISTINCT_PAIRS)
    return out.select("instance_id", "user_id", *[groups.countuniq_name([k], c) for k, c in DISTINCT_PAIRS])


def approx_group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct items, shops and brands per user on the target day."""
    d = _day7(spark, data_dir).select("instance_id", "user_id", "item_id", "shop_id", "item_brand_id")
    out = groups.add_group_count_distinct(d, DISTINCT_PAIRS, approx=True)
    return out.select("instance_id", "user_id", *[groups.countuniq_name([k], c) for k, c in DISTINCT_PAIRS])


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-day means of 19 attributes per user, item, shop or brand."""
    d = _decoded(_day7(spark, data_dir))
    out = groups.add_group_mean(d, STAT_PAIRS)
    return out.select(*ROW_IDS, *[groups.mean_name([k], a) for k, a in STAT_PAIRS])


def group_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-day sample variances of 19 attributes per user, item, shop or brand."""
    d = _decoded(_day7(spark, data_dir))
    out = groups.add_group_variance(d, STAT_PAIRS)
    return out.select(*ROW_IDS, *[groups.var_name([k], a) for k, a in STAT_PAIRS])


def _history_stats(spark, data_dir, means, variances, distinct, approx=False, gap=7):
    clicks = _decoded(read_clicks_with_time(spark, data_dir))
    rows = target_day_rows(clicks, TARGET_DAY).select(*ROW_IDS)
    hist = history.history_slice(clicks, TARGET_DAY, gap)
    return history.attach_history_stats(rows, hist, gap, means, variances, distinct, approx=approx)


def _stat_names(means, variances, distinct, gap=7):
    return ([history.history_mean_name(k, a, gap) for k, a in means]
            + [history.history_var_name(k, a, gap) for k, a in variances]
            + [history.history_uniq_name(k, c, gap) for k, c in distinct])


def history_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day history means of 19 attributes per user, item, shop or brand."""
    out = _history_stats(spark, data_dir, STAT_PAIRS, [], [])
    return out.select(*ROW_IDS, *_stat_names(STAT_PAIRS, [], []))


def history_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day history sample variances of 19 attributes per user, item, shop or brand."""
    out = _history_stats(spark, data_dir, [], STAT_PAIRS, [])
    return out.select(*ROW_IDS, *_stat_names([], STAT_PAIRS, []))


def history_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items, shops and brands of each click's user over the previous 7 days."""
    out = _history_stats(spark, data_dir, [], [], DISTINCT_PAIRS)
    return out.select(*ROW_IDS, *_stat_names([], [], DISTINCT_PAIRS))


def approx_history_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 7-day distinct items, shops and brands per user."""
    out = _history_stats(spark, data_dir, [], [], DISTINCT_PAIRS, approx=True)
    return out.select("instance_id", "user_id", *_stat_names([], [], DISTINCT_PAIRS))


def history_stats_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 history statistics: 19 means, 19 variances and 3 distinct counts."""
    out = _history_stats(spark, data_dir, STAT_PAIRS, STAT_PAIRS, DISTINCT_PAIRS)
    return out.select(*ROW_IDS, *_stat_names(STAT_PAIRS, STAT_PAIRS, DISTINCT_PAIRS))


def history_stats_by_day(spark: SparkSession, data_dir: str, first_day: int = 0, last_day: int = TARGET_DAY,
                         gap: int = 7) -> DataFrame:
    """The 41 history statistics of every click from ``first_day`` to ``last_day``, each for its own day.

    One stored table of daily statistics serves all days. Distinct counts are estimates, exact for small ones.
    """
    clicks = _decoded(read_clicks_with_time(spark, data_dir))
    rows = history.days_between(clicks, first_day, last_day).select(
        "instance_id", F.col("day").cast("int").alias("day"), *RAW_KEY_COLUMNS)
    daily = stored(daily_key_stats(history.days_between(clicks, first_day - gap, last_day)), "daily_key_stats")
    out = attach_stats_before(rows, daily, gap)
    return out.select(*rows.columns, *_stat_names(STAT_PAIRS, STAT_PAIRS, DISTINCT_PAIRS, gap))


# ---- stored tables: prepared clicks, row keys ------------------------------

def prepare_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the three logs and store the result partitioned by day; returns the stored table."""
    from clicklens.plans.prepare import prepare_clicks as prepare, read_prepared, write_prepared
    from clicklens.session import join_path, new_run_dir
    path = join_path(new_run_dir(spark, "prepare_clicks"), "prepared")
    write_prepared(prepare(read_click_logs(spark, data_dir)), path)
    return read_prepared(spark, path)


def reload_prepared_day(spark: SparkSession, data_dir: str, day: int = TARGET_DAY) -> DataFrame:
    """Store the prepared table, then read back one day's partition only."""
    from clicklens.plans.prepare import prepare_clicks as prepare, read_prepared, write_prepared
    from clicklens.session import join_path, new_run_dir
    path = join_path(new_run_dir(spark, "reload_prepared_day"), "prepared")
    write_prepared(prepare(read_click_logs(spark, data_dir)), path)
    return read_prepared(spark, path, day=day)


def assign_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every unioned click a unique row key and store it, so keys never change."""
    from clicklens.operators.rowkey import with_stored_row_key
    from clicklens.session import new_run_dir
    keyed = with_stored_row_key(read_click_logs(spark, data_dir), new_run_dir(spark, "assign_row_key"))
    return keyed.select("row_key", "instance_id", "context_timestamp")


def duplicate_click_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click ids found on more than one row, with copy and distinct-version counts."""
    from clicklens.operators.duplicates import duplicate_ids
    return duplicate_ids(read_click_logs(spark, data_dir))


# ---- scores -----------------------------------------------------------------

def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested id with its score from each earlier run (NULL when unscored)."""
    from clicklens.operators.scoring import align_scores as align
    return align(read_table(spark, data_dir, "submission_ids"), read_table(spark, data_dir, "past_scores"))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of each earlier run's scores against the training labels."""
    from clicklens.operators.scoring import log_loss_by_run
    return log_loss_by_run(read_table(spark, data_dir, "past_scores"),
                           read_table(spark, data_dir, "train_log").select("instance_id", "is_trade"))


def submission_file(spark: SparkSession, data_dir: str, run_id: str = "gbt_tuned_v2") -> DataFrame:
    """Write one earlier run's score file for the requested ids, in request order."""
    from clicklens.operators.scoring import scores_for_requests, write_score_file
    from clicklens.session import join_path, new_run_dir
    scores = read_table(spark, data_dir, "past_scores").where(F.col("run_id") == run_id)
    out = scores_for_requests(read_table(spark, data_dir, "submission_ids"), scores)
    write_score_file(out, join_path(new_run_dir(spark, "submission_file"), "scores"))
    return out


def blend_model_runs(spark: SparkSession, data_dir: str, first: str = "gbt_baseline",
                     second: str = "gbt_tuned_v2") -> DataFrame:
    """Scores of the requested ids by the blend of two earlier runs that fits the labels best, also as a score file.

    The losses of all weights are stored beside the file: weight 1 is the first run alone, 0 the second.
    """
    from clicklens.operators import scoring
    from clicklens.session import join_path, new_run_dir
    folder = new_run_dir(spark, "blend_model_runs")
    scores = scoring.scores_of_two_runs(read_table(spark, data_dir, "past_scores"), first, second)
    labels = read_table(spark, data_dir, "train_log").select("instance_id", "is_trade")
    scoring.blend_losses(scores, labels).write.parquet(join_path(folder, "losses"))
    best = spark.read.parquet(join_path(folder, "losses")).orderBy("log_loss", "weight").first()
    weight = F.lit(best.weight if best else 0.0)
    blended = scores.select("instance_id", scoring.blend(weight).alias("predicted_score"))
    out = scoring.scores_for_requests(read_table(spark, data_dir, "submission_ids"), blended)
    scoring.write_score_file(out, join_path(folder, "scores"))
    return out.withColumn("weight", weight)


# ---- feature table checks --------------------------------------------------

def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 77 model feature columns of the target-day feature table of these logs.

    The table is built without rows, as only its schema is asked for.
    """
    from clicklens.plans.features import build_feature_table, feature_columns as names
    from clicklens.plans.prepare import prepare_clicks as prepare
    no_clicks = spark.createDataFrame([], read_click_logs(spark, data_dir).schema)
    ft = build_feature_table(prepare(no_clicks))
    return spark.createDataFrame([(n,) for n in names(ft)], "feature string")


def feature_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum of every engineered feature of the target-day feature table, taken while the table is stored."""
    from clicklens.plans.conversion import feature_table_of
    from clicklens.plans.features import engineered_feature_names
    from clicklens.session import new_run_dir
    maxima = Observation()
    feature_table_of(read_click_logs(spark, data_dir), new_run_dir(spark, "feature_max"), maxima=maxima)
    found = maxima.get
    return spark.createDataFrame([(n, found[n]) for n in engineered_feature_names()],
                                 "feature string, max_value double")
