"""A click table that takes in text deliveries, each once, and scores that follow it.

The table is kept in versions. A delivery is a text file: labelled ones restate or add training clicks, others add
clicks to be scored. Taking in deliveries writes what they add and then a new version, the list of all parts so far.
So a stopped run leaves the last version as it was, deliveries that a version already has are left out, and a small
delivery writes little, however large the table is. Which clicks still count is found when the table is read.

The table also keeps the daily clicks and purchases of every key. A delivery adds the changes by the clicks that it
adds and replaces, so the other clicks are not counted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import with_day_hour
from clicklens.operators.history import daily_key_activity
from clicklens.operators.membership import mark_possible, without_keys
from clicklens.operators.scoring import write_score_file
from clicklens.plans import model as M
from clicklens.plans.conversion import JOB_PARAMS, curve_frame, feature_table_of
from clicklens.plans.features import feature_columns
from clicklens.schema import K9, LOG_COLUMN_NAMES, RAW_KEY_COLUMNS, key_set_label
from clicklens.session import input_state, join_path, new_run_dir, path_exists, read_text_file, write_text_file
from clicklens.sources.logs import SCORING_LOGS, TRAIN_LOG, conform_log, read_table, union_logs
from clicklens.sources.text_log import classify_lines

#: Where a click came from: its delivery and line (NULL: the first logs), and whether it is a training click.
ORIGIN = ["file_name", "line_no", "is_training"]
#: The place of a delivered line, by which later ones replace earlier ones.
PLACE, PLACE_TYPE = ["file_name", "line_no"], "struct<file_name: string, line_no: bigint>"


def known_activity(clicks: DataFrame) -> DataFrame:
    """Daily clicks and purchases per key of every key set, of the clicks whose day and keys are known."""
    known = F.col("day").isNotNull()
    for key in RAW_KEY_COLUMNS:
        known = known & (F.col(key).isNotNull() | ~F.col("key_set").isin([key_set_label(ks) for ks in K9 if key in ks]))
    return daily_key_activity(with_day_hour(clicks), K9).where(known)


def summed_activity(activity: DataFrame) -> DataFrame:
    """One row for each key and day, of activity and changes to it."""
    return (activity.groupBy("key_set", *RAW_KEY_COLUMNS, "day")
            .agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")))


def activity_changes(added: DataFrame, replaced: DataFrame) -> DataFrame:
    """What clicks that were added and others that were taken away change in the daily activity."""
    less = known_activity(replaced).withColumns({n: -F.col(n) for n in ("clicks", "conversions")})
    return summed_activity(known_activity(added).unionByName(less)).where("clicks <> 0 or conversions <> 0")


def changed_activity(activity: DataFrame, changes: DataFrame) -> DataFrame:
    """``activity`` after ``changes``; keys and days left without clicks have no row.

    Only rows that the changes may concern are shuffled.
    """
    key = F.xxhash64("key_set", *RAW_KEY_COLUMNS, "day")
    marked = mark_possible(activity, key, changes.select(key.alias("key")))
    summed = summed_activity(marked.where("possible").drop("possible").unionByName(changes)).where("clicks > 0")
    return marked.where("not possible").drop("possible").unionByName(summed)


class ClickTable:
    """The current version of the clicks in ``folder``, and how it takes in deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _versions(self) -> list[str]:
        """The pointer files of all versions, the latest last."""
        path = join_path(self.folder, "versions")
        return [f[0] for f in input_state(self.spark, path)] if path_exists(self.spark, path) else []

    @property
    def version(self) -> int | None:
        """The number of the current version; None before :meth:`start`."""
        return len(self._versions()) - 1 if self._versions() else None

    def _parts(self) -> list[str]:
        """The folders of the first logs and of all deliveries since."""
        versions = self._versions()
        return read_text_file(self.spark, versions[-1]).splitlines() if versions else []

    def _stored(self, part: str) -> DataFrame:
        return self.spark.read.parquet(*(join_path(folder, part) for folder in self._parts()))

    def _commit(self, attempt: str) -> None:
        """Make what was written to ``attempt`` count."""
        path = join_path(self.folder, "versions", f"{len(self._versions()):09d}")
        write_text_file(self.spark, path, "\n".join([*self._parts(), attempt]))

    def _attempt(self) -> str:
        """A new folder; it only counts once a version names it."""
        return join_path(self.folder, "data", uuid.uuid4().hex)

    def start(self, training: DataFrame, scoring: DataFrame) -> None:
        """Store the first logs as version 0."""
        kinds = [(training, True), (scoring, False)]
        rows = [conform_log(log).select("*", F.lit(None).cast("string").alias("file_name"),
                                        F.lit(None).cast("long").alias("line_no"), F.lit(k).alias("is_training"),
                                        F.lit(None).cast(PLACE_TYPE).alias("had"))
                for log, k in kinds]
        clicks, attempt = rows[0].unionByName(rows[1]), self._attempt()
        clicks.write.parquet(join_path(attempt, "clicks"))
        self.spark.createDataFrame([], "file_name string").write.parquet(join_path(attempt, "deliveries"))
        known_activity(clicks).write.parquet(join_path(attempt, "activity"))
        self._commit(attempt)

    def _first_and_delivered(self) -> tuple[DataFrame, DataFrame]:
        """All stored clicks, also those that were replaced: of the first logs, and of deliveries."""
        clicks = self._stored("clicks")
        return clicks.where("file_name is null"), clicks.where("file_name is not null")

    def read(self) -> DataFrame:
        """All current clicks: the log columns and ``ORIGIN``."""
        first, delivered = (clicks.select(*LOG_COLUMN_NAMES, *ORIGIN) for clicks in self._first_and_delivered())
        restated = delivered.where("is_training")
        latest = (restated.groupBy("instance_id").agg(F.max_by(F.struct(*restated.columns), F.struct(*PLACE)).alias("latest"))
                  .select("latest.*"))
        kept = without_keys(first.where("is_training"), "instance_id", restated.select("instance_id").distinct())
        return (kept.unionByName(latest).unionByName(first.where("not is_training"))
                .unionByName(delivered.where("not is_training")))

    def training_log(self) -> DataFrame:
        return self.read().where("is_training").select(LOG_COLUMN_NAMES)

    def deliveries(self) -> DataFrame:
        """``file_name`` of every delivery that the current version has."""
        return self._stored("deliveries")

    def daily_activity(self) -> DataFrame:
        """Daily clicks and purchases per key of every key set, of all current clicks."""
        first, *later = (join_path(folder, "activity") for folder in self._parts())
        activity = self.spark.read.parquet(first)
        return changed_activity(activity, summed_activity(self.spark.read.parquet(*later))) if later else activity

    def take_in(self, lines: DataFrame) -> DataFrame:
        """Apply the deliveries in ``lines`` that are new; returns their lines that cannot be read.

        Of all labelled lines with one click id, the one of the greatest file name and line number counts, in
        whatever order deliveries arrive. It replaces the training clicks of that id.
        """
        attempt = self._attempt()
        new = lines.join(self.deliveries(), "file_name", "left_anti")
        classified_path = join_path(attempt, "lines")
        (classify_lines(new).withColumn("is_training", F.array_contains("header", "is_trade")).drop("header", "fields")
         .write.parquet(classified_path))
        lines_read = self.spark.read.parquet(classified_path)
        valid = lines_read.where("is_valid").select(*LOG_COLUMN_NAMES, *ORIGIN)
        restated = (valid.where("is_training").groupBy("instance_id")
                    .agg(F.max_by(F.struct(*LOG_COLUMN_NAMES, *ORIGIN), F.struct(*PLACE)).alias("new")))
        first, delivered = self._first_and_delivered()
        delivered = delivered.where("is_training")
        # a line that arrived earlier but comes later in order stays
        winners = (restated.join(delivered.groupBy("instance_id").agg(F.max(F.struct(*PLACE)).alias("had")), "instance_id", "left")
                   .where("had is null or had < struct(new.file_name, new.line_no)").select("new.*", "had"))
        further = valid.where("not is_training").withColumn("had", F.lit(None).cast(PLACE_TYPE))
        clicks_path = join_path(attempt, "clicks")
        winners.unionByName(further).write.parquet(clicks_path)
        added = self.spark.read.parquet(clicks_path)

        # what a new line replaces: the line that counted before it, or else clicks of the first training log
        ids = added.where("is_training").select("instance_id", "had")
        replaced = (first.where("is_training").join(ids.where("had is null"), "instance_id", "left_semi")
                    .unionByName(delivered.withColumn("_place", F.struct(*PLACE))
                                 .join(ids.where("had is not null").select("instance_id", F.col("had").alias("_place")),
                                       ["instance_id", "_place"], "left_semi").select(*delivered.columns)))
        activity_changes(added, replaced).write.parquet(join_path(attempt, "activity"))
        new.select("file_name").distinct().write.parquet(join_path(attempt, "deliveries"))
        self._commit(attempt)
        return lines_read.where("not is_valid").select("file_name", "line_no", "reason", "line")


def rescore(table: ClickTable, folder: str, params: M.BoostingParams = JOB_PARAMS) -> DataFrame:
    """Fit the model on the table's current clicks and score those of the target day that have no label."""
    spark = table.spark
    features = feature_table_of(table.read().select(LOG_COLUMN_NAMES), folder)
    names = feature_columns(features)
    final = M.train_final(features, names, params)
    final.model.save(join_path(folder, "model"))
    curve_frame(spark, final.holdout.curve).write.parquet(join_path(folder, "loss_curve"))
    path = join_path(folder, "scores")
    M.score_unlabelled(final.model, features, names).write.parquet(path)
    scores = spark.read.parquet(path)
    write_score_file(scores, join_path(folder, "score_file"), order="instance_id")
    return scores


def click_table_of(spark: SparkSession, data_dir: str, folder: str) -> ClickTable:
    """A new click table in ``folder`` with the three logs of ``data_dir``."""
    table = ClickTable(spark, folder)
    table.start(read_table(spark, data_dir, TRAIN_LOG), union_logs([read_table(spark, data_dir, n) for n in SCORING_LOGS]))
    return table


def refresh_scores_with_deliveries(spark: SparkSession, data_dir: str, params: M.BoostingParams = JOB_PARAMS) -> DataFrame:
    """Take in the text deliveries and rescore: corrected and added clicks, new features, a refitted model."""
    folder = new_run_dir(spark, "refresh_scores")
    table = click_table_of(spark, data_dir, join_path(folder, "clicks"))
    bad = table.take_in(read_table(spark, data_dir, "log_lines"))
    bad.write.parquet(join_path(folder, "quarantine"))
    return rescore(table, folder, params)


def refresh_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks and purchases per key, kept correct as one text delivery after another adds and restates clicks."""
    folder = new_run_dir(spark, "refresh_activity")
    table = click_table_of(spark, data_dir, join_path(folder, "clicks"))
    lines = read_table(spark, data_dir, "log_lines")
    for (name,) in sorted(lines.select("file_name").where("file_name is not null").distinct().collect()):
        bad = table.take_in(lines.where(F.col("file_name") == name))
        bad.write.mode("append").parquet(join_path(folder, "quarantine"))
    return table.daily_activity()
