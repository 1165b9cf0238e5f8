"""Jobs over raw text deliveries of click logs.

Deliveries arrive as text lines (``log_lines``: file name, line number, line).
These jobs parse them, set aside lines that cannot be read, prepare them like
the logs, and merge labelled corrections into the training log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.membership import without_keys
from clicklens.plans.prepare import prepare_clicks, read_prepared, write_prepared
from clicklens.schema import LOG_COLUMN_NAMES
from clicklens.session import join_path, new_run_dir
from clicklens.sources.logs import conform_log, read_table
from clicklens.sources.text_log import (
    classify_lines, parse_click_lines, quarantined_lines, read_text_deliveries, write_text_deliveries,
)


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivery lines as typed clicks, keyed by file name and line number."""
    return parse_click_lines(read_table(spark, data_dir, "log_lines"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lines that cannot be read as clicks, with the reason."""
    q = quarantined_lines(read_table(spark, data_dir, "log_lines"))
    return q.select("instance_id", "file_name", "line_no", "reason")


def prepare_deliveries(lines: DataFrame, folder: str) -> DataFrame:
    """Parse, quarantine and prepare delivery lines; store everything under ``folder``.

    The classified lines are stored once (valid rows and quarantined lines),
    which cuts the lineage before the id dictionaries are fitted. Returns the
    stored prepared table (read back), with ``file_name`` and ``line_no`` after
    the prepared columns. Id codes are fitted on the valid delivery lines only.
    """
    spark = lines.sparkSession
    classified_path = join_path(folder, "classified")
    classify_lines(lines).drop("header", "fields").write.mode("errorifexists").parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    classified.where(~F.col("is_valid")).select("file_name", "line_no", "reason", "line") \
        .write.mode("errorifexists").parquet(join_path(folder, "quarantine"))
    valid = classified.where("is_valid").select("file_name", "line_no", *LOG_COLUMN_NAMES)
    prepared = prepare_clicks(valid, keep_columns=["file_name", "line_no"])
    path = join_path(folder, "prepared")
    write_prepared(prepared, path)
    return read_prepared(spark, path)


def prepare_clicks_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared clicks of the text deliveries, stored partitioned by day."""
    lines = read_table(spark, data_dir, "log_lines")
    return prepare_deliveries(lines, new_run_dir(spark, "prepare_clicks_from_lines"))


def merge_corrections(train: DataFrame, lines: DataFrame) -> DataFrame:
    """Training log with labelled delivery lines merged in by ``instance_id``.

    Only valid lines of files whose header has ``is_trade`` count. Per id, the
    line with the greatest ``(file_name, line_no)`` wins; it replaces every
    training row with that id, and ids new to the log are added. The winner is
    picked with ``max_by`` (partially aggregated), so an id restated many times
    is reduced on the map side. Of the training log, only rows that may be
    restated are shuffled. Merging the result again changes nothing.
    """
    classified = classify_lines(lines).where(F.col("is_valid") & F.array_contains("header", "is_trade"))
    packed = F.struct(*[F.col(c) for c in LOG_COLUMN_NAMES])
    winners = classified.groupBy("instance_id").agg(
        F.max_by(packed, F.struct("file_name", "line_no")).alias("w")).select("w.*")
    kept = without_keys(conform_log(train), "instance_id", classified.select("instance_id").distinct())
    return kept.select(LOG_COLUMN_NAMES).unionByName(winners.select(LOG_COLUMN_NAMES))


def upsert_log_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge labelled deliveries into the training log and store the merged table."""
    merged = merge_corrections(read_table(spark, data_dir, "train_log"), read_table(spark, data_dir, "log_lines"))
    path = join_path(new_run_dir(spark, "upsert_log_corrections"), "train_log")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(LOG_COLUMN_NAMES)


def clicks_of_text_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Typed clicks of all text files below ``path``; lines that cannot be read are kept in ``folder``.

    The files may be read in any number of parts: a line is known by its file and number.
    """
    classified_path = join_path(folder, "classified")
    classify_lines(read_text_deliveries(spark, path)).drop("header", "fields") \
        .write.mode("errorifexists").parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    classified.where(~F.col("is_valid")).select("file_name", "line_no", "reason", "line") \
        .write.mode("errorifexists").parquet(join_path(folder, "quarantine"))
    return classified.where("is_valid").select("file_name", *LOG_COLUMN_NAMES)


def clicks_from_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery lines as text files, one per delivery, and read the clicks from the files alone."""
    folder = new_run_dir(spark, "clicks_from_text_files")
    files = join_path(folder, "files")
    write_text_deliveries(read_table(spark, data_dir, "log_lines"), files)
    return clicks_of_text_files(spark, files, folder)
