"""Structured Streaming jobs over the click logs and text deliveries.

Every job reads its tables as a file stream, runs until the available input is
consumed (``availableNow``), and keeps its progress in a checkpoint folder, so
a stopped job resumes where it left off. Streams that only append rows write
Parquet files, each batch once. Others, which update totals or write several
tables per batch, go through :class:`~clicklens.streaming.sink.CommittedBatchSink`.
The job functions return the final result as a batch DataFrame.

Patterns used:

* running counters: a streaming aggregation in update mode; the sink keeps
  each batch's updated totals and the final view takes each key's latest;
* closed hours: an event-time window with a watermark in append mode, so an
  hour is emitted once, after its lateness allowance, and later rows are dropped;
* history lookups: a stream-static join against counts of earlier days;
* order-dependent features (gaps, positions): each batch appends its rows and
  recomputes the features of only the groups it touched, so a late row also
  corrects the rows after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import day_index, local_hour, with_day_hour
from clicklens.operators import history, sequence
from clicklens.schema import HISTORY_GAPS, K9, LOG_COLUMN_NAMES, LOG_SCHEMA, RAW_KEY_COLUMNS, TARGET_DAY, key_set_label
from clicklens.session import job_dir, join_path, new_run_dir
from clicklens.sources.logs import conform_log, read_click_logs, read_table
from clicklens.sources.text_log import certain_headers, classify_lines, file_headers, split_fields
from clicklens.streaming.sink import CommittedBatchSink


#: Files that a batch takes at most: with 128 MB each, 128 GB.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of table ``name`` (``{data_dir}/{name}.parquet``), so many in each batch."""
    schema = read_table(spark, data_dir, name).schema
    # A one-character class makes the path a glob that matches exactly this file or folder.
    pattern = join_path(data_dir, f"{name}.parque[t]")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(pattern))


def click_stream(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> DataFrame:
    """Several click logs as one stream of conformed clicks with ``day`` and ``hour``."""
    streams = [conform_log(table_stream(spark, data_dir, n)) for n in names]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return with_day_hour(out)


def run_until_caught_up(df: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append", name: str | None = None) -> None:
    """Process all available input with ``foreachBatch`` and wait for the query to finish."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def appended_rows(df: DataFrame, folder: str) -> DataFrame:
    """Append what the stream ``df`` has not yet written to the Parquet table in ``folder``; return the whole table."""
    path = join_path(folder, "rows")
    (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", join_path(folder, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's values from the latest batch that updated it."""
    packed = F.struct(*[F.col(v) for v in values])
    return updates.groupBy(*keys).agg(F.max_by(packed, F.col("batch_id")).alias("_v")) \
        .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# ---- running counters ------------------------------------------------------

def key_day_counter_stream(clicks: DataFrame, key_sets: list[list[str]] | None = None) -> DataFrame:
    """Streaming daily clicks and purchases per key of every key set (update mode)."""
    key_sets = [list(k) for k in (key_sets or K9)]
    expanded = clicks.select(F.explode(F.array(*[
        F.struct(F.lit(key_set_label(ks)).alias("key_set"),
                 *[(F.col(k) if k in ks else F.lit(None).cast("long")).alias(k) for k in RAW_KEY_COLUMNS])
        for ks in key_sets])).alias("k"), "day", "is_trade")
    return expanded.groupBy("k.key_set", *[f"k.{k}" for k in RAW_KEY_COLUMNS], "day").agg(
        F.count(F.lit(1)).cast("long").alias("clicks"),
        F.sum(F.coalesce(F.col("is_trade").cast("long"), F.lit(0))).cast("long").alias("conversions"))


def running_counters(spark: SparkSession, stream: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Run an update-mode counting stream into ``folder``; return each key's latest totals.

    Progress and aggregation state live in ``folder``'s checkpoint, so calling
    this again with the same folder after a stop continues from there: rows
    already counted are neither lost nor counted twice.
    """
    sink = CommittedBatchSink(spark, join_path(folder, "updates"))
    run_until_caught_up(stream, sink.write, join_path(folder, "checkpoint"), "update")
    return latest_per_key(sink.read(), keys, ["clicks", "conversions"])


def stream_key_day_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily click and purchase counters per K9 key, kept as the training log streams in."""
    folder = job_dir(spark, "stream_key_day_counters", data_dir, "train_log")
    stream = key_day_counter_stream(click_stream(spark, data_dir, ("train_log",)))
    out = running_counters(spark, stream, ["key_set", *RAW_KEY_COLUMNS, "day"], folder)
    return out.select("key_set", *RAW_KEY_COLUMNS, F.col("day").cast("int"), "clicks", "conversions")


def stream_hourly_shop_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly clicks and purchases per shop in local time, kept as the training log streams in."""
    folder = new_run_dir(spark, "stream_hourly_shop_activity")
    clicks = click_stream(spark, data_dir, ("train_log",))
    stream = clicks.groupBy("shop_id", "day", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("clicks"),
        F.sum(F.coalesce(F.col("is_trade").cast("long"), F.lit(0))).cast("long").alias("conversions"))
    out = running_counters(spark, stream, ["shop_id", "day", "hour"], folder)
    return out.select("shop_id", F.col("day").cast("int"), F.col("hour").cast("int"), "clicks", "conversions")


def closed_hours(clicks: DataFrame, lateness: str) -> DataFrame:
    """Hourly clicks and purchases per shop of a click stream; each hour closes after ``lateness``.

    Rows that arrive after their hour has closed are dropped, and an hour still
    open when the input ends is not emitted. Hours are whole hours, so local and
    UTC hour boundaries coincide.
    """
    windowed = (clicks.withColumn("event_time", F.timestamp_seconds("context_timestamp"))
                .withWatermark("event_time", lateness)
                .groupBy(F.window("event_time", "1 hour").alias("w"), "shop_id")
                .agg(F.count(F.lit(1)).cast("long").alias("clicks"),
                     F.sum(F.coalesce(F.col("is_trade").cast("long"), F.lit(0))).cast("long").alias("conversions")))
    start = F.unix_seconds(F.col("w.start"))
    return windowed.select("shop_id", day_index(start).alias("day"), local_hour(start).alias("hour"),
                           "clicks", "conversions")


def stream_watermarked_hourly_counts(spark: SparkSession, data_dir: str,
                                     lateness: str = "2 hours") -> DataFrame:
    """Hourly clicks and purchases per shop as the training log streams in, without hours that are still open."""
    return appended_rows(closed_hours(click_stream(spark, data_dir, ("train_log",)), lateness),
                         new_run_dir(spark, "stream_watermarked_hourly_counts"))


# ---- history lookups -------------------------------------------------------

def stream_attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 36 history counts attached to target-afternoon clicks as the scoring logs stream in."""
    clicks = with_day_hour(read_click_logs(spark, data_dir))
    activity = history.daily_key_activity(
        history.days_between(clicks, TARGET_DAY - max(HISTORY_GAPS), TARGET_DAY - 1), K9)
    # The static side is read by every micro-batch and every key set: materialise it once.
    counts = history.history_counts(activity, TARGET_DAY, HISTORY_GAPS).checkpoint()
    stream = click_stream(spark, data_dir, ("test_log_a", "test_log_b")) \
        .select("instance_id", *RAW_KEY_COLUMNS)
    attached = history.attach_history_counts(stream, counts, K9, HISTORY_GAPS)
    cols = history.history_count_columns(K9, HISTORY_GAPS, True, True, True)
    return appended_rows(attached.select("instance_id", *RAW_KEY_COLUMNS, *cols),
                         new_run_dir(spark, "stream_attach_history"))


# ---- order-dependent features recomputed for touched groups -----------------

GROUP_BUCKETS = 64


def _regroup_features(spark: SparkSession, stream: DataFrame, folder: str, group: list[str],
                      compute: Callable[[DataFrame], DataFrame], buckets: int = GROUP_BUCKETS) -> DataFrame:
    """Append each batch's rows; recompute ``compute`` for the groups the batch touched.

    Stored rows are partitioned by a hash bucket of the group key, so a batch
    reads back only the buckets it touched (at most ``buckets`` bucket ids reach
    the driver) and only batches up to its own. The final view holds, for every
    group, the rows written by the latest batch that touched it, so a late row's
    effect on later rows of its group is kept.
    """
    rows = CommittedBatchSink(spark, join_path(folder, "rows"), partition_by=["_bucket"])
    feats = CommittedBatchSink(spark, join_path(folder, "features"))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in group]), F.lit(buckets)).cast("int")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("_bucket", bucket)
        rows.write(keyed, batch_id)
        if feats.is_committed(batch_id):
            return
        touched_buckets = [r[0] for r in keyed.select("_bucket").distinct().collect()]
        seen = rows.read(upto=batch_id).where(F.col("_bucket").isin(touched_buckets)) \
            .drop("batch_id", "_bucket")
        touched = batch.select(*group).distinct()
        regrouped = seen.join(touched, group, "left_semi")
        feats.write(compute(regrouped), batch_id)

    run_until_caught_up(stream, on_batch, join_path(folder, "checkpoint"))
    written = feats.read()
    columns = [c for c in written.columns if c != "batch_id"]
    latest = written.groupBy(*group).agg(F.max("batch_id").alias("_latest"))
    return written.join(latest, group).where(F.col("batch_id") == F.col("_latest")).select(*columns)


def user_day_gaps(spark: SparkSession, clicks: DataFrame, folder: str) -> DataFrame:
    """Per (user, local day): seconds since the previous click and position, kept in ``folder``.

    ``clicks`` is a stream with the log columns and ``day``. A late click is
    placed by its time, and the clicks after it in its group are recomputed.
    """
    stream = clicks.select(
        "instance_id", "user_id", "item_id", "shop_id", "item_brand_id", "context_id", "context_timestamp", "day")

    def compute(rows: DataFrame) -> DataFrame:
        cols = sequence.sequence_columns([["user_id", "day"]], None, (sequence.PREV, sequence.CUMCOUNT))
        return rows.select("instance_id", "user_id", "day",
                           cols[sequence.prev_name(["user_id", "day"])].alias("user_id_prevQuery"),
                           cols[sequence.cumcount_name(["user_id", "day"])]
                           .alias("user_id_by_context_timestamp_cumcount"))

    out = _regroup_features(spark, stream, folder, ["user_id", "day"], compute)
    return out.select("instance_id", "user_id", F.col("day").cast("int"), "user_id_prevQuery",
                      "user_id_by_context_timestamp_cumcount")


def stream_user_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the user's previous click that local day, and position in the day."""
    folder = new_run_dir(spark, "stream_user_gaps")
    return user_day_gaps(spark, click_stream(spark, data_dir, ("train_log",)), folder)


def stream_target_day_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user over both scoring logs: previous gap, position and click count."""
    folder = new_run_dir(spark, "stream_target_day_sequence")
    stream = click_stream(spark, data_dir, ("test_log_a", "test_log_b")).select(
        "instance_id", "user_id", "item_id", "shop_id", "item_brand_id", "context_id", "context_timestamp")

    def compute(rows: DataFrame) -> DataFrame:
        cols = sequence.sequence_columns([["user_id"]], None,
                                         (sequence.PREV, sequence.CUMCOUNT, sequence.COUNT))
        return rows.select("instance_id", "user_id",
                           cols["user_id_prevQuery"].alias("user_id_prevQuery"),
                           cols["user_id_by_context_timestamp_cumcount"]
                           .alias("user_id_by_context_timestamp_cumcount"),
                           cols["user_idcount"].alias("user_idcount"))

    return _regroup_features(spark, stream, folder, ["user_id"], compute)


# ---- text deliveries ---------------------------------------------------------

PARSED_COLUMNS = ["file_name", "line_no", *LOG_COLUMN_NAMES]


def ingest_log_lines(spark: SparkSession, lines_stream: DataFrame, folder: str) -> DataFrame:
    """Parse streamed delivery lines into a click table that survives restarts.

    Each batch learns the headers of files it sees (kept with the earlier ones),
    parses the lines whose file header is known, quarantines invalid lines, and
    holds back lines of files whose header has not arrived yet; held-back lines
    are retried with the next batch. Returns the committed parsed rows.
    """
    headers = CommittedBatchSink(spark, join_path(folder, "headers"))
    parsed = CommittedBatchSink(spark, join_path(folder, "parsed"))
    quarantine = CommittedBatchSink(spark, join_path(folder, "quarantine"))
    pending = CommittedBatchSink(spark, join_path(folder, "pending"))
    header_schema = "file_name string, header array<string>, header_line_no long"
    line_schema = "file_name string, line_no long, line string"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if parsed.is_committed(batch_id):
            return
        held = pending.read(line_schema, upto=batch_id - 1).where(F.col("batch_id") == batch_id - 1) \
            .drop("batch_id")
        lines = batch.select("file_name", "line_no", "line").unionByName(held)
        known = headers.read(header_schema).drop("batch_id")
        candidates = certain_headers(split_fields(lines)).unionByName(known)
        current = file_headers(candidates.select(
            "file_name", F.col("header").alias("fields"), F.col("header_line_no").alias("line_no")))
        headers.write(current, batch_id)
        with_header = lines.join(current.select("file_name"), "file_name", "left_semi")
        without = lines.join(current.select("file_name"), "file_name", "left_anti")
        classified = classify_lines(with_header, current)
        quarantine.write(classified.where(~F.col("is_valid"))
                         .select("file_name", "line_no", "reason", "line"), batch_id)
        pending.write(without, batch_id)
        parsed.write(classified.where("is_valid").select(*PARSED_COLUMNS), batch_id)

    run_until_caught_up(lines_stream, on_batch, join_path(folder, "checkpoint"))
    empty = "file_name string, line_no long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    return parsed.read(empty).drop("batch_id")


def ingest_log_lines_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lines ingested into a parsed click table, exactly once across restarts."""
    folder = job_dir(spark, "ingest_log_lines_restartable", data_dir, "log_lines")
    return ingest_log_lines(spark, table_stream(spark, data_dir, "log_lines"), folder) \
        .select(*PARSED_COLUMNS)

