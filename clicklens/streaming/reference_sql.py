"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A streaming job's final result, once the whole input has arrived, equals a
batch query over the complete tables; these queries state it.
"""

from __future__ import annotations

from clicklens.plans import reference_sql as batch_sql
from clicklens.schema import K9, RAW_KEY_COLUMNS, key_set_label

_TRAIN_CLICKS = """
train AS (
  SELECT *, row_number() OVER () AS _rid,
         CAST(floor((context_timestamp + 28800) / 86400) AS INTEGER) - 20178 AS day,
         CAST(floor(((context_timestamp + 28800) % 86400) / 3600) AS INTEGER) AS hour
  FROM train_log)"""

STREAM_KEY_DAY_COUNTERS_SQL = "WITH " + _TRAIN_CLICKS + "\n" + "\nUNION ALL\n".join(
    "SELECT '{label}' AS key_set, {cols}, day, count(*) AS clicks, "
    "CAST(sum(coalesce(is_trade, 0)) AS BIGINT) AS conversions FROM train GROUP BY {grp}, day".format(
        label=key_set_label(ks),
        cols=", ".join(k if k in ks else f"CAST(NULL AS BIGINT) AS {k}" for k in RAW_KEY_COLUMNS),
        grp=", ".join(ks))
    for ks in K9)

STREAM_HOURLY_SHOP_ACTIVITY_SQL = "WITH " + _TRAIN_CLICKS + """
SELECT shop_id, day, hour, count(*) AS clicks, CAST(sum(coalesce(is_trade, 0)) AS BIGINT) AS conversions
FROM train GROUP BY shop_id, day, hour"""

STREAM_USER_GAPS_SQL = "WITH " + _TRAIN_CLICKS + """
SELECT instance_id, user_id, day,
       CAST(context_timestamp - (lag(context_timestamp) OVER w) AS BIGINT) AS user_id_prevQuery,
       CAST((row_number() OVER w) - 1 AS BIGINT) AS user_id_by_context_timestamp_cumcount
FROM train
WINDOW w AS (PARTITION BY user_id, day
             ORDER BY context_timestamp, instance_id, item_id, shop_id, item_brand_id, context_id, _rid)"""

STREAM_TARGET_DAY_SEQUENCE_SQL = """
WITH scoring AS (
  SELECT *, row_number() OVER () AS _rid FROM (
    SELECT * FROM test_log_a UNION ALL BY NAME SELECT * FROM test_log_b))
SELECT instance_id, user_id,
       CAST(context_timestamp - (lag(context_timestamp) OVER w) AS BIGINT) AS user_id_prevQuery,
       CAST((row_number() OVER w) - 1 AS BIGINT) AS user_id_by_context_timestamp_cumcount,
       count(*) OVER (PARTITION BY user_id) AS user_idcount
FROM scoring
WINDOW w AS (PARTITION BY user_id
             ORDER BY context_timestamp, instance_id, item_id, shop_id, item_brand_id, context_id, _rid)"""

STREAM_ATTACH_HISTORY_SQL = batch_sql._history_sql(True, True, True).replace(
    "FROM (SELECT * FROM clicks WHERE day = 7) t",
    "FROM (SELECT * FROM test_log_a UNION ALL BY NAME SELECT * FROM test_log_b) t")

INGEST_LOG_LINES_RESTARTABLE_SQL = batch_sql.PARSE_CLICK_LOG_LINES_SQL
