"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the raw tables registered as views under
their own names (``train_log``, ``test_log_a``, ``test_log_b``,
``submission_ids``, ``past_scores``). The tests run them in DuckDB and compare
the results with the Spark jobs. They are written for clarity, with global
windows and one join per feature, not for scale.
"""

from __future__ import annotations

from clicklens.schema import (
    DISTINCT_PAIRS, HISTORY_GAPS, K5, K9, LOG_COLUMN_NAMES, STAT_PAIRS, key_name, key_set_label,
)

# Clicks of all three logs with the local day index and hour (UTC+8, day 0 = 2025-03-31).
# ``_rid`` numbers the rows once, so exact repeats are ordered the same way in every window.
CLICKS_CTE = """
logs AS (
  SELECT * FROM train_log
  UNION ALL BY NAME SELECT * FROM test_log_a
  UNION ALL BY NAME SELECT * FROM test_log_b),
clicks AS (
  SELECT *, row_number() OVER () AS _rid,
         CAST(floor((context_timestamp + 28800) / 86400) AS INTEGER) - 20178 AS day,
         CAST(floor(((context_timestamp + 28800) % 86400) / 3600) AS INTEGER) AS hour
  FROM logs)"""

_ROW_IDS = "instance_id, user_id, item_id, shop_id, item_brand_id"
_ORDER = "context_timestamp, instance_id, item_id, shop_id, item_brand_id, context_id, _rid"


def _decode(c: str) -> str:
    return (f"CASE WHEN {c} = -1 THEN -1 WHEN length(CAST({c} AS VARCHAR)) >= 3 "
            f"THEN TRY_CAST(substr(CAST({c} AS VARCHAR), 3) AS INTEGER) END")


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_LEVELS = ["user_age_level", "user_occupation_id", "user_star_level", "context_page_id", "shop_star_level"]
_DOUBLES = ["shop_review_positive_rate", "shop_score_service", "shop_score_delivery", "shop_score_description"]

# Clicks with decoded level codes and NaN scores as NULL.
DECODED_CTE = CLICKS_CTE + """,
decoded AS (
  SELECT * REPLACE (""" + ",\n    ".join(
    [f"{_decode(c)} AS {c}" for c in _LEVELS] + [f"{_no_nan(c)} AS {c}" for c in _DOUBLES]) + """)
  FROM clicks)"""


UNION_LOGS_SQL = "WITH " + CLICKS_CTE + "\nSELECT " + ", ".join(LOG_COLUMN_NAMES) + " FROM logs"

LOCAL_DAY_HOUR_SQL = "WITH " + CLICKS_CTE + """
SELECT instance_id, context_timestamp, day, hour,
       CAST(dayofmonth(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS day_of_month
FROM clicks"""

EPOCH_TO_LOCAL_TIME_SQL = "WITH " + CLICKS_CTE + """
SELECT instance_id, context_timestamp,
       make_timestamp((context_timestamp + 28800) * 1000000) AS local_time
FROM clicks"""

DAY_INDEX_SQL = "WITH " + CLICKS_CTE + """
SELECT instance_id, day,
       CAST(CASE WHEN dayofmonth(make_timestamp((context_timestamp + 28800) * 1000000)) = 31 THEN 0
                 ELSE dayofmonth(make_timestamp((context_timestamp + 28800) * 1000000)) END AS INTEGER)
         AS reference_day
FROM clicks"""

DECODE_LEVELS_SQL = "WITH " + DECODED_CTE + "\nSELECT instance_id, " + ", ".join(_LEVELS) + " FROM decoded"

_DENSE = ["item_id", "item_city_id", "user_id", "context_id", "shop_id"]

ENCODE_IDS_SQL = "WITH " + CLICKS_CTE + "\nSELECT instance_id, " + ", ".join(
    f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS BIGINT) AS {c}" for c in _DENSE) + " FROM clicks"

ENCODE_BRAND_KEEP_MISSING_SQL = "WITH " + CLICKS_CTE + """,
brands AS (
  SELECT item_brand_id AS raw_id, CAST(row_number() OVER (ORDER BY item_brand_id) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT item_brand_id FROM clicks WHERE item_brand_id <> -1))
SELECT c.instance_id, CASE WHEN c.item_brand_id = -1 THEN CAST(-1 AS BIGINT) ELSE b.code END AS item_brand_id
FROM clicks c LEFT JOIN brands b ON c.item_brand_id = b.raw_id"""

ID_DICTIONARIES_SQL = "WITH " + CLICKS_CTE + "\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, raw_id, CAST(row_number() OVER (ORDER BY raw_id) - 1 AS BIGINT) AS code "
     f"FROM (SELECT DISTINCT CAST({c} AS BIGINT) AS raw_id FROM clicks)" for c in _DENSE]
    + ["SELECT 'item_brand_id' AS column_name, raw_id, "
       "CAST(row_number() OVER (ORDER BY raw_id) - 1 AS BIGINT) AS code "
       "FROM (SELECT DISTINCT item_brand_id AS raw_id FROM clicks WHERE item_brand_id <> -1)",
       "SELECT DISTINCT 'item_brand_id' AS column_name, item_brand_id AS raw_id, CAST(-1 AS BIGINT) AS code "
       "FROM clicks WHERE item_brand_id = -1"])

SPLIT_LABELLED_BY_TIME_SQL = "WITH " + CLICKS_CTE + """
SELECT instance_id, hour,
       CASE WHEN is_trade IS NULL THEN 'score' WHEN hour < 10 THEN 'train' ELSE 'validation' END AS split
FROM clicks WHERE day = 7"""

SORT_BY_TIME_SQL = "WITH " + CLICKS_CTE + """
SELECT instance_id, context_timestamp,
       CAST(rank() OVER (ORDER BY context_timestamp, instance_id) AS BIGINT) AS time_rank
FROM clicks WHERE day = 7"""


def _part(keys) -> str:
    return ", ".join(keys)


def _seq_cols(feature: str) -> list[str]:
    cols = []
    for ks in K5:
        w = f"(PARTITION BY {_part(ks)} ORDER BY {_ORDER})"
        n = key_name(ks)
        if feature == "next":
            cols.append(f"CAST((lead(context_timestamp) OVER {w}) - context_timestamp AS BIGINT) AS {n}_nextQuery")
        elif feature == "prev":
            cols.append(f"CAST(context_timestamp - (lag(context_timestamp) OVER {w}) AS BIGINT) AS {n}_prevQuery")
        elif feature == "cumcount":
            cols.append(f"CAST((row_number() OVER {w}) - 1 AS BIGINT) AS {n}_by_context_timestamp_cumcount")
        elif feature == "count":
            cols.append(f"CAST(count(*) OVER (PARTITION BY {_part(ks)}) AS BIGINT) AS {n}count")
    return cols


def _seq_sql(cols: list[str]) -> str:
    return "WITH " + CLICKS_CTE + f"\nSELECT {_ROW_IDS},\n  " + ",\n  ".join(cols) + "\nFROM clicks WHERE day = 7"


NEXT_EVENT_GAP_SQL = _seq_sql(_seq_cols("next"))
PREV_EVENT_GAP_SQL = _seq_sql(_seq_cols("prev"))
OCCURRENCE_INDEX_SQL = _seq_sql(_seq_cols("cumcount"))
GROUP_COUNT_SQL = _seq_sql(_seq_cols("count"))


def _k5_all() -> list[str]:
    nxt, prv, cum, cnt = _seq_cols("next"), _seq_cols("prev"), _seq_cols("cumcount"), _seq_cols("count")
    out = nxt + prv
    for a, b in zip(cum, cnt):
        out += [a, b]
    return out


SEQUENCE_FEATURES_K5_SQL = _seq_sql(_k5_all())

DAILY_KEY_ACTIVITY_SQL = "WITH " + CLICKS_CTE + "\n" + "\nUNION ALL\n".join(
    "SELECT '{label}' AS key_set, {cols}, day, count(*) AS clicks, "
    "CAST(sum(coalesce(is_trade, 0)) AS BIGINT) AS conversions FROM clicks GROUP BY {grp}, day".format(
        label=key_set_label(ks),
        cols=", ".join(k if k in ks else f"CAST(NULL AS BIGINT) AS {k}"
                       for k in ["user_id", "item_id", "shop_id", "item_brand_id"]),
        grp=_part(ks))
    for ks in K9)


def _history_sql(queries: bool, conversions: bool, interleave: bool) -> str:
    ctes, joins, cols = [], [], []
    for i, ks in enumerate(K9):
        aggs = []
        for g in HISTORY_GAPS:
            aggs.append(f"CAST(sum(CASE WHEN day >= {7 - g} THEN 1 END) AS BIGINT) AS q{g}")
            aggs.append(f"CAST(sum(CASE WHEN day >= {7 - g} THEN coalesce(is_trade, 0) END) AS BIGINT) AS c{g}")
        ctes.append(f"h{i} AS (SELECT {_part(ks)}, {', '.join(aggs)} FROM clicks "
                    f"WHERE day BETWEEN 0 AND 6 GROUP BY {_part(ks)})")
        joins.append(f"LEFT JOIN h{i} ON " + " AND ".join(f"t.{k} = h{i}.{k}" for k in ks))
    for g in HISTORY_GAPS:
        if interleave:
            for i, ks in enumerate(K9):
                if queries:
                    cols.append(f"h{i}.q{g} AS {key_name(ks)}_{g}_query")
                if conversions:
                    cols.append(f"h{i}.c{g} AS {key_name(ks)}_{g}_conver")
        else:
            if queries:
                cols += [f"h{i}.q{g} AS {key_name(ks)}_{g}_query" for i, ks in enumerate(K9)]
            if conversions:
                cols += [f"h{i}.c{g} AS {key_name(ks)}_{g}_conver" for i, ks in enumerate(K9)]
    return ("WITH " + CLICKS_CTE + ",\n" + ",\n".join(ctes)
            + "\nSELECT t.instance_id, t.user_id, t.item_id, t.shop_id, t.item_brand_id,\n  "
            + ",\n  ".join(cols) + "\nFROM (SELECT * FROM clicks WHERE day = 7) t\n" + "\n".join(joins))


HISTORY_COUNT_SQL = _history_sql(True, False, False)
HISTORY_CONVERSIONS_SQL = _history_sql(False, True, False)
HISTORY_FEATURES_K9_SQL = _history_sql(True, True, True)

HISTORY_FEATURES_BY_DAY_SQL = "WITH " + CLICKS_CTE + ",\n" + ",\n".join(
    f"h{i} AS (SELECT {_part(ks)}, d, " + ", ".join(
        f"CAST(sum(CASE WHEN day >= d - {g} THEN 1 END) AS BIGINT) AS q{g}, "
        f"CAST(sum(CASE WHEN day >= d - {g} THEN coalesce(is_trade, 0) END) AS BIGINT) AS c{g}" for g in HISTORY_GAPS)
    + f" FROM clicks JOIN range(0, 8) AS days(d) ON day BETWEEN d - 7 AND d - 1 GROUP BY {_part(ks)}, d)"
    for i, ks in enumerate(K9)) + (
    "\nSELECT t.instance_id, t.day, t.user_id, t.item_id, t.shop_id, t.item_brand_id,\n  " + ",\n  ".join(
        f"h{i}.q{g} AS {key_name(ks)}_{g}_query, h{i}.c{g} AS {key_name(ks)}_{g}_conver"
        for g in HISTORY_GAPS for i, ks in enumerate(K9))
    + "\nFROM (SELECT * FROM clicks WHERE day BETWEEN 0 AND 7) t\n" + "\n".join(
        f"LEFT JOIN h{i} ON t.day = h{i}.d AND " + " AND ".join(f"t.{k} = h{i}.{k}" for k in ks)
        for i, ks in enumerate(K9)))

USER_CLICK_HISTORY_SLICE_SQL = "WITH " + CLICKS_CTE + """,
hist AS (
  SELECT user_id,
         CAST(sum(CASE WHEN day >= 5 THEN 1 END) AS BIGINT) AS q2,
         CAST(sum(CASE WHEN day >= 5 THEN coalesce(is_trade, 0) END) AS BIGINT) AS c2,
         count(*) AS q7,
         CAST(sum(coalesce(is_trade, 0)) AS BIGINT) AS c7
  FROM clicks WHERE day BETWEEN 0 AND 6 GROUP BY user_id)
SELECT t.instance_id, t.user_id,
       CAST(t.context_timestamp - (lag(t.context_timestamp) OVER w) AS BIGINT) AS user_id_prevQuery,
       CAST((lead(t.context_timestamp) OVER w) - t.context_timestamp AS BIGINT) AS user_id_nextQuery,
       CAST((row_number() OVER w) - 1 AS BIGINT) AS user_id_by_context_timestamp_cumcount,
       count(*) OVER (PARTITION BY t.user_id) AS user_idcount,
       q2 AS user_id_2_query, c2 AS user_id_2_conver, q7 AS user_id_7_query, c7 AS user_id_7_conver
FROM (SELECT * FROM clicks WHERE day = 7) t LEFT JOIN hist USING (user_id)
WINDOW w AS (PARTITION BY t.user_id ORDER BY t.context_timestamp, t.instance_id, t.item_id, t.shop_id,
             t.context_id, t._rid)"""


def _stat_sql(source_filter: str, target: str, pairs_by_agg: list[tuple[str, list, str]], row_cols: str) -> str:
    """Per-key statistics over ``source_filter`` rows attached to day-7 rows."""
    keys: list[str] = []
    for _, pairs, _ in pairs_by_agg:
        for k, _a in pairs:
            if k not in keys:
                keys.append(k)
    ctes, joins, cols = [], [], []
    for i, k in enumerate(keys):
        aggs = []
        for fn, pairs, name in pairs_by_agg:
            for kk, a in pairs:
                if kk == k:
                    if fn == "uniq":
                        aggs.append(f"count(DISTINCT {a}) AS {name.format(k=k, a=a)}")
                    else:
                        aggs.append(f"{fn}(CAST({a} AS DOUBLE)) AS {name.format(k=k, a=a)}")
        ctes.append(f"s{i} AS (SELECT {k}, {', '.join(aggs)} FROM decoded WHERE {source_filter} "
                    f"AND {k} IS NOT NULL GROUP BY {k})")
        joins.append(f"LEFT JOIN s{i} ON t.{k} = s{i}.{k}")
    for fn, pairs, name in pairs_by_agg:
        for k, a in pairs:
            cols.append(f"s{keys.index(k)}.{name.format(k=k, a=a)}")
    return ("WITH " + DECODED_CTE + ",\n" + ",\n".join(ctes) + f"\nSELECT {row_cols},\n  "
            + ",\n  ".join(cols) + f"\nFROM (SELECT * FROM decoded WHERE {target}) t\n" + "\n".join(joins))


_T_IDS = "t.instance_id, t.user_id, t.item_id, t.shop_id, t.item_brand_id"

GROUP_MEAN_SQL = _stat_sql("day = 7", "day = 7", [("avg", STAT_PAIRS, "{k}_by_{a}_mean")], _T_IDS)
GROUP_VARIANCE_SQL = _stat_sql("day = 7", "day = 7", [("var_samp", STAT_PAIRS, "{k}_by_{a}_var")], _T_IDS)
GROUP_COUNT_DISTINCT_SQL = _stat_sql(
    "day = 7", "day = 7", [("uniq", DISTINCT_PAIRS, "{k}_by_{a}_countuniq")], "t.instance_id, t.user_id")
HISTORY_MEAN_SQL = _stat_sql("day BETWEEN 0 AND 6", "day = 7", [("avg", STAT_PAIRS, "{k}_{a}_7_mean")], _T_IDS)
HISTORY_VARIANCE_SQL = _stat_sql(
    "day BETWEEN 0 AND 6", "day = 7", [("var_samp", STAT_PAIRS, "{k}_{a}_7_var")], _T_IDS)
HISTORY_COUNT_DISTINCT_SQL = _stat_sql(
    "day BETWEEN 0 AND 6", "day = 7", [("uniq", DISTINCT_PAIRS, "{k}_{a}_7_uniq")], _T_IDS)
HISTORY_STATS_FEATURES_SQL = _stat_sql(
    "day BETWEEN 0 AND 6", "day = 7",
    [("avg", STAT_PAIRS, "{k}_{a}_7_mean"), ("var_samp", STAT_PAIRS, "{k}_{a}_7_var"),
     ("uniq", DISTINCT_PAIRS, "{k}_{a}_7_uniq")], _T_IDS)



# ---- scores -------------------------------------------------------------------

ALIGN_SCORES_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM past_scores)
SELECT r.run_id, s.request_no, s.instance_id, CAST(p.predicted_score AS DOUBLE) AS predicted_score
FROM runs r CROSS JOIN submission_ids s
LEFT JOIN past_scores p ON p.run_id = r.run_id AND p.instance_id = s.instance_id"""

LOG_LOSS_SQL = """
WITH pairs AS (
  SELECT p.run_id, CAST(t.is_trade AS DOUBLE) AS y,
         least(greatest(p.predicted_score, 1e-15), 1 - 1e-15) AS q
  FROM past_scores p JOIN train_log t ON p.instance_id = t.instance_id
  WHERE p.predicted_score IS NOT NULL AND t.is_trade IS NOT NULL)
SELECT run_id, count(*) AS pairs, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss
FROM pairs GROUP BY run_id"""

SUBMISSION_FILE_SQL = """
SELECT s.request_no, s.instance_id, CAST(p.predicted_score AS DOUBLE) AS predicted_score
FROM submission_ids s
LEFT JOIN (SELECT * FROM past_scores WHERE run_id = 'gbt_tuned_v2') p ON p.instance_id = s.instance_id"""

DUPLICATE_CLICK_IDS_SQL = "WITH " + CLICKS_CTE + """,
versions AS (
  SELECT instance_id, count(*) AS n FROM clicks
  GROUP BY instance_id, """ + ", ".join(
    c for c in LOG_COLUMN_NAMES if c not in ("instance_id", "is_trade")) + """)
SELECT instance_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_versions
FROM versions GROUP BY instance_id HAVING sum(n) > 1"""

# ---- prepared table --------------------------------------------------------------

_PREPARED_SELECT = """
SELECT instance_id,
       CAST(dense_rank() OVER (ORDER BY item_id) - 1 AS BIGINT) AS item_id,
       CASE WHEN item_brand_id = -1 THEN CAST(-1 AS BIGINT) ELSE b.code END AS item_brand_id,
       CAST(dense_rank() OVER (ORDER BY item_city_id) - 1 AS BIGINT) AS item_city_id,
       item_price_level, item_sales_level, item_collected_level, item_pv_level,
       CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_id,
       extra_attr, user_age_level, user_occupation_id, user_star_level,
       CAST(dense_rank() OVER (ORDER BY context_id) - 1 AS BIGINT) AS context_id,
       context_timestamp, context_page_id,
       CAST(dense_rank() OVER (ORDER BY shop_id) - 1 AS BIGINT) AS shop_id,
       shop_review_num_level, shop_review_positive_rate, shop_star_level,
       shop_score_service, shop_score_delivery, shop_score_description,
       is_trade, day, hour
FROM decoded d
LEFT JOIN (SELECT raw_id, CAST(row_number() OVER (ORDER BY raw_id) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT item_brand_id AS raw_id FROM decoded WHERE item_brand_id <> -1)) b
  ON d.item_brand_id = b.raw_id"""

PREPARE_CLICKS_SQL = "WITH " + DECODED_CTE + ",\nprepared AS (" + _PREPARED_SELECT + ")\nSELECT * FROM prepared"

RELOAD_PREPARED_DAY_SQL = PREPARE_CLICKS_SQL + " WHERE day = 7"


# ---- text deliveries ---------------------------------------------------------------

def _field(c: str) -> str:
    return f"CASE WHEN coalesce(list_position(header, '{c}'), 0) > 0 THEN fields[list_position(header, '{c}')] END"


def _parsed_and_ok(c: str, kind: str) -> tuple[str, str]:
    f = _field(c)
    present = f"coalesce(list_position(header, '{c}'), 0) > 0"
    if kind in ("BIGINT", "INTEGER"):
        val = f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {kind}) END"
        ok = f"(NOT {present} OR ({val}) IS NOT NULL)"
    elif kind == "DOUBLE":
        num = (f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
               f"THEN TRY_CAST({f} AS DOUBLE) END")
        isnull_tok = f"lower({f}) IN ('nan', 'null')"
        val = f"CASE WHEN {isnull_tok} THEN NULL WHEN coalesce(isfinite({num}), false) THEN {num} END"
        ok = f"(NOT {present} OR {isnull_tok} OR coalesce(isfinite({num}), false))"
    else:
        val = f"CASE WHEN lower({f}) IN ('nan', 'null') THEN NULL ELSE {f} END"
        ok = "true"
    return val, ok


def _duck_type(c: str) -> str:
    from clicklens.schema import LOG_COLUMNS
    from pyspark.sql import types as T
    t = dict(LOG_COLUMNS)[c]
    return ("BIGINT" if isinstance(t, T.LongType) else "INTEGER" if isinstance(t, T.IntegerType)
            else "DOUBLE" if isinstance(t, T.DoubleType) else "VARCHAR")


_TOKENS_CTE = r"""
tok AS (
  SELECT file_name, line_no, line,
         CASE WHEN length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
              THEN regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END AS fields
  FROM log_lines),
hdr AS (
  SELECT file_name, arg_min(fields, line_no) AS header, min(line_no) AS header_line_no
  FROM tok WHERE fields IS NOT NULL GROUP BY file_name),
content AS (
  SELECT t.*, h.header FROM tok t JOIN hdr h USING (file_name)
  WHERE t.fields IS NOT NULL AND t.line_no > h.header_line_no AND t.fields <> h.header),
checked AS (
  SELECT *, len(fields) = len(header) AS same_count, """ + ",\n         ".join(
    f"{_parsed_and_ok(c, _duck_type(c))[0]} AS v_{c}, {_parsed_and_ok(c, _duck_type(c))[1]} AS ok_{c}"
    for c in LOG_COLUMN_NAMES) + """
  FROM content)"""

_ALL_OK = " AND ".join(f"ok_{c}" for c in LOG_COLUMN_NAMES)

PARSE_CLICK_LOG_LINES_SQL = "WITH " + _TOKENS_CTE + "\nSELECT file_name, line_no, " + ", ".join(
    f"CAST(v_{c} AS {_duck_type(c)}) AS {c}" for c in LOG_COLUMN_NAMES) + \
    f"\nFROM checked WHERE same_count AND {_ALL_OK}"

QUARANTINE_BAD_LINES_SQL = "WITH " + _TOKENS_CTE + """
SELECT CASE WHEN coalesce(list_position(header, 'instance_id'), 0) > 0
             AND len(fields) >= list_position(header, 'instance_id')
             AND regexp_full_match(fields[list_position(header, 'instance_id')], '[+-]?[0-9]+')
            THEN TRY_CAST(fields[list_position(header, 'instance_id')] AS BIGINT) END AS instance_id,
       file_name, line_no,
       CASE WHEN NOT same_count THEN 'field_count' ELSE 'bad_value' END AS reason
FROM checked WHERE NOT (same_count AND """ + _ALL_OK + ")"

UPSERT_LOG_CORRECTIONS_SQL = "WITH " + _TOKENS_CTE + """,
parsed AS (
  SELECT file_name, line_no, """ + ", ".join(
    f"CAST(v_{c} AS {_duck_type(c)}) AS {c}" for c in LOG_COLUMN_NAMES) + f"""
  FROM checked WHERE same_count AND {_ALL_OK} AND list_contains(header, 'is_trade')),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM parsed) WHERE rn = 1)
SELECT {", ".join(LOG_COLUMN_NAMES)} FROM train_log
WHERE instance_id NOT IN (SELECT instance_id FROM winners WHERE instance_id IS NOT NULL)
UNION ALL
SELECT {", ".join(LOG_COLUMN_NAMES)} FROM winners"""

PREPARE_CLICKS_FROM_LINES_SQL = "WITH " + _TOKENS_CTE + """,
clicks AS (
  SELECT file_name, line_no, """ + ", ".join(
    f"CAST(v_{c} AS {_duck_type(c)}) AS {c}" for c in LOG_COLUMN_NAMES) + f""",
         CAST(floor((CAST(v_context_timestamp AS BIGINT) + 28800) / 86400) AS INTEGER) - 20178 AS day,
         CAST(floor(((CAST(v_context_timestamp AS BIGINT) + 28800) % 86400) / 3600) AS INTEGER) AS hour
  FROM checked WHERE same_count AND {_ALL_OK}),
decoded AS (
  SELECT * REPLACE (""" + ",\n    ".join(
    [f"{_decode(c)} AS {c}" for c in _LEVELS] + [f"{_no_nan(c)} AS {c}" for c in _DOUBLES]) + """)
  FROM clicks),
prepared AS (""" + _PREPARED_SELECT.replace("SELECT instance_id,", "SELECT file_name, line_no, instance_id,", 1) + """)
SELECT * EXCLUDE (file_name, line_no), file_name, line_no FROM prepared"""


def _feature_names() -> list[str]:
    from clicklens.plans.features import engineered_feature_names
    from clicklens.plans.prepare import PREPARED_COLUMNS
    from clicklens.schema import NON_FEATURE_COLUMNS
    return [c for c in PREPARED_COLUMNS if c not in NON_FEATURE_COLUMNS] + engineered_feature_names()


# The 21 prepared columns that are features, then the 56 engineered ones.
FEATURE_COLUMNS_SQL = "SELECT unnest([" + ", ".join(f"'{c}'" for c in _feature_names()) + "]) AS feature"


def _ids_sql(texts: str) -> str:
    return (f"list_distinct(list_filter(list_transform({texts}, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), "
            "lambda x: x NOT IN ('', '-1')))")


_ENTRIES = "string_split(predict_category_property, ';')"
QUERY_ITEM_MATCH_SQL = f"""
WITH logs AS (
  SELECT instance_id, item_category_list, item_property_list, predict_category_property FROM train_log
  UNION ALL SELECT instance_id, item_category_list, item_property_list, predict_category_property FROM test_log_a
  UNION ALL SELECT instance_id, item_category_list, item_property_list, predict_category_property FROM test_log_b),
ids AS (
  SELECT instance_id,
    {_ids_sql("string_split(item_category_list, ';')")} AS ic,
    {_ids_sql("string_split(item_property_list, ';')")} AS ip,
    {_ids_sql(f"list_transform({_ENTRIES}, lambda e: string_split(e, ':')[1])")} AS qc,
    {_ids_sql(f"flatten(list_transform({_ENTRIES}, lambda e: CASE WHEN instr(e, ':') > 0 THEN string_split(substr(e, instr(e, ':') + 1), ',') ELSE [] END))")} AS qp
  FROM logs)
SELECT instance_id, len(ic) AS item_categories, len(qc) AS query_categories,
  CASE WHEN ic IS NOT NULL AND qc IS NOT NULL THEN len(list_intersect(ic, qc)) END AS matched_categories,
  len(ip) AS item_properties, len(qp) AS query_properties,
  CASE WHEN ip IS NOT NULL AND qp IS NOT NULL THEN len(list_intersect(ip, qp)) END AS matched_properties
FROM ids"""

BLEND_MODEL_RUNS_SQL = """
WITH s AS (
  SELECT instance_id, avg(predicted_score) FILTER (run_id = 'gbt_baseline') AS a,
    avg(predicted_score) FILTER (run_id = 'gbt_tuned_v2') AS b
  FROM past_scores WHERE predicted_score IS NOT NULL AND NOT isnan(predicted_score) GROUP BY instance_id),
blends AS (
  SELECT range / 100.0 AS w, is_trade AS y, least(greatest(w * a + (1 - w) * b, 1e-15), 1 - 1e-15) AS p
  FROM train_log JOIN s USING (instance_id), range(101)
  WHERE is_trade IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL),
losses AS (SELECT w, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS loss FROM blends GROUP BY w),
best AS (SELECT coalesce((SELECT w FROM losses ORDER BY loss, w LIMIT 1), 0)::DOUBLE AS weight)
SELECT request_no, r.instance_id, coalesce(weight * a + (1 - weight) * b, a, b) AS predicted_score, weight
FROM submission_ids r CROSS JOIN best LEFT JOIN s ON r.instance_id = s.instance_id"""
