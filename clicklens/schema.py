"""Column layout of the click logs and the default feature presets.

A click log row is one search-ad impression that was clicked. ``is_trade`` says
whether the click led to a purchase; it is absent from the scoring logs.
Everything here is plain data, so callers can pass their own lists instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 columns of a raw click log, in file order, with their Spark types.
LOG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("instance_id", T.LongType()),
    ("item_id", T.LongType()),
    ("item_category_list", T.StringType()),
    ("item_property_list", T.StringType()),
    ("item_brand_id", T.LongType()),
    ("item_city_id", T.LongType()),
    ("item_price_level", T.IntegerType()),
    ("item_sales_level", T.IntegerType()),
    ("item_collected_level", T.IntegerType()),
    ("item_pv_level", T.IntegerType()),
    ("user_id", T.LongType()),
    ("extra_attr", T.IntegerType()),
    ("user_age_level", T.IntegerType()),
    ("user_occupation_id", T.IntegerType()),
    ("user_star_level", T.IntegerType()),
    ("context_id", T.LongType()),
    ("context_timestamp", T.LongType()),
    ("context_page_id", T.IntegerType()),
    ("predict_category_property", T.StringType()),
    ("shop_id", T.LongType()),
    ("shop_review_num_level", T.IntegerType()),
    ("shop_review_positive_rate", T.DoubleType()),
    ("shop_star_level", T.IntegerType()),
    ("shop_score_service", T.DoubleType()),
    ("shop_score_delivery", T.DoubleType()),
    ("shop_score_description", T.DoubleType()),
    ("is_trade", T.IntegerType()),
]

LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_COLUMNS])
LOG_COLUMN_NAMES = [n for n, _ in LOG_COLUMNS]

# Free-text list columns that the prepared table drops unread.
LIST_COLUMNS = ["item_category_list", "item_property_list", "predict_category_property"]

# Id columns replaced by dense codes; the brand keeps -1 as "unknown".
DENSE_ID_COLUMNS = ["item_id", "item_city_id", "user_id", "context_id", "shop_id"]
BRAND_COLUMN = "item_brand_id"
ENCODED_ID_COLUMNS = ["item_id", "item_brand_id", "item_city_id", "user_id", "context_id", "shop_id"]

# Prefixed level codes (such as 1003 or 4012) decoded into small level numbers.
LEVEL_CODE_COLUMNS = [
    "user_age_level", "user_occupation_id", "user_star_level", "context_page_id", "shop_star_level",
]

DOUBLE_COLUMNS = [n for n, t in LOG_COLUMNS if isinstance(t, T.DoubleType)]

TIME = "context_timestamp"
LABEL = "is_trade"
ID = "instance_id"

# The business clock: UTC+8, no daylight saving.
LOCAL_OFFSET_SECONDS = 8 * 3600
# Local 2025-03-31 as days since 1970-01-01; it is day 0 of the day index.
ANCHOR_EPOCH_DAY = 20178
TARGET_DAY = 7
HISTORY_GAPS = (2, 7)
# Labelled target-day clicks before this local hour train; the rest validate.
VALIDATION_HOUR = 10

USER, ITEM, SHOP, BRAND = "user_id", "item_id", "shop_id", "item_brand_id"
RAW_KEY_COLUMNS = [USER, ITEM, SHOP, BRAND]

# Five user-based key sets for same-day sequence features.
K5: list[list[str]] = [
    [USER],
    [USER, ITEM],
    [USER, SHOP],
    [USER, BRAND],
    [USER, SHOP, BRAND],
]

# Nine key sets for point-in-time history counts.
K9: list[list[str]] = [
    [USER],
    [ITEM],
    [SHOP],
    [BRAND],
    [SHOP, BRAND],
    [USER, ITEM],
    [USER, SHOP],
    [USER, BRAND],
    [USER, SHOP, BRAND],
]

# Tie-break for ordering clicks within a group: time first, then these columns.
SEQUENCE_ORDER = [TIME, ID, ITEM, SHOP, BRAND, "context_id"]

# Key / attribute pairs for the group and history mean and variance statistics.
STAT_PAIRS: list[tuple[str, str]] = [
    (USER, "context_page_id"),
    (USER, "item_collected_level"),
    (USER, "item_price_level"),
    (USER, "item_pv_level"),
    (USER, "item_sales_level"),
    (USER, "shop_review_num_level"),
    (USER, "shop_review_positive_rate"),
    (USER, "shop_score_delivery"),
    (USER, "shop_score_service"),
    (USER, "shop_score_description"),
    (USER, "shop_star_level"),
    (ITEM, "context_page_id"),
    (ITEM, "user_age_level"),
    (ITEM, "user_star_level"),
    (SHOP, "context_page_id"),
    (SHOP, "user_age_level"),
    (SHOP, "user_star_level"),
    (BRAND, "user_age_level"),
    (BRAND, "user_star_level"),
]

# Columns whose distinct values per user are counted.
DISTINCT_PAIRS: list[tuple[str, str]] = [(USER, ITEM), (USER, SHOP), (USER, BRAND)]

# Columns left out of the model's feature set.
NON_FEATURE_COLUMNS = [TIME, ID, LABEL, "day", "hour"]


def key_name(keys: list[str] | tuple[str, ...]) -> str:
    """Feature-name stem of a key set: the key names joined with '_'."""
    return "_".join(keys)


def key_set_label(keys: list[str] | tuple[str, ...]) -> str:
    """Key-set label used in long-format tables: names joined with '+'."""
    return "+".join(keys)
