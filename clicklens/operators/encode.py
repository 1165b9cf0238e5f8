"""Dense id encoding fitted on all clicks.

Each raw id becomes its zero-based rank among the distinct values of its column,
in ascending numeric order, so codes run from 0 to the distinct count minus 1
and keep the order of the raw ids. The brand column keeps ``-1`` as the
"unknown brand" marker and ranks only the other values.

The fitted dictionaries are ordinary DataFrames ``(column_name, raw_id, code)``;
encoding is a left join per column. Small dictionaries are broadcast by
adaptive execution once their measured size is known; large ones (users, page
views) are joined by shuffle, and a hot id is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.ranking import dense_codes
from clicklens.schema import BRAND_COLUMN, DENSE_ID_COLUMNS

MISSING = -1


def fit_id_dictionaries(clicks: DataFrame, dense_columns: list[str] | None = None,
                        keep_missing_columns: list[str] | None = None,
                        missing_value: int = MISSING) -> DataFrame:
    """Dictionaries ``(column_name, raw_id, code)`` of all id columns, fitted on the clicks in one pass.

    ``dense_columns`` rank every value, ``-1`` included. ``keep_missing_columns``
    map ``missing_value`` to itself and rank the remaining values.
    """
    dense_columns = list(DENSE_ID_COLUMNS if dense_columns is None else dense_columns)
    keep_missing_columns = list([BRAND_COLUMN] if keep_missing_columns is None else keep_missing_columns)
    ids = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("raw_id"),
                    F.lit(c in keep_missing_columns).alias("keeps_missing"))
           for c in dense_columns + keep_missing_columns]
    values = clicks.select(F.explode(F.array(*ids)).alias("id")).select("id.*").where("raw_id is not null")
    is_missing = F.col("keeps_missing") & (F.col("raw_id") == missing_value)
    codes = dense_codes(values.withColumn("is_missing", is_missing), ["column_name", "is_missing"], "raw_id")
    return codes.select("column_name", "raw_id",
                        F.when(F.col("is_missing"), F.lit(missing_value).cast("long")).otherwise(F.col("code"))
                        .alias("code"))


def apply_id_dictionaries(clicks: DataFrame, dictionaries: DataFrame,
                          columns: list[str] | None = None) -> DataFrame:
    """Replace each id column by its code; ids missing from the dictionary become NULL.

    ``dictionaries`` is a table ``(column_name, raw_id, code)``, just fitted or stored earlier.
    """
    columns = list(columns or (DENSE_ID_COLUMNS + [BRAND_COLUMN]))
    order = clicks.columns
    out = clicks
    for c in columns:
        d = dictionaries.where(F.col("column_name") == c).select(
            F.col("raw_id").alias(f"_raw_{c}"), F.col("code").alias(f"_code_{c}"))
        out = (out.join(d, out[c] == d[f"_raw_{c}"], "left")
               .withColumn(c, F.col(f"_code_{c}"))
               .drop(f"_raw_{c}", f"_code_{c}"))
    return out.select(order)


def encode_ids(clicks: DataFrame, dense_columns: list[str] | None = None,
               keep_missing_columns: list[str] | None = None) -> DataFrame:
    """Fit the dictionaries on ``clicks`` and encode the same clicks with them."""
    dense_columns = list(DENSE_ID_COLUMNS if dense_columns is None else dense_columns)
    keep_missing_columns = list([BRAND_COLUMN] if keep_missing_columns is None else keep_missing_columns)
    dicts = fit_id_dictionaries(clicks, dense_columns, keep_missing_columns)
    return apply_id_dictionaries(clicks, dicts, dense_columns + keep_missing_columns)
