"""Raw click logs to the prepared click table.

Steps: union the logs by name, drop the free-text list columns, encode the six
id columns with dictionaries fitted on all logs together, decode the level
codes, turn NaN into NULL, and derive the local ``day`` index and ``hour``.
The prepared table is stored as Parquet partitioned by ``day``, so a job that
needs one day reads one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.levels import decode_levels, nan_to_null
from clicklens.functions.time import with_day_hour
from clicklens.operators.encode import apply_id_dictionaries, fit_id_dictionaries
from clicklens.schema import BRAND_COLUMN, DENSE_ID_COLUMNS, DOUBLE_COLUMNS, LIST_COLUMNS, LOG_COLUMN_NAMES

PREPARED_COLUMNS = [c for c in LOG_COLUMN_NAMES if c not in LIST_COLUMNS] + ["day", "hour"]


def prepare_clicks(clicks: DataFrame, dictionaries: DataFrame | None = None,
                   keep_columns: list[str] | None = None) -> DataFrame:
    """Prepare unioned clicks; fits the id dictionaries on ``clicks`` unless given.

    ``keep_columns`` are extra columns (such as a row's source file and line)
    carried through unchanged after the prepared columns.
    """
    base = clicks.drop(*[c for c in LIST_COLUMNS if c in clicks.columns])
    if dictionaries is None:
        dictionaries = fit_id_dictionaries(base)
    encoded = apply_id_dictionaries(base, dictionaries, DENSE_ID_COLUMNS + [BRAND_COLUMN])
    decoded = nan_to_null(decode_levels(encoded), DOUBLE_COLUMNS)
    timed = with_day_hour(decoded)
    extra = [c for c in (keep_columns or []) if c in timed.columns]
    return timed.select(*PREPARED_COLUMNS, *extra)


def write_prepared(prepared: DataFrame, path: str) -> None:
    """Store the prepared table as Parquet partitioned by ``day``."""
    prepared.write.mode("errorifexists").partitionBy("day").parquet(path)


def read_prepared(spark: SparkSession, path: str, day: int | None = None) -> DataFrame:
    """Read the prepared table back; with ``day`` only that partition is scanned."""
    df = spark.read.parquet(path)
    if day is not None:
        df = df.where(F.col("day") == day)
    cols = [c for c in PREPARED_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in cols]
    return df.select(*cols, *rest)
