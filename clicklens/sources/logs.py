"""Reading the click logs and appending them into one click table.

The training log carries the ``is_trade`` label; the two scoring logs do not.
The union aligns columns by name and leaves the label NULL on scoring rows, so
every downstream job sees one table and splits on label presence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import with_day_hour
from clicklens.schema import LOG_COLUMN_NAMES, LOG_SCHEMA
from clicklens.session import join_path

TRAIN_LOG = "train_log"
SCORING_LOGS = ("test_log_a", "test_log_b")


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_log(df: DataFrame) -> DataFrame:
    """Cast a click log to the standard column types; absent columns become NULL.

    Only columns known to the log layout are kept, in file order, so logs from
    different deliveries line up by name.
    """
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LOG_SCHEMA.fields
    ])


def union_logs(logs: list[DataFrame]) -> DataFrame:
    """Append click logs by column name, keeping repeated rows and ids."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [conform_log(x) for x in logs]).select(LOG_COLUMN_NAMES)


def read_click_logs(spark: SparkSession, data_dir: str,
                    names: tuple[str, ...] = (TRAIN_LOG, *SCORING_LOGS)) -> DataFrame:
    """All clicks of the training log and the scoring logs as one table."""
    return union_logs([read_table(spark, data_dir, n) for n in names])


def read_clicks_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unioned clicks with local ``day`` and ``hour`` columns added."""
    return with_day_hour(read_click_logs(spark, data_dir))
