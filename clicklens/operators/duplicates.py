"""Click ids that occur on more than one row.

Rows are compared by a 128-bit hash of their columns, and only among rows of one
id, so what is shuffled is an id and a hash instead of long property lists. Copies
are counted in two aggregations: first per id and hash, which collapses exact
repeats before the shuffle, then per id. A heavily repeated id therefore never has
its rows gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.schema import LOG_COLUMN_NAMES


def duplicate_ids(clicks: DataFrame, id_col: str = "instance_id",
                  ignore: tuple[str, ...] = ("is_trade",)) -> DataFrame:
    """``(instance_id, copies, distinct_versions)`` for ids on more than one row.

    Versions compare every shared log column except ``ignore``; NULL equals
    NULL and NaN equals NaN, as in grouping.
    """
    cols = [c for c in LOG_COLUMN_NAMES if c in clicks.columns and c not in ignore and c != id_col]
    # A hash passes over NULLs, so which columns are NULL is hashed as well.
    content = [*[F.col(c).isNull() for c in cols], *cols]
    versions = (clicks.select(id_col, F.xxhash64(F.lit(0), *content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b"))
                .groupBy(id_col, "_a", "_b").agg(F.count(F.lit(1)).alias("_n")))
    per_id = versions.groupBy(id_col).agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("distinct_versions"))
    return per_id.where(F.col("copies") > 1)
