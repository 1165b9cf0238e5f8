"""Finding hot keys, and how many tasks the rest needs, before planning around them.

A key value with more rows than a threshold is hot. There can be at most
``rows / threshold`` hot values, so the list is small by construction and is
collected to the driver; with the default threshold of 200,000 rows, a 10^10-row
table has at most 50,000. Operators build their split plan only when the
list is non-empty, so the common case keeps the plain, compact plan.

Windows over several key sets hold a task's rows once for each of them. The
rows are therefore dealt to a number of tasks that follows from their count, so
that a larger table means more tasks and not larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key that one task may hold, and rows that it should hold.
HOT_KEY_ROWS, TASK_ROWS = 200_000, 50_000


def rows_and_hot_keys(df: DataFrame, key: str, threshold: int) -> tuple[int, list]:
    """The number of rows, and the values of ``key`` with more than ``threshold`` rows (partially aggregated count)."""
    n = F.col("_n")
    hot = F.when(F.col(key).isNotNull() & (n > threshold), F.col(key))
    rows, found = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                   .agg(F.coalesce(F.sum(n), F.lit(0)), F.collect_list(hot)).first())
    return rows, found


def in_tasks(df: DataFrame, rows: int, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``key`` to tasks of about ``task_rows`` rows."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows)), key)


def is_hot(key: str, values: list) -> Column:
    """Membership test against the collected hot values (a hash-set lookup)."""
    return F.col(key).isin(values)
