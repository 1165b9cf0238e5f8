"""Stable row keys.

``monotonically_increasing_id`` is unique and non-negative, but it depends on
how rows fall into partitions, which can change when a lost partition is
recomputed. Writing the keyed table once and reading it back fixes the keys:
every later read sees the same key on the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import join_path


def with_stored_row_key(df: DataFrame, folder: str, name: str = "row_key") -> DataFrame:
    """Add a unique non-negative ``name`` column, store the table under ``folder`` and read it back."""
    path = join_path(folder, "keyed")
    df.select(F.monotonically_increasing_id().alias(name), *df.columns) \
        .write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
