"""Dropping single rows from a table of texts, which may repeat ids, without moving all texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.membership import mark_possible

def row_key(key: str = "doc_id", text: str = "text") -> Column:
    """A hash of an id and a text, which tells rows apart that repeat an id or have none."""
    return F.xxhash64(key, text)


def without_rows(rows: DataFrame, surplus: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``rows`` without the surplus ones, which ``surplus`` names once each by ``key`` and ``row``, their :func:`row_key`.

    Where its column ``stays`` is true, one of the rows that are equal in both stays.
    Only rows that the bit table can't clear take part in the join. ``rows`` may have columns of any names.
    """
    names = rows.columns
    named = surplus.select(F.col(key).alias("_id"), F.col("row").alias("_named"), F.col("stays").alias("_stays"))
    rows = rows.toDF(*(f"c{k}" for k in range(len(names))))
    key, text = (f"c{names.index(c)}" for c in (key, text))
    marked = mark_possible(rows.withColumn("_row", row_key(key, text)), F.col("_row"), named.select("_named"), "_possible")
    clear = marked.where(~F.col("_possible")).select(*rows.columns)
    rest = (marked.where("_possible")
            .join(named, F.col(key).eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_named")), "left")
            .where("_stays is null or _stays")
            .withColumn("_other", F.when(F.col("_stays").isNull(), F.monotonically_increasing_id()))
            .dropDuplicates([key, "_row", "_other"]))
    return clear.unionByName(rest.select(*rows.columns)).toDF(*names)


def surplus_rows(members: DataFrame) -> DataFrame:
    """What :func:`without_rows` has to drop so that one row of each group stays.

    ``members`` has ``doc_id`` and ``row`` of every row in a group, and ``keep_row``, the ``row`` that stays.
    """
    return (members.groupBy("doc_id", "row").agg(F.bool_or(F.col("row") == F.col("keep_row")).alias("stays"),
                                                 F.count(F.lit(1)).alias("n"))
            .where("not stays or n > 1").select("doc_id", "row", "stays"))
