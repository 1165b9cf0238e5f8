"""Finding the rows of a large table that belong to a set of keys, without moving all rows.

The keys set bits of a table of fixed size, which is therefore safe to
broadcast. A row whose bit is unset surely has none of the keys; only the
others need an exact join. More keys than bits make the filter useless, never wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the table: 64 million bits, 16 MB when broadcast.
WORDS = 1 << 20


def _place(key: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    return F.pmod(F.shiftrightunsigned(hashed, 6), F.lit(WORDS)), hashed.bitwiseAND(F.lit(63)).cast("int")


def mark_possible(rows: DataFrame, key: Column, keys: DataFrame, name: str = "possible") -> DataFrame:
    """``rows`` with a boolean column: false if ``key`` surely isn't in the only column of ``keys``."""
    word, bit = _place(F.col(keys.columns[0]))
    bits = (keys.select(word.alias("_word"), bit.alias("_bit"))
            .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    word, bit = _place(key)
    return (rows.withColumns({"_at": word, "_bit": bit})
            .join(F.broadcast(bits), F.col("_at") == F.col("_word"), "left")
            .withColumn(name, F.expr("coalesce(shiftrightunsigned(_bits, _bit) & 1L, 0L) = 1L"))
            .drop("_at", "_bit", "_word", "_bits"))


def without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` isn't in the only column of ``keys``; a missing key is in no set.

    Only rows that the bit table can't clear are shuffled.
    """
    marked = mark_possible(rows, F.col(key), keys, "_possible")
    rest = marked.where("_possible").join(keys.toDF(key), key, "left_anti")
    return marked.where("not _possible").select(*rows.columns).unionByName(rest.select(*rows.columns))
