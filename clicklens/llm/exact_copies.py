"""Exact copies by progressive refinement: length, then a hash of the beginning, then of all.

Texts are equal if they agree after all ASCII white space is deleted. The first
pass keeps only a length and a short hash of each text. Texts that share both
with another one are read again and hashed in full; all others are unique.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.bit_filter import mark_possible, row_key, surplus_rows, without_rows
from clicklens.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Characters of the hashed beginning.
HEAD = 128


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; a null text counts as an empty one."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def find_copies(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """One row per row of ``docs`` that has a copy: which row of its group stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``text_sha256`` (of the text
    without white space), and the row keys ``row`` and ``keep_row``. The longest original text stays, of equally long
    ones that with the smallest ``doc_id`` (a missing one is smallest). Empty
    and null texts are copies of each other. Rows that repeat a ``doc_id`` are
    counted one by one. With ``hash_all``, unique rows are hashed and returned
    too, as groups of one.
    """
    bare = without_white_space(F.col("text"))
    rows = (docs.select("doc_id", row_key().alias("row"), F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"), bare.alias("bare"))
            .withColumn("bare_chars", F.char_length("bare")))
    outline = stored(rows.select("bare_chars", F.xxhash64(F.substring("bare", 1, HEAD)).alias("head")),
                     "text-outlines")
    lengths = outline.groupBy("bare_chars").count().where("count > 1").select("bare_chars")
    heads = (mark_possible(outline, F.col("bare_chars"), lengths).where("possible")
             .groupBy("bare_chars", "head").count().where("count > 1")
             .select(F.xxhash64("bare_chars", "head").alias("key")))
    marked = mark_possible(rows, F.xxhash64("bare_chars", F.xxhash64(F.substring("bare", 1, HEAD))), heads)
    hashed = stored((marked if hash_all else marked.where("possible")).select(
        "doc_id", "row", "chars", "possible", F.sha2("bare", 256).alias("text_sha256")), "text-hashes")

    first = F.min(F.struct((-F.col("chars")).alias("chars"), "doc_id", "row"))
    groups = stored(hashed.where("possible").groupBy("text_sha256")
                    .agg(first.alias("keep"), F.count(F.lit(1)).alias("group_size"))
                    .where("group_size > 1")
                    .select("text_sha256", "group_size", F.col("keep.doc_id").alias("keep_id"),
                            F.col("keep.row").alias("keep_row")), "copy-groups")
    copies = (hashed.where("possible").join(groups, "text_sha256", "left" if hash_all else "inner")
              .select("doc_id", F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("doc_id"))
                      .alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      "text_sha256", "row", F.coalesce("keep_row", "row").alias("keep_row")))
    if not hash_all:
        return copies
    unique = hashed.where("not possible").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256",
        "row", F.col("row").alias("keep_row"))
    return copies.unionByName(unique)


def copy_digest(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its group of copies, and whether it stays."""
    return find_copies(docs, hash_all=True).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns as they were."""
    return without_rows(docs, stored(surplus_rows(find_copies(docs)), "dropped"))
