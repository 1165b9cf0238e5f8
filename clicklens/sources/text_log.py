"""Parsing whitespace-delimited click log text into typed rows.

A delivery is a text file whose first non-empty line is a header naming its
columns, in any order; every later line is one click with fields separated by
runs of white space (spaces, tabs, carriage returns). Blank lines and lines
that repeat the header are skipped. A line is valid when it has as many fields
as the header and every field parses as its column's type:

* integers: an optional sign and digits, in range of the column's type;
* doubles: a finite decimal number; ``NaN`` or ``null`` give NULL;
* the free-text list columns: any text; ``NaN`` or ``null`` give NULL.

Invalid lines are quarantined with a reason instead of failing the job.

The input is a DataFrame ``(file_name, line_no, line)`` with one row per
physical line, so parsing is a distributed projection: the only shuffle is the
small per-file header lookup, which adaptive execution broadcasts once its
measured size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.schema import LOG_COLUMNS, LOG_COLUMN_NAMES

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NULL_TOKENS = ("nan", "null")

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def read_text_deliveries(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with exact 1-based line numbers.

    Files are read with the splittable line reader, so a large file is spread
    over many tasks. Each row keeps the byte offset of its split
    (``_metadata.file_block_start``) and its position within the split. Line
    numbers are that position plus the line counts of the file's earlier
    splits, which come from a small per-split table (one row per split). No
    task ever holds more than one split of a file.

    Only a newline ends a line; a carriage return is part of it. Files in folders
    named ``file_name=...`` (see :func:`write_text_deliveries`) get that name.
    """
    read = spark.read.option("lineSep", "\n").text(paths)
    if "file_name" in read.columns:  # a name such as 007 is no number
        read = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(paths)
    raw = read.select(
        F.col("_metadata.file_path").alias("_path"),
        (F.col("file_name") if "file_name" in read.columns else F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    within = raw.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_seq")))
    blocks = within.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return within.join(offsets, ["_path", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_pos")).cast("long").alias("line_no"), "line")


def write_text_deliveries(lines: DataFrame, path: str) -> None:
    """Write ``(file_name, line_no, line)`` as one text file per ``file_name``, each line followed by a newline.

    The file lies in the folder ``file_name=...`` of ``path``. Its lines are sorted by ``line_no`` on disk if they
    don't fit into memory, and then streamed into the file.
    """
    (lines.select("file_name", "line_no", "line").repartition("file_name")
     .sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.mode("errorifexists").partitionBy("file_name").option("lineSep", "\n").text(path))


def _tokens(line: Column) -> tuple[Column, Column]:
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    fields = F.when(F.length(trimmed) > 0, F.split(trimmed, r"\s+"))
    return trimmed, fields


def split_fields(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line, fields)``; ``fields`` is NULL on blank lines."""
    _, fields = _tokens(F.col("line"))
    return lines.select("file_name", "line_no", "line", fields.alias("fields"))


def file_headers(split: DataFrame) -> DataFrame:
    """Per file: the first non-empty line's fields (``header``) and its ``header_line_no``."""
    return split.where(F.col("fields").isNotNull()).groupBy("file_name").agg(
        F.min_by(F.col("fields"), F.col("line_no")).alias("header"),
        F.min("line_no").alias("header_line_no"))


def certain_headers(split: DataFrame) -> DataFrame:
    """:func:`file_headers` of those files whose lines up to the header are all there.

    Lines may arrive in any order. Only then is a line known to be its file's first non-empty one.
    """
    heads = file_headers(split)
    complete = (split.join(heads.select("file_name", "header_line_no"), "file_name")
                .where(F.col("line_no") <= F.col("header_line_no")).groupBy("file_name", "header_line_no")
                .agg(F.count_distinct("line_no").alias("_seen")).where(F.col("_seen") == F.col("header_line_no")))
    return heads.join(complete.select("file_name"), "file_name", "left_semi")


def tokenize(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Split every line and attach its file's header fields and header line number.

    ``headers`` (``file_name``, ``header``, ``header_line_no``) may come from
    earlier input, as when lines arrive in several batches; by default each
    file's header is found among ``lines``.
    """
    tok = split_fields(lines)
    if headers is None:
        headers = file_headers(tok)
    return tok.join(headers.select("file_name", "header", "header_line_no"), "file_name", "left")


def _is_integer(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.LongType, T.IntegerType))


def _number(field: Column, dtype: T.DataType) -> Column | None:
    """The field read as the column's numeric type, or NULL when it is not a number."""
    if _is_integer(dtype):
        name = "long" if isinstance(dtype, T.LongType) else "int"
        return F.when(field.rlike(INT_PATTERN), field.try_cast(name))
    if isinstance(dtype, T.DoubleType):
        return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    return None


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every content line with its typed columns, a validity flag and a reason.

    Blank lines, header lines and repeated header lines are removed. Columns:
    ``file_name``, ``line_no``, ``line``, the 27 log columns, ``is_valid``,
    ``reason`` (NULL, ``field_count`` or ``bad_value``), ``header`` and ``fields``.

    The work is staged as successive projections (field lookup, number parse,
    typed value and check, validity) so that each parse runs once per field and
    later stages refer to it by name.
    """
    tok = tokenize(lines, headers)
    content = tok.where(
        F.col("fields").isNotNull()
        & (F.col("line_no") > F.col("header_line_no"))
        & ~(F.col("fields") == F.col("header")))
    base = ["file_name", "line_no", "line", "header", "fields"]
    picked = content.select(*base, *[
        F.try_element_at(F.col("fields"), F.greatest(
            F.array_position(F.col("header"), F.lit(n)).cast("int"), F.lit(1))).alias(f"_f_{n}")
        for n in LOG_COLUMN_NAMES], *[
        (F.array_position(F.col("header"), F.lit(n)) > 0).alias(f"_in_{n}") for n in LOG_COLUMN_NAMES])
    parsed_cols = []
    for name, dtype in LOG_COLUMNS:
        num = _number(F.col(f"_f_{name}"), dtype)
        if num is not None:
            parsed_cols.append(num.alias(f"_n_{name}"))
    parsed = picked.select("*", *parsed_cols)
    typed_cols = []
    for name, dtype in LOG_COLUMNS:
        field, present = F.col(f"_f_{name}"), F.col(f"_in_{name}")
        null_token = F.lower(field).isin(*NULL_TOKENS)
        if _is_integer(dtype):
            value = F.col(f"_n_{name}")
            ok = value.isNotNull()
        elif isinstance(dtype, T.DoubleType):
            num = F.col(f"_n_{name}")
            finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
            value = F.when(finite, num)
            ok = null_token | finite
        else:
            value = F.when(~null_token, field)
            ok = F.lit(True)
        typed_cols.append(F.when(present, value).cast(dtype).alias(f"_v_{name}"))
        typed_cols.append((~present | ok).alias(f"_ok_{name}"))
    typed = parsed.select(*base, *typed_cols)
    all_ok = F.lit(True)
    for name in LOG_COLUMN_NAMES:
        all_ok = all_ok & F.col(f"_ok_{name}")
    same_count = F.size("fields") == F.size("header")
    checked = typed.select(*base, *[f"_v_{n}" for n in LOG_COLUMN_NAMES],
                          (same_count & all_ok).alias("is_valid"),
                          F.when(~same_count, F.lit(FIELD_COUNT)).when(~all_ok, F.lit(BAD_VALUE)).alias("reason"))
    return checked.select(
        "file_name", "line_no", "line",
        *[F.when(F.col("is_valid"), F.col(f"_v_{n}")).alias(n) for n in LOG_COLUMN_NAMES],
        "is_valid", "reason", "header", "fields")


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as ``file_name``, ``line_no`` and the 27 typed log columns."""
    c = classify_lines(lines)
    return c.where("is_valid").select("file_name", "line_no", *LOG_COLUMN_NAMES)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Invalid content lines: ``instance_id`` (when readable), file, line number, reason and text."""
    c = classify_lines(lines)
    pos = F.array_position(F.col("header"), F.lit("instance_id")).cast("int")
    raw_id = F.when((pos > 0) & (F.size("fields") >= pos), F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
    iid = F.when(raw_id.rlike(INT_PATTERN), raw_id.try_cast("long"))
    return c.where(~F.col("is_valid")).select(
        iid.alias("instance_id"), "file_name", "line_no", "reason", "line")


def labelled_files(lines: DataFrame) -> DataFrame:
    """Names of the files whose header has an ``is_trade`` column."""
    tok = tokenize(lines)
    return tok.where(F.array_contains("header", "is_trade")).select("file_name").distinct()
