"""Decoding of prefixed level codes.

Attribute levels arrive as codes whose first two digits name the attribute and
whose remaining digits are the level: 1003 is level 3, 4012 is level 12. The
rule is textual, not a remainder: 5000 gives 0 and 12345 gives 345. ``-1`` marks
an unknown value and is kept. Codes under three characters cannot be decoded
and give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.schema import LEVEL_CODE_COLUMNS


def decode_level(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    rest = F.substring(text, 3, 64)
    decoded = F.when(F.length(text) >= 3, rest.try_cast("int"))
    return F.when(col == -1, F.lit(-1)).otherwise(decoded).cast("int")


def decode_levels(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace each level-code column by its decoded level."""
    cols = [c for c in (columns or LEVEL_CODE_COLUMNS) if c in df.columns]
    return df.withColumns({c: decode_level(c) for c in cols})


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn NaN into NULL so that averages skip it rather than propagate it."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in cols})
