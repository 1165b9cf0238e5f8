"""Group statistics attached back to every row of the same table.

Each function aggregates per key (one ``groupBy`` with partial aggregation, so
a hot key is pre-combined on the map side) and left-joins the result onto the
rows; the row count never changes. Rows with a NULL key get NULL statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.schema import DISTINCT_PAIRS, STAT_PAIRS, key_name


def countuniq_name(keys, counted: str) -> str:
    return f"{key_name(keys)}_by_{counted}_countuniq"


def mean_name(keys, counted: str) -> str:
    return f"{key_name(keys)}_by_{counted}_mean"


def var_name(keys, counted: str) -> str:
    return f"{key_name(keys)}_by_{counted}_var"


def attach_group_stat(rows: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Join per-group aggregates ``aggs`` back onto each row of ``rows``."""
    cond_ok = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond_ok = c if cond_ok is None else cond_ok & c
    side = rows.where(cond_ok).groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(*aggs)
    cond = None
    for k in keys:
        c = rows[k] == side[f"_g_{k}"]
        cond = c if cond is None else cond & c
    return rows.join(side, cond, "left").drop(*[f"_g_{k}" for k in keys])


def _grouped(pairs):
    out: dict[tuple[str, ...], list[str]] = {}
    for k, a in pairs:
        keys = (k,) if isinstance(k, str) else tuple(k)
        out.setdefault(keys, []).append(a)
    return out


def add_group_count_distinct(rows: DataFrame, pairs=None, approx: bool = False,
                             lg_config_k: int = 14, dtype: str = "long") -> DataFrame:
    """``{keys}_by_{c}_countuniq``: distinct non-NULL values of ``c`` in the row's group.

    With ``approx`` the count is an HLL sketch estimate, for groups too large
    to deduplicate exactly.
    """
    out = rows
    for keys, cols in _grouped(DISTINCT_PAIRS if pairs is None else pairs).items():
        aggs = []
        for c in cols:
            if approx:
                est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k))
            else:
                est = F.count_distinct(F.col(c))
            aggs.append(est.cast(dtype).alias(countuniq_name(keys, c)))
        out = attach_group_stat(out, list(keys), aggs)
    return out


def add_group_mean(rows: DataFrame, pairs=None, dtype: str = "double") -> DataFrame:
    """``{keys}_by_{c}_mean``: group mean, skipping NULL values."""
    out = rows
    for keys, cols in _grouped(STAT_PAIRS if pairs is None else pairs).items():
        out = attach_group_stat(out, list(keys), [
            F.avg(F.col(c).cast("double")).cast(dtype).alias(mean_name(keys, c)) for c in cols])
    return out


def add_group_variance(rows: DataFrame, pairs=None, dtype: str = "double") -> DataFrame:
    """``{keys}_by_{c}_var``: group sample variance (divisor n - 1); NULL below two values."""
    out = rows
    for keys, cols in _grouped(STAT_PAIRS if pairs is None else pairs).items():
        out = attach_group_stat(out, list(keys), [
            F.var_samp(F.col(c).cast("double")).cast(dtype).alias(var_name(keys, c)) for c in cols])
    return out


def feature_max(df: DataFrame, columns: list[str]) -> DataFrame:
    """Range check: ``(feature, max_value)`` per column, in one aggregation pass."""
    if not columns:
        return df.sparkSession.createDataFrame([], "feature string, max_value double")
    row = df.agg(*[F.max(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("max_value"))
        for i, c in enumerate(columns)]))
    return row.select(stacked.alias("s")).select("s.feature", "s.max_value")
