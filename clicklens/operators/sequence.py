"""Same-day sequence features over entity key sets.

For each key set, clicks of one group are ordered by time (ties broken by the
remaining order columns) and each click gets:

* ``{keys}_nextQuery``  seconds until the group's next click (NULL on the last),
* ``{keys}_prevQuery``  seconds since the group's previous click (NULL on the first),
* ``{keys}_by_{t}_cumcount``  zero-based position in the group,
* ``{keys}count``  number of clicks in the group.

All columns are produced in one projection. When every key set shares a
leading key (the user, for the default sets) Spark plans a single exchange on
that key and one sort per key set, instead of a shuffle per feature.
A click with a NULL key belongs to no group and gets NULL features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.ranking import rank_by_distinct_keys
from clicklens.operators.skew import HOT_KEY_ROWS, in_tasks, is_hot, rows_and_hot_keys
from clicklens.schema import SEQUENCE_ORDER, TIME, key_name
from clicklens.session import stored

NEXT, PREV, CUMCOUNT, COUNT = "next", "prev", "cumcount", "count"
ALL_FEATURES = (NEXT, PREV, CUMCOUNT, COUNT)


def next_name(keys):
    return f"{key_name(keys)}_nextQuery"


def prev_name(keys):
    return f"{key_name(keys)}_prevQuery"


def cumcount_name(keys, counted: str = TIME):
    return f"{key_name(keys)}_by_{counted}_cumcount"


def count_name(keys):
    return f"{key_name(keys)}count"


def _keys_present(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def sequence_columns(key_sets: list[list[str]], order: list[str] | None = None,
                     features: tuple[str, ...] = ALL_FEATURES, t: str = TIME,
                     dtype: str = "long", within: tuple[str, ...] = ()) -> dict[str, Column]:
    """Window expressions for the requested sequence features, by output name.

    ``within`` names further columns that divide the groups, such as the day in a table of several days.
    """
    order = list(order or SEQUENCE_ORDER)
    if order[0] != t:
        order = [t] + [c for c in order if c != t]
    out: dict[str, Column] = {}
    for keys in key_sets:
        w = Window.partitionBy(*keys, *within).orderBy(*order)
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ok = _keys_present(keys)
        for feat in features:
            if feat == NEXT:
                out[next_name(keys)] = F.when(ok, F.lead(t).over(w) - F.col(t)).cast(dtype)
            elif feat == PREV:
                out[prev_name(keys)] = F.when(ok, F.col(t) - F.lag(t).over(w)).cast(dtype)
            elif feat == CUMCOUNT:
                out[cumcount_name(keys, t)] = F.when(ok, F.row_number().over(w) - 1).cast(dtype)
            elif feat == COUNT:
                out[count_name(keys)] = F.when(ok, F.count(F.lit(1)).over(whole)).cast(dtype)
            else:
                raise ValueError(f"unknown sequence feature {feat!r}")
    return out


def add_sequence_features(df: DataFrame, key_sets: list[list[str]], order: list[str] | None = None,
                          features: tuple[str, ...] = ALL_FEATURES, t: str = TIME,
                          dtype: str = "long", within: tuple[str, ...] = ()) -> DataFrame:
    """Return ``df`` with the sequence feature columns appended."""
    return df.withColumns(sequence_columns(key_sets, order, features, t, dtype, within))


def time_rank(df: DataFrame, t: str = TIME, tie: str = "instance_id", name: str = "time_rank") -> DataFrame:
    """Global order by ``(t, tie)`` exposed as a rank (equal pairs share a rank).

    Computed without moving every row to one task, and without a hot second or
    a group of copies filling one task: see
    :func:`clicklens.operators.ranking.rank_by_distinct_keys`.
    """
    return rank_by_distinct_keys(df, [t, tie], name=name)


# ---- skew-safe form ------------------------------------------------------------

SLICE_ROWS = 100_000


def add_sequence_features_skew_safe(df: DataFrame, key_sets: list[list[str]], order: list[str] | None = None,
                                    features: tuple[str, ...] = ALL_FEATURES, t: str = TIME,
                                    dtype: str = "long", hot_rows: int = HOT_KEY_ROWS,
                                    slice_rows: int = SLICE_ROWS, within: tuple[str, ...] = ()) -> DataFrame:
    """:func:`add_sequence_features` that never puts one huge group into one task.

    Every key set must contain the first key of ``key_sets[0]`` (the user for
    the default sets). Values of that key with more than ``hot_rows`` rows are
    hot. There are at most ``rows / hot_rows`` of them, so they are collected
    first (see :mod:`clicklens.operators.skew`). Rows of other keys take the plain
    window plan (one exchange on the leading key) in tasks of limited size. Rows of hot keys are stored in slices of the
    full order, of about ``slice_rows`` rows each. Each (group, slice) piece is windowed on its own. Per-piece summaries (row count, first
    and last time) are ordered per group to give each piece its row offset and
    its neighbours across slice borders. Slices follow the window order, so
    the results equal the plain plan exactly.
    """
    order = list(order or SEQUENCE_ORDER)
    if order[0] != t:
        order = [t] + [c for c in order if c != t]
    lead_key = key_sets[0][0]
    if any(lead_key not in ks for ks in key_sets):
        return add_sequence_features(df, key_sets, order, features, t, dtype, within)
    count, hot = rows_and_hot_keys(df, lead_key, hot_rows)
    normal = df.where(~is_hot(lead_key, hot) | F.col(lead_key).isNull()) if hot else df
    plain = add_sequence_features(in_tasks(normal, count, lead_key), key_sets, order, features, t, dtype, within)
    if not hot:
        return plain
    heavy = df.where(is_hot(lead_key, hot))
    split = _sliced_sequence_features(heavy, key_sets, order, features, t, dtype, slice_rows, within)
    return plain.unionByName(split.select(*plain.columns))


def _sliced_sequence_features(rows: DataFrame, key_sets, order, features, t, dtype, slice_rows,
                              within=()) -> DataFrame:
    # Slices are ranges of the full order tuple, so a busy second is split by its tie-breaks;
    # rows equal in every order column stay together and keep their relative order.
    slices = -(-rows.count() // slice_rows)
    sliced = stored(rows.repartitionByRange(max(1, slices), *order).withColumn("_slice", F.spark_partition_id()),
                    "slices")
    out = sliced
    for keys in key_sets:
        piece = [*keys, *within, "_slice"]
        w = Window.partitionBy(*piece).orderBy(*order)
        local = out.withColumns({
            "_pos": F.row_number().over(w) - 1, "_prev_t": F.lag(t).over(w), "_next_t": F.lead(t).over(w)})
        # Summaries come from the sliced rows, not from the features so far: the plan grows by a step per key set.
        pw = Window.partitionBy(*keys, *within).orderBy("_slice")
        pall = pw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        pieces = sliced.groupBy(*piece).agg(
            F.count(F.lit(1)).alias("_pn"), F.min(t).alias("_pf"), F.max(t).alias("_pl")).select(
            *[F.col(c).alias(f"_p{c}") for c in piece],
            F.coalesce(F.sum("_pn").over(pw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
            F.lag("_pl").over(pw).alias("_before_t"),
            F.lead("_pf").over(pw).alias("_after_t"),
            F.sum("_pn").over(pall).alias("_total"))
        same = F.lit(True)
        for c in piece:
            same = same & F.col(c).eqNullSafe(F.col(f"_p{c}"))  # rows without a key stay, too
        joined = local.join(pieces, same)
        ok = _keys_present(keys)
        cols = {}
        for feat in features:
            if feat == NEXT:
                cols[next_name(keys)] = F.when(ok, F.coalesce(F.col("_next_t"), F.col("_after_t")) - F.col(t))
            elif feat == PREV:
                cols[prev_name(keys)] = F.when(ok, F.col(t) - F.coalesce(F.col("_prev_t"), F.col("_before_t")))
            elif feat == CUMCOUNT:
                cols[cumcount_name(keys, t)] = F.when(ok, F.col("_pos") + F.col("_off"))
            elif feat == COUNT:
                cols[count_name(keys)] = F.when(ok, F.col("_total"))
        out = joined.select(*out.columns, *[v.cast(dtype).alias(k) for k, v in cols.items()])
    return out.drop("_slice")
