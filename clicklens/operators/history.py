"""Point-in-time history features: what each entity did on earlier days.

The base table is daily activity: clicks and purchases per key of every key
set per day. It is one aggregation with grouping sets, so the click table is
read and shuffled once for all key sets, and partial aggregation collapses a
hot key (a very active user, the unknown brand) before the shuffle.

History counts of a target day ``d`` and gap ``g`` sum the activity of days
``d-g .. d-1``; the target day and later days never count, so no label of the
target day leaks into a feature. A key with no history click gets NULL counts
(not 0); a key whose history labels are all 0 or NULL gets 0 purchases.

Each click of the target day then receives the history of its own keys through
a left join per key set. Adaptive execution broadcasts a history side whose
measured size is small and splits hot keys of a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.time import day_range_predicate
from clicklens.operators.skew import HOT_KEY_ROWS, in_tasks, is_hot, rows_and_hot_keys
from clicklens.schema import (
    DISTINCT_PAIRS, HISTORY_GAPS, K9, LABEL, RAW_KEY_COLUMNS, STAT_PAIRS, TARGET_DAY, TIME, key_name,
    key_set_label,
)


def query_name(keys, gap: int) -> str:
    return f"{key_name(keys)}_{gap}_query"


def conver_name(keys, gap: int) -> str:
    return f"{key_name(keys)}_{gap}_conver"


def days_between(df: DataFrame, first_day: int, last_day: int, day: str = "day") -> DataFrame:
    """Clicks with ``first_day <= day <= last_day``.

    On a day-partitioned table this prunes partitions. When the table also has
    the raw click time, the same range is stated on it, so a scan of raw logs
    skips row groups outside the days.
    """
    cond = F.col(day).between(first_day, last_day)
    if TIME in df.columns:
        cond = cond & day_range_predicate(TIME, first_day, last_day)
    return df.where(cond)


def history_slice(df: DataFrame, target_day: int, gap: int, day: str = "day") -> DataFrame:
    """Clicks of the ``gap`` days before ``target_day``; the target day is excluded."""
    return days_between(df, target_day - gap, target_day - 1, day)


def target_day_rows(df: DataFrame, target_day: int = TARGET_DAY, day: str = "day") -> DataFrame:
    """Clicks of one day; on a day-partitioned table this prunes to one partition."""
    return days_between(df, target_day, target_day, day)


def daily_key_activity(clicks: DataFrame, key_sets: list[list[str]] | None = None,
                       key_columns: list[str] | None = None, day: str = "day",
                       label: str = LABEL) -> DataFrame:
    """Clicks and purchases per key set, key values and day, in long format.

    Output: ``key_set`` (names joined by '+'), every key column (NULL outside
    the set), ``day``, ``clicks`` (rows, repeats counted) and ``conversions``
    (sum of the label with NULL as 0).
    """
    key_sets = [list(k) for k in (key_sets or K9)]
    key_columns = list(key_columns or RAW_KEY_COLUMNS)
    sets = [[F.col(k) for k in ks] + [F.col(day)] for ks in key_sets]
    agg = clicks.groupingSets(sets, *[F.col(k) for k in key_columns], F.col(day)).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum(F.coalesce(F.col(label).cast("long"), F.lit(0))).alias("conversions"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id has one bit per grouping column, the first column most significant;
    # a bit is 1 when that column is aggregated away.
    all_cols = key_columns + [day]
    label_expr = None
    for ks in key_sets:
        gid = sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in ks and c != day)
        cond = F.col("_gid") == gid
        label_expr = F.when(cond, F.lit(key_set_label(ks))) if label_expr is None \
            else label_expr.when(cond, F.lit(key_set_label(ks)))
    return agg.select(
        label_expr.alias("key_set"),
        *[F.col(k) for k in key_columns],
        F.col(day).cast("int").alias(day),
        F.col("clicks").cast("long"),
        F.col("conversions").cast("long"),
    )


def history_counts(activity: DataFrame, target_day: int = TARGET_DAY,
                   gaps: tuple[int, ...] = HISTORY_GAPS, day: str = "day") -> DataFrame:
    """Per key set and key: clicks and purchases over each history gap.

    Reads the long daily-activity table, so the cost is proportional to the
    number of (key, day) pairs, not to the number of clicks.
    """
    widest = max(gaps)
    base = activity.where(F.col(day).between(target_day - widest, target_day - 1))
    key_cols = [c for c in activity.columns if c not in ("key_set", day, "clicks", "conversions")]
    aggs = []
    for g in gaps:
        in_gap = F.col(day) >= target_day - g
        aggs.append(F.sum(F.when(in_gap, F.col("clicks"))).cast("long").alias(f"q{g}"))
        aggs.append(F.sum(F.when(in_gap, F.col("conversions"))).cast("long").alias(f"c{g}"))
    return base.groupBy("key_set", *key_cols).agg(*aggs)


def history_counts_by_day(activity: DataFrame, gaps: tuple[int, ...] = HISTORY_GAPS, day: str = "day") -> DataFrame:
    """:func:`history_counts` of every day on which a key has clicks, with the day.

    Each key has one activity row a day, so its window holds no more rows than
    there are days, however busy the key is.
    """
    keys = [c for c in activity.columns if c not in (day, "clicks", "conversions")]
    counts = []
    for g in gaps:
        before = Window.partitionBy(*keys).orderBy(day).rangeBetween(-g, -1)
        counts += [F.sum("clicks").over(before).alias(f"q{g}"), F.sum("conversions").over(before).alias(f"c{g}")]
    return activity.select(*keys, day, *counts).where(F.col(f"q{max(gaps)}").isNotNull())


def attach_history_counts(rows: DataFrame, counts: DataFrame,
                          key_sets: list[list[str]] | None = None,
                          gaps: tuple[int, ...] = HISTORY_GAPS, also_on: tuple[str, ...] = ()) -> DataFrame:
    """Left-join each key set's history counts onto ``rows``.

    Adds ``{keys}_{g}_query`` and ``{keys}_{g}_conver`` for every key set and
    gap. ``also_on`` names further columns that must agree, such as the day of
    counts that differ by day.
    """
    key_sets = [list(k) for k in (key_sets or K9)]
    out = rows
    for ks in key_sets:
        side = counts.where(F.col("key_set") == key_set_label(ks)).select(
            *[F.col(k).alias(f"_h_{k}") for k in (*ks, *also_on)],
            *[F.col(f"q{g}").alias(query_name(ks, g)) for g in gaps],
            *[F.col(f"c{g}").alias(conver_name(ks, g)) for g in gaps],
        )
        cond = None
        for k in (*ks, *also_on):
            c = out[k] == side[f"_h_{k}"]
            cond = c if cond is None else cond & c
        out = out.join(side, cond, "left").drop(*[f"_h_{k}" for k in (*ks, *also_on)])
    return out


def history_count_columns(key_sets: list[list[str]] | None = None,
                          gaps: tuple[int, ...] = HISTORY_GAPS, queries: bool = True,
                          conversions: bool = True, interleave: bool = True) -> list[str]:
    """Output column names of the history counts, in a stable order.

    ``interleave`` gives gap by gap, key set by key set, query then conver.
    Otherwise gap by gap, all queries and then all conversions.
    """
    key_sets = [list(k) for k in (key_sets or K9)]
    names = []
    for g in gaps:
        if interleave:
            for ks in key_sets:
                if queries:
                    names.append(query_name(ks, g))
                if conversions:
                    names.append(conver_name(ks, g))
        else:
            if queries:
                names += [query_name(ks, g) for ks in key_sets]
            if conversions:
                names += [conver_name(ks, g) for ks in key_sets]
    return names


# ---- history statistics (means, variances, distinct counts) ----------------

def history_mean_name(key: str, attr: str, gap: int) -> str:
    return f"{key}_{attr}_{gap}_mean"


def history_var_name(key: str, attr: str, gap: int) -> str:
    return f"{key}_{attr}_{gap}_var"


def history_uniq_name(key: str, counted: str, gap: int) -> str:
    return f"{key}_{counted}_{gap}_uniq"


def _by_key(pairs):
    grouped: dict[str, list[str]] = {}
    for k, a in pairs:
        grouped.setdefault(k, []).append(a)
    return grouped


def attach_history_stats(rows: DataFrame, history: DataFrame, gap: int = 7,
                         mean_pairs=None, var_pairs=None, distinct_pairs=None,
                         approx: bool = False, lg_config_k: int = 14) -> DataFrame:
    """Attach per-key history means, sample variances and distinct counts.

    ``history`` is the already-sliced history (days before the target day)
    with decoded levels and NaN turned into NULL. Statistics of one key are
    computed in a single aggregation; one join per key attaches them. With
    ``approx`` the distinct counts come from HLL sketches of ``lg_config_k``
    (relative standard error about 1.04 / sqrt(2**lg_config_k); small
    cardinalities are kept as exact coupon lists).
    """
    mean_pairs = STAT_PAIRS if mean_pairs is None else mean_pairs
    var_pairs = STAT_PAIRS if var_pairs is None else var_pairs
    distinct_pairs = DISTINCT_PAIRS if distinct_pairs is None else distinct_pairs
    keys = []
    for k, _ in list(mean_pairs) + list(var_pairs) + list(distinct_pairs):
        if k not in keys:
            keys.append(k)
    means, vars_, uniq = _by_key(mean_pairs), _by_key(var_pairs), _by_key(distinct_pairs)
    out = rows
    for k in keys:
        aggs: list[Column] = []
        aggs += [F.avg(F.col(a).cast("double")).alias(history_mean_name(k, a, gap)) for a in means.get(k, [])]
        aggs += [F.var_samp(F.col(a).cast("double")).alias(history_var_name(k, a, gap)) for a in vars_.get(k, [])]
        for c in uniq.get(k, []):
            if approx:
                est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k))
            else:
                est = F.count_distinct(F.col(c))
            aggs.append(est.cast("long").alias(history_uniq_name(k, c, gap)))
        side = history.where(F.col(k).isNotNull()).groupBy(F.col(k).alias(f"_h_{k}")).agg(*aggs)
        out = out.join(side, out[k] == side[f"_h_{k}"], "left").drop(f"_h_{k}")
    return out


def attach_history_counts_shared(rows: DataFrame, counts: DataFrame,
                                 key_sets: list[list[str]] | None = None,
                                 gaps: tuple[int, ...] = HISTORY_GAPS, lead_key: str = "user_id",
                                 hot_rows: int = HOT_KEY_ROWS, also_on: tuple[str, ...] = ()) -> DataFrame:
    """:func:`attach_history_counts` with one exchange for all key sets that contain ``lead_key``.

    The rows and the history counts of those sets are unioned and each count
    is spread over its group with an unordered window. Every window is
    partitioned by a superset of ``lead_key``, so one hash exchange on
    ``lead_key`` serves them all, instead of one shuffle of the rows per join. It
    deals them to as many tasks as their number asks for.
    A missing key has no history on either path. Values of ``lead_key`` with
    more than ``hot_rows`` rows or history counts take the join path, where adaptive
    execution splits the skewed partitions. There are at most ``rows / hot_rows`` of them, so they are collected first and the join
    path is planned only when there are any. Key sets
    without ``lead_key`` are joined; their history side is usually small
    enough for adaptive execution to broadcast.
    """
    key_sets = [list(k) for k in (key_sets or K9)]
    lead_sets = [ks for ks in key_sets if lead_key in ks]
    other_sets = [ks for ks in key_sets if lead_key not in ks]
    if not lead_sets:
        return attach_history_counts(rows, counts, key_sets, gaps, also_on)
    lead_counts = counts.where(F.col("key_set").isin([key_set_label(ks) for ks in lead_sets]))
    (n_rows, busy), (n_counts, varied) = (rows_and_hot_keys(df, lead_key, hot_rows) for df in (rows, lead_counts))
    hot = sorted({*busy, *varied})
    normal = rows.where(~is_hot(lead_key, hot) | F.col(lead_key).isNull()) if hot else rows

    # A click's columns and a key set's counts are one column each, so that the many rows of counts stay narrow.
    keys = list(dict.fromkeys(k for ks in (*lead_sets, also_on) for k in ks))
    merged = normal.select(*keys, F.struct(*[normal[c] for c in rows.columns]).alias("_row"))
    sides = (lead_counts.where(~is_hot(lead_key, hot)) if hot else lead_counts).select(
        *keys, F.col("key_set").alias("_set"), F.struct(*[f"{n}{g}" for n in "qc" for g in gaps]).alias("_counts"))
    merged = in_tasks(merged.unionByName(sides, allowMissingColumns=True), n_rows + n_counts, lead_key)
    found = {}
    for i, ks in enumerate(lead_sets):
        known = F.lit(True)
        for k in (*ks, *also_on):
            known = known & F.col(k).isNotNull()
        of_set = F.when(F.col("_set") == key_set_label(ks), F.col("_counts"))
        found[f"_found{i}"] = F.when(known, F.max(of_set).over(Window.partitionBy(*ks, *also_on)))
    out = merged.withColumns(found).where(F.col("_row").isNotNull()).select("_row.*", *[
        F.col(f"_found{i}.{n}{g}").alias(name(ks, g))
        for i, ks in enumerate(lead_sets) for n, name in (("q", query_name), ("c", conver_name)) for g in gaps])
    if hot:
        heavy_out = attach_history_counts(*(df.where(is_hot(lead_key, hot)) for df in (rows, lead_counts)),
                                          lead_sets, gaps, also_on)
        out = out.unionByName(heavy_out.select(*out.columns))
    return attach_history_counts(out, counts, other_sets, gaps, also_on) if other_sets else out
