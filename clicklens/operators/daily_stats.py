"""Daily statistics of each key's clicks, which add up to those of any number of days.

For the clicks of one target day, :func:`clicklens.operators.history.attach_history_stats`
reads all clicks of the days before. For many target days that would read each click
once per day of history. Here every click is summed up once, by key and day, and the
history of a target day is put together from at most ``gap`` daily rows of a key.

Values are held as their count, mean and sum of squared distances from the mean;
what days differ by is added when they are put together. Distinct values are held as
sketches, whose union counts a value of several days once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.history import history_mean_name, history_uniq_name, history_var_name
from clicklens.schema import DISTINCT_PAIRS, STAT_PAIRS

#: Base-2 logarithm of a sketch's size; the relative standard error is about 1.04 / sqrt(2 ** 14), or 0.8 %.
SKETCH_SIZE = 14


def _of_key(pairs: list[tuple[str, str]], key: str) -> list[str]:
    return [a for k, a in pairs if k == key]


def daily_key_stats(clicks: DataFrame, stat_pairs: list[tuple[str, str]] | None = None,
                    distinct_pairs: list[tuple[str, str]] | None = None, day: str = "day") -> DataFrame:
    """One row per key column, key and day: ``key``, ``value``, ``day`` and the statistics of that key's pairs.

    An attribute ``a`` has ``n_a``, ``mean_a`` and ``spread_a``, without its NULL
    values; a counted column ``c`` has ``distinct_c``. What a key column has no
    pair for is NULL. A click without a key or a day is in no row. The rows of a
    day depend on its clicks alone, so those of later days can be added.
    """
    stat_pairs = STAT_PAIRS if stat_pairs is None else stat_pairs
    distinct_pairs = DISTINCT_PAIRS if distinct_pairs is None else distinct_pairs
    table = None
    for key in dict.fromkeys(k for k, _ in [*stat_pairs, *distinct_pairs]):
        stats: list[Column] = []
        for a in _of_key(stat_pairs, key):
            x = F.col(a).cast("double")
            stats += [F.count(x).alias(f"n_{a}"), F.avg(x).alias(f"mean_{a}"),
                      (F.var_pop(x) * F.count(x)).alias(f"spread_{a}")]
        stats += [F.hll_sketch_agg(c, SKETCH_SIZE).alias(f"distinct_{c}") for c in _of_key(distinct_pairs, key)]
        rows = (clicks.where(F.col(key).isNotNull() & F.col(day).isNotNull())
                .groupBy(F.col(key).alias("value"), F.col(day).cast("int").alias("day")).agg(*stats)
                .select(F.lit(key).alias("key"), "*"))
        table = rows if table is None else table.unionByName(rows, allowMissingColumns=True)
    return table


def stats_before(daily: DataFrame, key: str, gap: int, stat_pairs: list[tuple[str, str]],
                 distinct_pairs: list[tuple[str, str]]) -> DataFrame:
    """``value``, ``day`` and the statistics of the ``gap`` days before, for each day on which a key has clicks.

    A key has one row a day, so a window holds at most ``gap`` rows, however busy
    the key is. Days without any history are left out. A variance is exact to about
    1e-15 times the squared mean.
    """
    before = Window.partitionBy("value").orderBy("day").rangeBetween(-gap, -1)
    sums = {"_days": F.count(F.lit(1)).over(before)}
    out = []
    for a in _of_key(stat_pairs, key):
        n, mean = F.col(f"n_{a}"), F.col(f"mean_{a}")
        sums |= {f"_n_{a}": F.sum(n).over(before), f"_sum_{a}": F.sum(n * mean).over(before),
                 f"_squares_{a}": F.sum(F.col(f"spread_{a}") + n * mean * mean).over(before)}
        total = F.nullif(F.col(f"_n_{a}"), F.lit(0))
        spread = F.greatest(F.col(f"_squares_{a}") - F.col(f"_sum_{a}") * F.col(f"_sum_{a}") / total, F.lit(0.0))
        out += [(F.col(f"_sum_{a}") / total).alias(history_mean_name(key, a, gap)),
                F.when(total > 1, spread / F.nullif(total - 1, F.lit(0))).alias(history_var_name(key, a, gap))]
    for c in _of_key(distinct_pairs, key):
        sums[f"_union_{c}"] = F.hll_union_agg(f"distinct_{c}").over(before)
        out.append(F.hll_sketch_estimate(f"_union_{c}").cast("long").alias(history_uniq_name(key, c, gap)))
    return daily.where(F.col("key") == key).withColumns(sums).where("_days > 0").select("value", "day", *out)


def attach_stats_before(rows: DataFrame, daily: DataFrame, gap: int = 7,
                        stat_pairs: list[tuple[str, str]] | None = None,
                        distinct_pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Give each of ``rows`` the statistics of its keys over the ``gap`` days before its own ``day``.

    ``daily`` must hold those days and the days of ``rows`` themselves. Keys that are
    NULL or have no history get NULL.
    """
    stat_pairs = STAT_PAIRS if stat_pairs is None else stat_pairs
    distinct_pairs = DISTINCT_PAIRS if distinct_pairs is None else distinct_pairs
    for key in dict.fromkeys(k for k, _ in [*stat_pairs, *distinct_pairs]):
        stats = stats_before(daily, key, gap, stat_pairs, distinct_pairs) \
            .withColumnsRenamed({"value": "_value", "day": "_day"})
        rows = rows.join(stats, (rows[key] == stats["_value"]) & (rows["day"] == stats["_day"]), "left") \
            .drop("_value", "_day")
    return rows
