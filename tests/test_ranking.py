"""Exact ranks from range partitions equal plain global window ranks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklens.operators.encode import fit_id_dictionaries
from clicklens.operators.ranking import dense_codes, in_ranges, rank_by_distinct_keys


def skewed(spark):
    # Made-up values for the test: one hot value holds a third of the rows, plus NULLs and negatives.
    return spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7))
        .when(F.col("id") % 101 == 0, F.lit(None))
        .otherwise((F.col("id") * 7919) % 1000 - 300).cast("long").alias("v"),
        (F.col("id") % 13).alias("tie"))


def test_values_are_placed_in_several_ranges(spark):
    # Without adaptive execution, small ranges aren't merged.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        placed = in_ranges(skewed(spark).select("v").distinct(), ["v"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len({r._range for r in placed}) > 3
    in_order = sorted(placed, key=lambda r: (r._range, r._place))
    assert [r.v for r in in_order] == sorted((r.v for r in placed), key=lambda v: (v is not None, v or 0))


def test_codes_in_groups_of_unlike_sizes(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = skewed(spark).where("v is not null").withColumn("group", F.when(F.col("v") < 600, "a").otherwise("b"))
        got = {(r.group, r.v): r.code for r in dense_codes(df, ["group"], "v").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    values = {g: sorted({r.v for r in df.collect() if r.group == g}) for g in "ab"}
    assert got == {(g, v): i for g in "ab" for i, v in enumerate(values[g])}


def test_dictionaries_keep_the_missing_value_only_where_asked(spark):
    df = spark.createDataFrame([(5, 5), (-1, -1), (-7, -7), (None, None), (5, 9)], "shop long, brand long")
    got = {(r.column_name, r.raw_id): r.code for r in fit_id_dictionaries(df, ["shop"], ["brand"]).collect()}
    assert got == {("shop", -7): 0, ("shop", -1): 1, ("shop", 5): 2,
                   ("brand", -7): 0, ("brand", -1): -1, ("brand", 5): 1, ("brand", 9): 2}


def test_dictionaries_of_an_empty_table(spark):
    assert fit_id_dictionaries(spark.createDataFrame([], "shop long"), ["shop"], []).collect() == []


def test_rank_by_distinct_keys_with_hot_tuple(spark):
    # Made-up rows for the test: a third of them are copies of one (t, id) pair, plus NULLs.
    df = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id") % 997).cast("long").alias("t"),
        F.when(F.col("id") % 3 == 0, F.lit(42))
        .when(F.col("id") % 211 == 0, F.lit(None)).otherwise(F.col("id") % 13).cast("long").alias("iid"))
    want = df.withColumn("r", F.rank().over(Window.orderBy("t", "iid")))

    def key(r):
        return (r.t, r.iid is not None, r.iid or 0, r.r)
    for adaptive in ("false", "true"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        got = rank_by_distinct_keys(df, ["t", "iid"], name="r").select("t", "iid", "r").collect()
        assert sorted(got, key=key) == sorted(want.select("t", "iid", "r").collect(), key=key)
