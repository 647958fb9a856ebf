"""number_rows must equal row_number() over the same order, also for a hot
group spread over many partitions, null keys and a global numbering."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators.numbering import number_rows, running_total


def test_matches_row_number_with_hot_and_null_groups(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97).alias("k"),
        (F.col("id") * 7919 % 20011).alias("v"))
    df = df.unionByName(spark.createDataFrame([(None, 5), (None, 3)], "k long, v long"))
    got = number_rows(df, [F.col("v").desc()], by=["k"])
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc())))
    joined = got.join(want, [got.k.eqNullSafe(want.k), got.v == want.v])
    assert joined.count() == df.count()
    assert joined.filter(F.col("position") != F.col("p")).count() == 0


def test_global_numbering_is_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 31 % 5003).alias("v"))
    got = number_rows(df, [F.col("v").asc()])
    stats = got.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(stats) == (1, 5000, 5000)
    first = got.orderBy("position").first()
    assert first["v"] == 0


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long, v long")
    assert number_rows(df, ["v"], by=["k"]).count() == 0


def test_identical_copies_in_one_group(spark):
    copies = spark.range(0, 30000).select(F.lit(1).alias("k"), F.lit(5).alias("v"))
    others = spark.range(0, 3000).select((F.col("id") % 7 + 2).alias("k"), F.col("id").alias("v"))
    df = copies.unionByName(others)
    got = number_rows(df, [F.col("v").asc()], by=["k"])
    hot = got.filter(F.col("k") == 1).agg(F.min("position"), F.max("position"), F.count_distinct("position"))
    assert tuple(hot.first()) == (1, 30000, 30000)
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy("v")))
    assert got.filter(F.col("k") != 1).join(want, ["k", "v"]).filter(F.col("position") != F.col("p")).count() == 0


def test_running_positions_match_row_number(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 3 == 1, F.col("id") % 97).alias("k"),
        F.when(F.col("id") != 8, F.col("id") * 7919 % 20011).alias("v"))
    got = running_total(df, F.lit(1), [F.col("v").desc()], by=["k"], step=F.floor(F.col("v") / 500),
                        name="position", falling=True)
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc())))
    joined = got.join(want, [got.k.eqNullSafe(want.k), got.v.eqNullSafe(want.v)])
    assert joined.count() == df.count()
    assert joined.filter(F.col("position") != F.col("p")).count() == 0
