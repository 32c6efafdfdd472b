"""Range-partitioned row numbering equals a plain window, for any partition count."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nftlake.operators.ranking import number_rows, top_k_per_group


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("partitions", [1, 3, 16, None])
def test_number_rows_matches_window(spark, partitions):
    rnd = random.Random(7)
    rows = [(rnd.choice(["g1", "g2", None, "hot", "hot", "hot"]), rnd.randint(0, 5), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, score int, key string")
    order = [F.col("score").desc(), F.col("key").asc()]
    got = number_rows(df, order, within=["g"], name="rn", partitions=partitions)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert collected(got) == collected(want)
    whole = number_rows(df, [F.col("g").asc_nulls_last(), *order], name="rn", partitions=partitions)
    want_whole = df.withColumn("rn", F.row_number().over(Window.orderBy(F.col("g").asc_nulls_last(), *order)))
    assert collected(whole) == collected(want_whole)


def test_salted_top_k_is_exact(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["m1", "m2"]), f"t{i}", rnd.randint(1, 20)) for i in range(400)]
    df = spark.createDataFrame(rows, "month string, token string, count int")
    order = [F.col("count").desc(), F.col("token").asc()]
    got = top_k_per_group(df, ["month"], order, 5, salt_of=F.col("token"), salts=7)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order))).where("rank <= 5")
    assert collected(got) == collected(want.withColumn("rank", F.col("rank").cast("bigint")))


@pytest.mark.parametrize("partitions", [1, 4, 32, None])
def test_following_matches_lead(spark, partitions):
    from nftlake.operators.ranking import following

    rnd = random.Random(11)
    groups = ["hot"] * 6 + ["a", "b", None]
    rows = [(rnd.choice(groups), rnd.randint(0, 50), f"k{i:04d}", rnd.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, key string, v int")
    order = [F.col("t").asc(), F.col("key").asc()]
    got = following(df, ["g"], order, ["v", "key"], k=3, partitions=partitions)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("*", *[F.lead(c, j).over(w).alias(f"next{j}_{c}") for j in (1, 2, 3) for c in ("v", "key")])
    assert collected(got.select(*want.columns)) == collected(want)
