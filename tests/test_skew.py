"""Skew-safe operators give the same rows as their plain forms when one key dominates."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubgraph.operators.audit import running_max_before
from pubgraph.operators.skew import hot_keys, join_unique_on_key
from pubgraph.sources.records import rank_by_key


def skewed(spark, n=4000):
    # Made-up rows: key "hot" holds half of them, the rest spread over 500 keys, a few nulls.
    rows = [(i, "hot" if i % 2 == 0 else f"k{i % 500}", (i * 7919) % 1000 if i % 13 else None) for i in range(n)]
    return spark.createDataFrame(rows, "seq long, key string, v long")


def test_hot_keys_are_bounded(spark):
    big = skewed(spark)
    assert [r.key for r in hot_keys(big.select("key"), "key", share=0.01).collect()] == ["hot"]


def test_join_unique_on_key_matches_plain_join(spark):
    big = skewed(spark)
    small = big.groupBy("key").agg(F.min("seq").alias("first")).filter(F.col("key") != "k7")
    hot = hot_keys(big.select("key"), "key", share=0.01)
    for how in ["inner", "left"]:
        got = sorted(tuple(r) for r in join_unique_on_key(big, small, "key", how, hot=hot).collect())
        expected = sorted(tuple(r) for r in big.join(small, "key", how).collect())
        assert got == expected


def test_running_max_before_matches_window(spark):
    big = skewed(spark)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    expected = sorted(tuple(r) for r in big.withColumn("m", F.max("v").over(w)).collect())
    got = sorted(tuple(r) for r in running_max_before(big, "key", "seq", "v", "m").select("seq", "key", "v", "m").collect())
    assert got == expected


def test_rank_by_key_is_dense_and_ordered(spark):
    big = skewed(spark).sample(fraction=0.5, seed=3)
    ranked = rank_by_key(big, "seq").orderBy("seq").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))


def test_null_keys_pass_through(spark):
    # Made-up rows where a third of the keys are null.
    rows = [(i, None if i % 3 == 0 else f"k{i % 7}") for i in range(300)]
    big = spark.createDataFrame(rows, "seq long, key string")
    small = spark.createDataFrame([(f"k{i}", i) for i in range(5)], "key string, n long")
    for how in ["inner", "left"]:
        got = sorted(map(tuple, join_unique_on_key(big, small, "key", how).select("seq", "key", "n").collect()), key=str)
        expected = sorted(map(tuple, big.join(small, "key", how).select("seq", "key", "n").collect()), key=str)
        assert got == expected


def test_running_totals_match_window(spark):
    from pubgraph.operators.audit import running_totals

    rows = [(i * 3 + 1, i % 7, (i * 31) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "o long, a long, b long")
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    expected = sorted(tuple(r) for r in df.select("o", F.sum("a").over(w).alias("a"), F.sum("b").over(w).alias("b")).collect())
    got = sorted(tuple(r) for r in running_totals(df, "o", ["a", "b"]).select("o", "a", "b").collect())
    assert got == expected
