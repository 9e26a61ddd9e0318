"""Skew-safe ordering helpers against brute force, with one key holding most rows."""

import random

from pyspark.sql import functions as F

from loglens.operators.ranking import top_k_per_group
from loglens.operators.sequence import dense_index, preceding_max, prefix_sums


def test_preceding_max_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for key, n in (("hot", 4000), ("a", 30), ("b", 1)):
        order = rng.sample(range(n * 5), n)
        rows += [(key, o, rng.choice([None, rng.randint(0, 10_000)])) for o in order]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint").repartition(7)
    for inclusive in (False, True):
        got = {
            (r.k, r.o): r.m
            for r in preceding_max(df, ["k"], "o", "v", "m", block_size=97, inclusive=inclusive).collect()
        }
        for k, o, _ in rows:
            vals = [v for k2, o2, v in rows if k2 == k and (o2 < o or (inclusive and o2 == o)) and v is not None]
            assert got[(k, o)] == (max(vals) if vals else None)


def test_dense_index_is_gapless_and_ordered(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", "zz", "Z"]), rng.randint(0, 500)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a string, b bigint").repartition(4)
    got = dense_index(df, "a", "b", "n", block_size=37).collect()
    assert sorted(r.n for r in got) == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.n)] == sorted(rows)


def test_top_k_per_group_with_a_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot", f"t{i}", rng.randint(0, 100)) for i in range(3000)]
    rows += [("cold", f"t{i}", rng.randint(0, 100)) for i in range(2)]
    df = spark.createDataFrame(rows, "g string, task string, d bigint")
    order = [F.col("d").desc(), F.col("task").asc()]
    got = {(r.g, r.rank): r.task for r in top_k_per_group(df, ["g"], order, 3, ["task"]).collect()}
    for g in ("hot", "cold"):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        for rank, r in enumerate(best, start=1):
            assert got[(g, rank)] == r[1]
    assert len(got) == 5


def test_prefix_sums_match_brute_force(spark):
    rng = random.Random(9)
    rows = [(f"k{rng.randint(0, 40):03d}", i, rng.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i bigint, v bigint")
    got = {(r.k, r.i): r.p for r in prefix_sums(df, ["k", "i"], "v", "p").collect()}
    running = 0
    for k, i, v in sorted(rows):
        assert got[(k, i)] == running
        running += v


def tasks_holding(df, column, value):
    return df.where(F.col(column) == value).select(F.spark_partition_id().alias("p")).distinct().count()


def test_one_huge_key_is_spread_over_several_tasks(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    original = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = [("hot", i, i % 97) for i in range(5000)] + [("cold", i, i) for i in range(10)]
        df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
        numbered = dense_index(df, "k", "o", "n", block_size=500)
        assert tasks_holding(numbered, "k", "hot") > 1
        running = preceding_max(df, ["k"], "o", "v", "m", block_size=500)
        assert tasks_holding(running, "k", "hot") > 1
    finally:
        spark.conf.set(key, original)
