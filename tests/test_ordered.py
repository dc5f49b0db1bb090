"""Running values across blocks, quartile fences and record histories."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.ordered import ordered_blocks, with_neighbour, with_running_total
from tessera.operators.outliers import outside_fences, quartiles
from tests.helpers import rows


@pytest.fixture(scope="module")
def values():
    """One large group and several small ones, all values different inside a group."""
    rng = random.Random(3)
    return [(g, v, rng.randrange(9)) for g, size in (("large", 900), ("small", 5), ("one", 1)) for v in rng.sample(range(5000), size)]


def test_groups_are_split_and_still_run_on(spark, scratch, values):
    df = spark.createDataFrame(values, "g string, v int, n bigint").repartition(7)
    blocks = ordered_blocks(df, ["g", "v"], f"{scratch}/blocks").where("v % 3 <> 0")
    got = with_neighbour(blocks, "g", "v", "n", "before")
    got = with_neighbour(got, "g", "v", "v", "after", following=True)
    got = with_running_total(got, "g", "v", "n", "reached")
    expected = []
    for group in {g for g, _, _ in values}:
        own = sorted((v, n) for g, v, n in values if g == group and v % 3)
        expected += [(group, v, n, own[k - 1][1] if k else None, own[k + 1][0] if k + 1 < len(own) else None,
                      sum(x for _, x in own[:k + 1]), sum(x for _, x in own)) for k, (v, n) in enumerate(own)]
    assert rows(got.select("g", "v", "n", "before", "after", "reached", "total")) == sorted(
        expected, key=lambda r: tuple((x is None, str(x)) for x in r))
    with_adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split = ordered_blocks(df, ["g", "v"], f"{scratch}/split")
        assert split.where("g = 'large'").select("block").distinct().count() > 3
        again = with_running_total(with_neighbour(split, "g", "v", "n", "before"), "g", "v", "n", "reached")
        large = sorted((v, n) for g, v, n in values if g == "large")
        assert [(r.before, r.reached) for r in again.where("g = 'large'").orderBy("v").collect()] == [
            (large[k - 1][1] if k else None, sum(x for _, x in large[:k + 1])) for k in range(len(large))]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_adaptive)


def test_fences_are_exact_for_the_largest_numbers(spark, scratch):
    low, high = -2**63, 2**63 - 1
    groups = {"edge": [0, 10, 20, 30, 45, 46, -15, -20, -21, 10, 10, 20, 20], "flat": [5] * 9 + [6], "wide": [low, low, high, high],
              "far": [high - 1] * 5 + [high, low], None: [1, 1, 1, 2], "single": [7]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "name string, v bigint").withColumn("who", F.struct("name"))
    found = df.join(quartiles(df, "who", "v", f"{scratch}/counts"), "who")
    got = rows(found.where(outside_fences(F.col("v"), F.col("q1"), F.col("q3"))).select("name", "v", "q1", "q3"))
    expected = []
    for name, vs in groups.items():
        order = sorted(vs)
        q1, q3 = (order[-(-len(order) * k // 4) - 1] for k in (1, 3))
        expected += [(name, v, q1, q3) for v in vs if 2 * (q1 - v) > 3 * (q3 - q1) or 2 * (v - q3) > 3 * (q3 - q1)]
    assert got == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r)) and len(got) >= 4
    assert quartiles(df.where("false"), "who", "v", f"{scratch}/none").count() == 0
