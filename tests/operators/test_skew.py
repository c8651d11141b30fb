from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.building import at, make_df
from tests.comparing import collect_sorted_rows
from tillflow.operators import skew
from tillflow.operators.ordered import BlockedWindow, RunningSum
from tillflow.operators.skew import HotKeys, join_dimension

NUM_ROWS = 30_000


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    return spark.range(NUM_ROWS, numPartitions=64).select(
        key.alias("key"), "id", lit(at()).alias("time")
    )


def max_group_size(df, *columns):
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("hot_key", [5000, None])
def test_splits_hot_key_into_blocks_despite_identical_timestamps(strained, hot_key):
    skewed_df = make_skewed_df(strained, hot_key)
    hot_keys = HotKeys.sample(skewed_df, ["key"], ["time", "id"])

    assert collect_sorted_rows(
        skewed_df.filter(hot_keys.is_hot()).select("key").distinct()
    ) == [(hot_key,)]
    assert (
        max_group_size(hot_keys.with_block(skewed_df), "key", "_block") < NUM_ROWS / 12
    )


def test_query_plan_scales_to_thousands_of_block_boundaries(strained, monkeypatch):
    monkeypatch.setattr(skew, "task_count", lambda spark: 8000)
    skewed_df = make_skewed_df(strained, 5000)

    numbered_df = BlockedWindow.balanced(skewed_df, ["key"], ["id"]).annotate(
        skewed_df, number=RunningSum(lit(1))
    )

    assert collect_sorted_rows(
        numbered_df.filter("key = 5000")
        .select(col("number") - col("id") / 3)
        .distinct()
    ) == [(1.0,)]


def test_small_table_has_no_hot_keys(spark):
    assert not HotKeys.sample(make_skewed_df(spark, 5000), ["key"], ["id"])


@pytest.mark.parametrize(
    ("hot_key", "columns"), [(5, ["key", "id"]), (None, ["key", "id"]), (5, ["key"])]
)
def test_join_dimension_spreads_hot_key_across_partitions_even_with_duplicate_rows(
    strained, hot_key, columns
):
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    dimension_df = strained.range(1000).select(
        col("id").alias("key"), lit("x").alias("name")
    )

    joined_df = join_dimension(
        make_skewed_df(strained, hot_key).select(*columns), dimension_df, ["key"]
    )

    assert (
        max_group_size(joined_df.select(spark_partition_id().alias("task")), "task")
        < NUM_ROWS / 4
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(strained, how):
    rng = Random(0)
    keys = [rng.choice(["hot", "hot", "unknown", None, str(i)]) for i in range(200)]
    facts_df = make_df(
        strained, "key string, value int", [(key, rng.randrange(50)) for key in keys]
    )
    dimension_df = make_df(
        strained,
        "key string, name string",
        [(key, "x") for key in set(keys) - {"unknown"}],
    )

    assert collect_sorted_rows(
        join_dimension(facts_df, dimension_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(dimension_df, "key", how))


def test_join_dimension_respects_broadcast_threshold(strained, capsys):
    facts_df = make_skewed_df(strained, 5)
    strained.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")

    for num_rows, expect_broadcast in [(10, True), (10_000, False)]:
        join_dimension(
            facts_df, strained.range(num_rows).toDF("key"), ["key"]
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
