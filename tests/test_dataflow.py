"""Test that joins, row numbering and connected components match naive implementations and handle key skew."""

from itertools import pairwise
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from accordant.dataflow.components import with_connected_components
from accordant.dataflow.joins import Dimension, skew_aware_join, many_to_many_join
from accordant.dataflow.limits import BROADCAST_BYTES, ROWS_PER_TASK
from accordant.dataflow.numbering import with_row_number, with_running_total
from accordant.dataflow.storage import (
    CHECKPOINT_SETTING,
    checkpoint,
    new_temp_path,
    get_shared_folder,
)
from accordant.errors import ConfigError
from tests.support import assert_same_rows, create_df


def create_skewed_df(spark, hot_key, size=3000):
    """Create a DataFrame in which two thirds of the rows share the same key."""
    return spark.range(size).selectExpr("id", f"if(id % 3 > 0, {hot_key}, id) AS key")


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_skew_aware_join_matches_plain_join(either_spark, how, key_type):
    skewed_df = create_skewed_df(either_spark, 6)
    lookup_df = either_spark.range(0, 900, 2).selectExpr(
        f"{key_type}(id) AS key", "-id AS value"
    )
    assert_same_rows(
        skew_aware_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", ["6", "NULL"])
def test_hot_key_is_spread_across_partitions(splitting_spark, hot_key):
    lookup_df = splitting_spark.range(900).selectExpr("id AS key", "-id AS value")
    joined_df = checkpoint(
        skew_aware_join(
            create_skewed_df(splitting_spark, hot_key), lookup_df, ["key"], "left"
        )
    )
    assert joined_df.count() == 3000
    assert get_max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_wide_matches_plain_join(either_spark, how):
    skewed_df = create_skewed_df(either_spark, "NULL")
    lookup_df = either_spark.range(0, 900, 2).selectExpr(
        "int(id) AS key", "-id AS value"
    )
    assert_same_rows(
        Dimension(lookup_df, ["key"]).join_wide(skewed_df, how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_prefilter_drops_most_unmatched_rows_before_shuffle(splitting_spark):
    dimension = Dimension(splitting_spark.range(0, 100_000, 100), ["id"])
    assert 1000 <= dimension.sift(splitting_spark.range(100_000)).count() < 2000


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert Dimension(spark.range(1000).selectExpr("id", "'x' AS text"), ["id"]).is_small
    assert not Dimension(
        spark.range(70).selectExpr("id", "array(repeat('x', 1000000)) AS texts"), ["id"]
    ).is_small


def test_many_to_many_join_matches_plain_join(either_spark):
    left_df = create_skewed_df(either_spark, 0, 300)
    right_df = create_skewed_df(either_spark, 3, 90).withColumnRenamed("id", "other")
    assert_same_rows(
        many_to_many_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_many_to_many_join_output_is_spread_across_partitions(either_spark):
    # The hot key accounts for 2% of each input but nearly half of the output.
    df = either_spark.range(2000, numPartitions=1).selectExpr(
        "id", "if(id < 40, 0, id) AS key"
    )
    assert (
        get_max_partition_fraction(
            checkpoint(many_to_many_join(df, df.toDF("other", "key"), ["key"]))
        )
        < 0.4
    )


def test_row_numbering_spreads_large_group_across_partitions(splitting_spark):
    assert (
        get_max_partition_fraction(
            checkpoint(
                with_row_number(
                    create_skewed_df(splitting_spark, 6), ["key"], ["id"], "number"
                )
            )
        )
        < 0.35
    )


def test_with_row_number_matches_window_function(either_spark):
    skewed_df = create_skewed_df(either_spark, "NULL").withColumn(
        "key", F.col("key") % 7
    )
    window = Window.partitionBy("key")
    expected_df = skewed_df.select(
        "*",
        F.row_number().over(window.orderBy(F.desc("id"))),
        F.count("*").over(window),
    )
    assert_same_rows(
        with_row_number(skewed_df, ["key"], [F.desc("id")], "number", size="size"),
        expected_df,
    )


def test_running_total(splitting_spark):
    totals_df = with_running_total(
        splitting_spark.range(100), ["id"], F.col("id"), "total"
    )
    assert_same_rows(totals_df, [(n, n * (n + 1) // 2) for n in range(100)])


def test_connected_components_handle_long_chains(spark):
    nodes = Random(0).sample(range(50_000), 50_000)
    chains = [nodes[:1], nodes[1:50], nodes[50:]]
    edges_df = create_df(
        spark,
        "a bigint, b bigint",
        [edge for chain in chains for edge in pairwise(chain)],
    )
    components = with_connected_components(
        spark.range(len(nodes)), "id", edges_df
    ).groupBy("component")
    assert_same_rows(
        components.agg(F.sort_array(F.collect_list("id"))).drop("component"),
        zip(map(sorted, chains)),
    )


def test_temp_path_uses_configured_checkpoint_folder(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_temp_path(spark, "test")


def test_cluster_requires_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shuffle_join_partitions_scale_with_row_count(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, "0")
    session.conf.set(ROWS_PER_TASK.setting, "200")
    lookup_df = session.range(900).selectExpr("id AS key", "-id AS value")
    joined_df = checkpoint(
        skew_aware_join(create_skewed_df(session, 6), lookup_df, ["key"], "left")
    )
    assert joined_df.count() == 3000
    assert get_max_partition_fraction(joined_df) < 0.1
