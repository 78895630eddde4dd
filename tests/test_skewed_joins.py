"""Tests that salted joins on hot keys return all matching rows without partition skew."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.lookup import two_sided_salted_join, salted_join
from tablewash.session import default_settings
from tests.helpers import assert_rows_equal, make_df


@pytest.fixture(autouse=True)
def small_partitions_stay_apart(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield


def max_partition_share(df: DataFrame) -> float:
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    counts = [n for _, n in partition_ids_df.groupBy("task").count().collect()]
    return max(counts) / sum(counts)


def test_two_sided_salted_join_splits_hot_keys_on_either_or_both_sides(spark):
    left_rows = list(enumerate([1] * 100 + [None] * 100 + [2, 3, 4]))
    right_rows = list(enumerate([2] * 100 + [None] * 100 + [1, 3, 5]))
    joined_df = two_sided_salted_join(
        make_df(spark, "a long, key long", left_rows),
        make_df(spark, "b long, key long", right_rows),
        ["key"],
    )
    assert_rows_equal(
        joined_df,
        [
            (a, left_key, b)
            for a, left_key in left_rows
            for b, right_key in right_rows
            if left_key == right_key
        ],
    )
    assert max_partition_share(joined_df) < 0.4


def test_two_sided_salted_join_handles_unskewed_and_empty_inputs(spark):
    df = spark.range(100)
    assert_rows_equal(
        two_sided_salted_join(df, df.filter("id >= 40"), ["id"]),
        [(n,) for n in range(40, 100)],
    )
    assert two_sided_salted_join(df, df.filter("id < 0"), ["id"]).isEmpty()


def test_salted_join_detects_hot_keys_from_key_source(spark):
    skewed_df = spark.range(3_000).selectExpr("if(id < 2900, 0, id) AS key", "id")
    joined_df = salted_join(
        skewed_df,
        spark.range(3_000).toDF("key").filter("key < 10"),
        ["key"],
        key_source=skewed_df.select("key"),
    )
    assert_rows_equal(joined_df, [(0, n) for n in range(2_900)])
    assert max_partition_share(joined_df) < 0.4
