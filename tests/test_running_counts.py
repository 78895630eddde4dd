"""Tests for cumulative counts with bounded partition sizes."""

from collections import Counter

from pyspark.sql import functions as F

from tablewash.operators.ranks import add_cumulative_counts, build_partitioned_counts
from tests.helpers import assert_rows_equal, session_settings


def test_partition_size_is_bounded_with_low_shuffle_partitions_setting(
    spark, monkeypatch
):
    monkeypatch.setattr("tablewash.parallel.TASK_FIELDS", 1_200)
    cells_df = spark.range(4_000).selectExpr(
        "'x' AS column_name", "id % 2 AS side", "double(id div 4) AS value"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        counts_df = add_cumulative_counts(
            build_partitioned_counts(cells_df, ["side"]), overall=[], own=["side"]
        )
        rows = counts_df.select(
            "side", "value", "overall.*", "own.*", F.spark_partition_id()
        ).collect()
    assert max(Counter(row[-1] for row in rows).values()) <= 400
    expected = [
        (s, float(x), 4 * x, 4 * x + 4, 4_000, 2 * x, 2 * x + 2, 2_000)
        for s in (0, 1)
        for x in range(1_000)
    ]
    assert_rows_equal((row[:-1] for row in rows), expected)
