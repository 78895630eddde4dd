"""How much the search for near duplicates groups at once."""

from pyspark.sql import functions as F

from tablewash.operators import near_duplicates
from tablewash.operators.dedup import drop_duplicates
from tests.helpers import assert_rows_equal


def test_full_rows_are_grouped_only_on_hash_match_and_in_small_partitions(
    spark, monkeypatch
):
    # All rows match on columns a and c, but only rows 0 and 1 differ in exactly one of b and d.
    df = spark.range(600).selectExpr(
        "id", "0 AS a", "id AS b", "0 AS c", "greatest(id, 1) AS d"
    )
    partition_sizes = []

    def drop_duplicates_spy(input_df, *args):
        partition_sizes.append(
            [n for _, n in input_df.groupBy(F.spark_partition_id()).count().collect()]
        )
        return drop_duplicates(input_df, *args)

    monkeypatch.setattr(near_duplicates, "drop_duplicates", drop_duplicates_spy)
    monkeypatch.setattr("tablewash.parallel.TASK_FIELDS", 300)
    assert_rows_equal(
        near_duplicates.near_duplicate_clusters(df, "id", ["a", "b", "c", "d"]),
        [(0, 0, 2), (1, 0, 2)],
    )
    candidate_counts, masked_counts = partition_sizes
    assert sum(candidate_counts) == 600 and max(candidate_counts) < 60
    assert sum(masked_counts) == 2
