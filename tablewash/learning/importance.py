"""Permutation feature importance: the drop in a classifier's accuracy when one feature is permuted."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.frames import col, cols, create_local_df
from tablewash.learning.classifier import FittedClassifier

# Rows are hashed into blocks of roughly this size, and values are permuted within each block.
PERMUTATION_BLOCK_SIZE = 10_000


def permutation_importance(
    model: FittedClassifier, examples: DataFrame, id_column: str
) -> DataFrame:
    """Return one row per feature with its 1-based ``rank``, computed on all ``n`` cleaned rows labelled by ``actual``.

    ``importance`` is ``accuracy`` minus ``shuffled_accuracy``, the accuracy after permuting that feature
    across rows. The permutation is based on row ID hashes, so it does not depend on partitioning. Ties
    are broken by column order. The metrics are null for empty input.
    """
    feature_names = model.predictors
    n_rows = examples.count()
    id_hash = F.xxhash64(col(id_column))
    window = Window.partitionBy(
        F.pmod(id_hash, F.lit(math.ceil(n_rows / PERMUTATION_BLOCK_SIZE) or 1))
    ).orderBy(id_hash, col(id_column))
    features = F.struct(*cols(feature_names))
    paired = examples.withColumn(
        "_other",
        F.coalesce(F.lead(features).over(window), F.first(features).over(window)),
    )
    # Variant -1 is the unpermuted baseline.
    variant = F.col("_variant")
    next_features = F.col("_other")
    permuted_columns = {
        name: F.when(variant == i, next_features[name]).otherwise(col(name))
        for i, name in enumerate(feature_names)
    }
    variants = paired.withColumn(
        "_variant", F.explode(F.lit(list(range(-1, len(feature_names)))))
    ).withColumns(permuted_columns)
    correct_counts = (
        model.predict(variants)
        .groupBy("_variant")
        .agg(F.count_if(F.col("predicted") == F.col("actual")))
    )
    n_correct = dict.fromkeys(range(-1, len(feature_names)), 0) | dict(
        correct_counts.collect()
    )

    def compute_metrics(feature_index: int) -> list[float | None]:
        return [
            count / n_rows if n_rows else None
            for count in (
                n_correct[-1],
                n_correct[feature_index],
                n_correct[-1] - n_correct[feature_index],
            )
        ]

    ranked = enumerate(sorted(range(len(feature_names)), key=n_correct.get), start=1)
    schema = "column_name string, rank long, n long, accuracy double, shuffled_accuracy double, importance double"
    return create_local_df(
        examples.sparkSession,
        [(feature_names[i], rank, n_rows, *compute_metrics(i)) for rank, i in ranked],
        schema,
    )
