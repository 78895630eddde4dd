"""Classification metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix as a row count ``n`` per ``actual`` and ``predicted`` class."""
    return predictions.groupBy("actual", "predicted").agg(F.count("*").alias("n"))


def class_scores(confusion: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute counts, ``precision``, ``recall`` and ``f1`` per class. A metric is null if its denominator is zero."""

    def build_class_counts(class_name: str):
        is_actual = F.col("actual") == class_name
        is_predicted = F.col("predicted") == class_name
        conditions = {
            "n_actual": is_actual,
            "n_predicted": is_predicted,
            "n_correct": is_actual & is_predicted,
        }
        totals = (
            F.zeroifnull(F.sum(F.when(condition, F.col("n")))).alias(name)
            for name, condition in conditions.items()
        )
        return F.struct(F.lit(class_name).alias("class_name"), *totals)

    class_counts = confusion.agg(
        F.array(*map(build_class_counts, classes)).alias("classes")
    ).select(F.inline("classes"))
    return class_counts.withColumns(
        {
            "precision": F.try_divide("n_correct", "n_predicted"),
            "recall": F.try_divide("n_correct", "n_actual"),
            "f1": F.try_divide(
                2 * F.col("n_correct"), F.col("n_actual") + F.col("n_predicted")
            ),
        }
    )
