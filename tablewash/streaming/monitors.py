"""Incremental data quality metrics for a stream of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import unpivot_columns, col
from tablewash.operators import stages
from tablewash.profiling.missing import count_row_defects
from tablewash.sources.incremental import IncrementalTable
from tablewash.spec import CleaningSpec
from tablewash.streaming.runner import add_batch, create_empty_batch, run_available_now

LATE_AFTER_HOURS = 24

_DAILY_COUNT_COLUMNS = ("n_forms", "n_late", "n_missing", "n_out_of_range")


def monitor_daily_quality(
    raw_df: DataFrame, spec: CleaningSpec, folder: str
) -> DataFrame:
    """Count forms, late forms, missing values and out-of-range values per ``answer_day`` and ``site_id``.

    A form is dated by ``answered_at``, falling back to ``received_at``. Each batch appends partial counts,
    which are summed on read and compacted periodically. The query is therefore stateless, and forms are
    counted no matter how late they arrive.
    """
    answered_at = F.col("answered_at")
    received_at = F.col("received_at")
    is_late = received_at > answered_at + F.make_dt_interval(
        hours=F.lit(LATE_AFTER_HOURS)
    )
    forms_df = count_row_defects(
        raw_df, spec, ["site_id", "answered_at", "received_at"]
    ).select(
        F.coalesce(answered_at, received_at).cast("date").alias("answer_day"),
        "site_id",
        F.lit(1).alias("n_forms"),
        F.when(is_late, 1).otherwise(0).alias("n_late"),
        "n_missing",
        "n_out_of_range",
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("answer_day", "site_id").agg(
            *(F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS)
        )

    table = IncrementalTable(raw_df.sparkSession, f"{folder}/daily_quality", sum_counts)
    writer = forms_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.add(sum_counts(batch_df), batch_id)
    )
    run_available_now(raw_df.sparkSession, writer, folder)
    return table.read() if table.exists() else sum_counts(create_empty_batch(forms_df))


def monitor_column_profile(
    raw_df: DataFrame, spec: CleaningSpec, folder: str
) -> DataFrame:
    """Maintain a stored profile of the masked spec columns, updated after every batch.

    All columns get ``n`` and ``n_null``; measures get ``mean``, ``std``, ``min`` and ``max``, and the
    others get ``top`` and ``freq``. State holds one row per column and one per distinct label. Each batch
    emits only updated rows; counts increase monotonically, so the highest counts are the most recent.
    """
    null_number = F.lit(None).cast("double").alias("number")
    null_label = F.lit(None).cast("string").alias("label")
    structs = {
        name: F.struct(col(name).alias("number"), null_label) for name in spec.measures
    }
    structs |= {
        name: F.struct(null_number, col(name).cast("string").alias("label"))
        for name in spec.labels
    }
    values_df = unpivot_columns(
        stages.masked(raw_df, spec).withColumns(structs), spec.columns
    ).select("column_name", "value.*")
    # Every value counts toward its column total (the null label); non-null labels also count toward their own group.
    values_df = values_df.withColumn(
        "is_present", F.expr("number IS NOT NULL OR label IS NOT NULL")
    )
    values_df = values_df.withColumn(
        "label", F.expr("explode(if(label IS NULL, array(label), array(label, NULL)))")
    )
    state_df = values_df.groupBy("column_name", "label").agg(
        F.count_if("is_present").alias("n"),
        F.count_if(~F.col("is_present")).alias("n_null"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("std"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
    )
    updates_df = state_df.withColumnRenamed("label", "top").withColumn(
        "freq", F.col("n")
    )
    updates_df = updates_df.withColumn("n", F.when(F.col("top").isNull(), F.col("n")))
    table = IncrementalTable(
        raw_df.sparkSession, f"{folder}/profile", _summarize_profile
    )
    writer = updates_df.writeStream.foreachBatch(
        lambda rows, batch_id: add_batch(table, _summarize_profile(rows), batch_id)
    )
    run_available_now(raw_df.sparkSession, writer.outputMode("update"), folder)
    return (
        table.read()
        if table.exists()
        else _summarize_profile(create_empty_batch(updates_df))
    )


def _summarize_profile(rows: DataFrame) -> DataFrame:
    """Return each column's latest statistics (those with the highest total count) and most frequent label."""
    latest_stats = F.max_by(
        F.struct("n", "n_null", "mean", "std", "min", "max"),
        F.col("n") + F.col("n_null"),
    )
    top_label = F.min(
        F.when(F.col("top").isNotNull(), F.struct(-F.col("freq"), "top", "freq"))
    )
    merged_df = rows.groupBy("column_name").agg(
        latest_stats.alias("latest"), top_label.alias("commonest")
    )
    return merged_df.select(
        "column_name", "latest.*", "commonest.top", "commonest.freq"
    )
