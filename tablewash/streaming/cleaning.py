"""Cleaning and deduplicating a stream of raw rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import cols
from tablewash.operators import stages
from tablewash.plans.cleaning import CleaningModel
from tablewash.sources.incremental import IncrementalTable
from tablewash.spec import CleaningSpec
from tablewash.streaming.runner import add_batch, create_empty_batch, run_available_now


def clean_stream(raw_df: DataFrame, model: CleaningModel, folder: str) -> DataFrame:
    """Cast, mask and impute rows using fixed fill values, then append them to a table with ``n_filled``."""
    spark = raw_df.sparkSession
    cleaned_df = model.apply(raw_df, count_as="n_filled")
    run_available_now(
        spark,
        cleaned_df.writeStream.format("parquet").option("path", f"{folder}/clean"),
        folder,
    )
    return spark.read.schema(cleaned_df.schema).parquet(f"{folder}/clean")


def deduplicate_stream(raw_df: DataFrame, spec: CleaningSpec, folder: str) -> DataFrame:
    """Append each distinct row of the masked spec columns to a table once, however late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. The state tracks the timestamps of the first and last batch containing
    each row, which are stable across batch replays; a row is new while the two are equal.
    """
    spark = raw_df.sparkSession
    timestamped_df = stages.masked(raw_df, spec).withColumn(
        "_batch", F.current_timestamp()
    )
    state_df = timestamped_df.groupBy(*cols(spec.columns)).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    new_df = state_df.filter("_is_new").drop("_is_new")
    table = IncrementalTable(spark, f"{folder}/distinct")
    run_available_now(
        spark,
        new_df.writeStream.outputMode("update").foreachBatch(partial(add_batch, table)),
        folder,
    )
    return table.read() if table.exists() else create_empty_batch(new_df)
