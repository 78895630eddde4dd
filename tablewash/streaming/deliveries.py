"""Streaming CSV ingestion, where a redelivered file replaces its previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import cols, first_per_group
from tablewash.operators import stages
from tablewash.parallel import repartition_small_scan
from tablewash.sources.deliveries import (
    get_accepted_records,
    parse_deliveries,
    get_rejected_records,
)
from tablewash.sources.incremental import IncrementalTable
from tablewash.spec import CleaningSpec
from tablewash.streaming.runner import create_empty_batch, run_available_now


def load_deliveries(
    deliveries_df: DataFrame, spec: CleaningSpec, folder: str
) -> DataFrame:
    """Load the current delivery per path as ``path``, ``record_no``, ``file_id`` and the masked spec columns.

    The input stream has the columns ``file_id``, ``path``, ``delivered_at`` and ``content``. The current
    delivery is the latest valid one regardless of arrival order, with ties broken by highest ``file_id``.
    Rejected files and records are written to the ``quarantine`` table and never replace existing data.
    """
    spark = deliveries_df.sparkSession
    records_table = IncrementalTable(spark, f"{folder}/records", _get_latest_deliveries)
    quarantine_table = IncrementalTable(spark, f"{folder}/quarantine")

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return parse_deliveries(
            batch_df, (*spec.columns, *spec.drop), spec.reader_tokens
        )

    def prepare_records(parsed_df: DataFrame) -> DataFrame:
        accepted_df = get_accepted_records(
            parsed_df,
            ["path", "delivered_at", "file_id", "record_no"],
            with_headers=True,
        )
        return stages.masked(accepted_df.drop(*spec.drop), spec)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_batch(repartition_small_scan(batch_df, "file_id")).persist()
        try:
            quarantine_table.add(
                get_rejected_records(parsed_df, ["file_id", "path"]), batch_id
            )
            records_table.add(prepare_records(parsed_df), batch_id)
        finally:
            parsed_df.unpersist()

    run_available_now(
        spark, deliveries_df.writeStream.foreachBatch(write_batch), folder
    )
    stored_df = (
        records_table.read()
        if records_table.exists()
        else prepare_records(parse_batch(create_empty_batch(deliveries_df)))
    )
    return stored_df.filter(F.col("record_no") > 0).select(
        "path", "record_no", "file_id", *cols(spec.columns)
    )


def _get_latest_deliveries(rows: DataFrame) -> DataFrame:
    """Return the rows of the latest delivery per path. Ranks header rows so deliveries with no records count."""
    headers_df = rows.filter(F.col("record_no") == 0)
    latest_df = first_per_group(
        headers_df, ["path"], [F.desc("delivered_at"), F.desc("file_id")]
    )
    return rows.join(latest_df.select("file_id"), "file_id", "left_semi")
