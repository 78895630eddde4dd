"""Jobs that fingerprint, publish, update and diff versions of the survey."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import create_local_df
from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    FORM_COLUMNS,
    HISTORY_END_DATE,
    ROW_ID,
    SURVEY_SPEC,
    is_before,
    output_folder,
    read_forms,
)
from tablewash.operators.revisions import (
    apply_revisions,
    diff_tables,
    get_latest_revisions,
)
from tablewash.parallel import run_concurrently
from tablewash.plans.cleaning import clean
from tablewash.plans.revising import CleanStore, RevisedTable, RowHistory
from tablewash.sources import versions
from tablewash.sources.filesystem import write_json
from tablewash.sources.scratch import frees_scratch, materialize
from tablewash.sources.tables import read_table


@frees_scratch
def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint of the raw survey, independent of row order and file layout."""
    return versions.table_fingerprint(read_forms(spark, data_dir, *FORM_COLUMNS))


@frees_scratch
def publish_clean_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and publish the historical forms, then the full survey twice to show that publishing is idempotent."""
    store = versions.VersionStore(
        spark, f"{output_folder(spark, output_dir, 'publish_clean_version')}/versions"
    )
    forms = read_forms(spark, data_dir)
    inputs = [forms.filter(is_before("received_at", HISTORY_END_DATE)), forms, forms]

    def clean_forms(raw: DataFrame) -> DataFrame:
        return clean(raw.select(*FORM_COLUMNS), SURVEY_SPEC)

    tables = run_concurrently(spark, *(partial(clean_forms, raw) for raw in inputs))
    publish_results = [store.publish(table, read_once=True) for table in tables]
    row_counts = {
        version: store.read(version).count()
        for version in {result.version for result in publish_results}
    }
    runs = [
        (
            run,
            result.version,
            result.is_new,
            row_counts[result.version],
            result.fingerprint,
        )
        for run, result in enumerate(publish_results, start=1)
    ]
    return create_local_df(
        spark,
        runs,
        "run long, version long, is_new boolean, n_rows long, fingerprint string",
    )


def _split_by_arrival(revisions: DataFrame) -> list[DataFrame]:
    """Split revisions into two batches at the midpoint of their ``received_at`` range."""
    received_at = F.col("received_at")
    midpoint = revisions.agg(
        (F.min(received_at) + (F.max(received_at) - F.min(received_at)) / 2).cast(
            "string"
        )
    ).first()[0]
    is_before_midpoint = F.coalesce(is_before("received_at", midpoint), F.lit(False))
    return [revisions.filter(is_before_midpoint), revisions.filter(~is_before_midpoint)]


@frees_scratch
def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw survey, merge in the revisions (updates, inserts and deletes) and return the merged table."""
    table = RevisedTable(
        spark, f"{output_folder(spark, output_dir, 'merge_revisions')}/survey", ROW_ID
    )
    table.create(read_forms(spark, data_dir, ROW_ID, "site_id", *ANSWER_COLUMNS))
    for batch in _split_by_arrival(read_table(spark, data_dir, "survey_revisions")):
        table.merge(batch)
    return table.read().select(ROW_ID, "revision_id", "site_id", *ANSWER_COLUMNS)


@frees_scratch
def form_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a ``history`` table of every form version and its validity period (SCD Type 2)."""
    history = RowHistory(
        spark, f"{output_folder(spark, output_dir, 'form_history')}/history", ROW_ID
    )
    history.create(read_forms(spark, data_dir, ROW_ID, "site_id", *ANSWER_COLUMNS))
    for batch in _split_by_arrival(read_table(spark, data_dir, "survey_revisions")):
        history.add(batch)
    return history.read()


@frees_scratch
def refresh_clean_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the cleaned survey, refresh it with the revisions and write ``fill_changes.json``."""
    folder = output_folder(spark, output_dir, "refresh_clean_survey")
    store = CleanStore(spark, f"{folder}/survey", SURVEY_SPEC, ROW_ID)
    store.build(read_forms(spark, data_dir, ROW_ID, *ANSWER_COLUMNS))
    write_json(
        spark,
        f"{folder}/fill_changes.json",
        store.refresh(read_table(spark, data_dir, "survey_revisions")),
    )
    return store.read()


@frees_scratch
def diff_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the forms that the revisions add, remove or change, and the answers that differ."""
    latest_revisions = materialize(
        get_latest_revisions(read_table(spark, data_dir, "survey_revisions"), ROW_ID),
        "winners",
    )
    # Forms without a revision are identical in both versions, so exclude them from the diff.
    original_forms = read_forms(spark, data_dir, ROW_ID, *ANSWER_COLUMNS).join(
        latest_revisions.select(ROW_ID), ROW_ID, "left_semi"
    )
    original_forms = materialize(original_forms, "revised-forms")
    return diff_tables(
        original_forms,
        apply_revisions(original_forms, latest_revisions, ROW_ID),
        ROW_ID,
        SURVEY_SPEC,
    )
