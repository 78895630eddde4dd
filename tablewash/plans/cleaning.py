"""End-to-end table cleaning pipeline.

The order of the steps affects the result:

1. Junk columns are dropped first, so rows that differ only in those columns are duplicates.
2. Values are cast and masked before fill values are fitted, so out-of-range values do not skew a median.
3. Fill values are fitted before deduplication, so duplicate rows contribute to them.
4. Deduplication runs last, so it also removes rows that become equal only after imputation.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import col, cols, require_columns
from tablewash.functions.rowwise import count_true
from tablewash.operators import stages, units
from tablewash.operators.columns import drop_columns, null_sentinels
from tablewash.operators.dedup import drop_duplicates
from tablewash.operators.impute import fill_missing, fit_fill_values
from tablewash.parallel import run_concurrently
from tablewash.sources.csv import write_csv
from tablewash.sources.filesystem import read_json, write_json
from tablewash.sources.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)
from tablewash.sources.tables import write_table
from tablewash.spec import CleaningSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningModel:
    """A cleaning spec with fitted fill values. Each row is transformed independently of the others."""

    spec: CleaningSpec
    fills: Mapping[str, float | int | str | None]

    @classmethod
    def fit(cls, raw: DataFrame, spec: CleaningSpec) -> CleaningModel:
        """Fit fill values (medians and modes) on a raw table."""
        return cls(spec, fit_fill_values(stages.masked(raw, spec), spec))

    def apply(self, raw: DataFrame, count_as: str | None = None) -> DataFrame:
        """Cast, mask and impute a raw table or stream. ``count_as`` adds a per-row count of imputed values."""
        return fill_missing(stages.masked(raw, self.spec), self.fills, count_as)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write roles, rules and fill values as one JSON document."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CleaningModel:
        """Load a model written by ``save``."""
        document = read_json(spark, path)
        return cls(CleaningSpec(**document["spec"]), document["fills"])


@dataclass(frozen=True)
class Cleaning:
    """Cleaning pipeline for one masked table, for callers that need the intermediate stages."""

    masked: DataFrame
    spec: CleaningSpec
    order_by: str | None = None

    @classmethod
    def start(
        cls, raw: DataFrame, spec: CleaningSpec, order_by: str | None = None
    ) -> Cleaning:
        """Validate a raw table against its spec, then cast, mask and materialize it.

        Parsing strings is the most expensive step, and fitting and imputation read the table three times,
        so the parsed table is materialized. In string columns outside the spec, only values that exactly
        match a reader token or sentinel are set to null.
        """
        spec.check(raw)
        require_columns(raw, [order_by] if order_by else [])
        df = drop_columns(raw, spec.drop)
        undeclared_cols = set(df.columns) - {*spec.columns, order_by}
        df = null_sentinels(df, (*spec.reader_tokens, *spec.sentinels), undeclared_cols)
        return cls(materialize(stages.masked(df, spec), "masked"), spec, order_by)

    @cached_property
    def model(self) -> CleaningModel:
        """The cleaning model, fitted on the masked rows on first access."""
        return CleaningModel(self.spec, fit_fill_values(self.masked, self.spec))

    @cached_property
    def filled(self) -> DataFrame:
        """All rows, with missing values imputed."""
        return fill_missing(self.masked, self.model.fills)

    def clean(self, count_as: str | None = None) -> DataFrame:
        """Deduplicate the imputed rows, keeping the first of each group. ``count_as`` adds the group size."""
        return drop_duplicates(self.filled, self.order_by, count_as)

    def to_csv(
        self, folder: str, keep_order: bool = False, store: bool = True
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the clean rows as CSV, without the ``order_by`` column, overwriting any previous output.

        With ``keep_order``, rows are globally sorted by that column, so file name order matches row order.
        Returns the materialized clean table and a report of the fill values and before/after row counts.
        With ``store=False``, only the CSV is written and the returned DataFrame is recomputed when used.
        """
        if keep_order and not self.order_by:
            raise ValueError("rows can keep their order only by an order column")
        deduped_df = self.clean(count_as="_copies")
        rows_before = F.zeroifnull(F.sum("_copies"))
        helper_cols = ["_copies", self.order_by] if self.order_by else ["_copies"]

        def sort_if_requested(df: DataFrame) -> DataFrame:
            return df.orderBy(col(self.order_by)) if keep_order else df

        if store:
            deduped_df, metrics = materialize_with_metrics(
                deduped_df, "clean", rows_before=rows_before
            )
            write_csv(drop_columns(sort_if_requested(deduped_df), helper_cols), folder)
        else:
            # Count rows after the sort, which reads its input twice: the first pass samples the partition bounds.
            observation = Observation()
            metric_exprs = (
                F.count("*").alias("n_rows"),
                rows_before.alias("rows_before"),
            )
            write_csv(
                drop_columns(
                    sort_if_requested(deduped_df).observe(observation, *metric_exprs),
                    helper_cols,
                ),
                folder,
            )
            metrics = observation.get
        report = {
            "fill_values": dict(self.model.fills),
            "rows_before": metrics["rows_before"],
            "duplicates_before": metrics["rows_before"] - metrics["n_rows"],
            "rows_after": metrics["n_rows"],
            # The output rows are grouping keys, so they are unique by construction.
            "duplicates_after": 0,
            "n_cols": len(deduped_df.columns) - len(helper_cols),
        }
        logger.info("cleaned into %s: %s", folder, report)
        return deduped_df.drop("_copies"), report


def clean(raw: DataFrame, spec: CleaningSpec, order_by: str | None = None) -> DataFrame:
    """Clean a raw table: drop junk columns, cast, mask, impute and deduplicate.

    Rows are compared on all remaining columns except ``order_by``; the row with the lowest ``order_by`` is kept.
    """
    return Cleaning.start(raw, spec, order_by).clean()


@frees_scratch
def clean_to_csv(
    raw: DataFrame,
    spec: CleaningSpec,
    folder: str,
    order_by: str | None = None,
    keep_order: bool = False,
    store: bool = True,
) -> tuple[DataFrame, dict[str, Any]]:
    """Clean a raw table and write it as CSV; see ``Cleaning.to_csv``."""
    return Cleaning.start(raw, spec, order_by).to_csv(folder, keep_order, store)


@frees_scratch
def clean_with_unit_repair(
    raw: DataFrame, spec: CleaningSpec, id_column: str, by: Sequence[str], folder: str
) -> DataFrame:
    """Rescale measures that a group reported in the wrong unit instead of masking them, then clean the table.

    Writes the ``unit_errors`` table, the ``clean`` CSV and ``report.json``. Returns the id and the spec's
    columns for each retained row, plus ``n_rescaled``, the number of values converted in that row.
    """
    typed_df = materialize(
        stages.cast_columns(raw, spec).select(*cols((id_column, *by, *spec.columns))),
        "typed",
    )
    unit_errors_df = write_table(
        units.detect_unit_errors(typed_df, spec, by), f"{folder}/unit_errors"
    )
    masked_df = stages.masked(
        units.rescale(typed_df, unit_errors_df, spec, by, "n_rescaled"),
        spec.only(spec.measures),
    )
    origin = F.struct(col(id_column), "n_rescaled").alias("_origin")
    pipeline = Cleaning(
        materialize(masked_df.select(origin, *cols(spec.columns)), "masked"),
        spec,
        "_origin",
    )
    clean_df, report = pipeline.to_csv(f"{folder}/clean")
    write_json(raw.sparkSession, f"{folder}/report.json", report)
    return clean_df.select("_origin.*", "*").select(
        *cols((id_column, *spec.columns, "n_rescaled"))
    )


def clean_with_quarantine(
    raw: DataFrame, spec: CleaningSpec, id_column: str, folder: str
) -> DataFrame:
    """Quarantine rows missing values in over half of the spec's columns, and clean only the remaining rows.

    Writes two tables: ``quarantine``, with the quarantined rows unchanged, and ``clean``, with the id and
    the spec's columns. Returns each row's id, ``n_missing`` and ``outcome``: 'quarantined', 'duplicate'
    or 'kept'.
    """
    spec.check(raw)
    masked_df = Cleaning.start(
        raw.select(*cols((id_column, *spec.columns))),
        spec.only(spec.columns),
        id_column,
    ).masked
    n_missing = count_true(column.isNull() for column in cols(spec.columns))
    is_quarantined = 2 * n_missing > len(spec.columns)
    quarantine_df = raw.join(
        masked_df.filter(is_quarantined).select(col(id_column)), id_column, "left_semi"
    )
    clean_df, _ = run_concurrently(
        raw.sparkSession,
        lambda: write_table(
            Cleaning(masked_df.filter(~is_quarantined), spec, id_column).clean(),
            f"{folder}/clean",
        ),
        lambda: write_table(
            quarantine_df.select(*cols(raw.columns)), f"{folder}/quarantine"
        ),
    )
    flagged_df = masked_df.join(
        clean_df.select(col(id_column), F.lit(True).alias("_is_kept")),
        id_column,
        "left",
    )
    outcome = (
        F.when(is_quarantined, "quarantined")
        .when(F.col("_is_kept"), "kept")
        .otherwise("duplicate")
    )
    return flagged_df.select(
        col(id_column), n_missing.alias("n_missing"), outcome.alias("outcome")
    )
