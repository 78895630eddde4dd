"""Split CSV files that are too large for a single task into records.

Spark splits large files at line breaks, but a quoted line break does not end a record, and a task cannot
tell whether its block starts inside quotes. Each line, and then each block, is therefore summarized as a
quote state transition. A prefix scan over a file's few blocks gives each block's start state, and lines
are then assigned record numbers within their block. Only the lines of multiline records are shuffled.

A transition has two fields. ``ends_quoted`` is the end state (1 or 0) when starting outside quotes.
``resets`` is true if starting inside quotes gives the same end state rather than the opposite one.

An unclosed quote is treated as literal text, as in small files. It is on the file's last line that
contains an unpaired quote, and every subsequent line is a separate record.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewash.operators.lookup import lookup_join, materialize_lookup_table
from tablewash.sources.scratch import materialize

# Matches complete fields followed by an unclosed quoted field. Quotes inside unquoted fields are literal.
_ENDS_INSIDE_QUOTES = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def split_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the headers and all non-blank records (including headers) from the output of ``read_lines``.

    Both have ``path``, a zero-based ``record_no`` and ``record``. The header query scans only the leading blocks.
    """
    line = F.col("line")
    end_from_outside, end_from_inside = (
        text.rlike(_ENDS_INSIDE_QUOTES) for text in (line, F.concat(F.lit('"'), line))
    )
    line_flags = {
        "ends_quoted": (line.contains('"') & end_from_outside).cast("int"),
        "resets": line.contains('"') & (end_from_outside == end_from_inside),
        "has_text": ~line.rlike(r"^[ \t]*+\r?\z"),
        "has_unpaired": F.replace(line, F.lit('""'), F.lit("")).contains('"'),
    }
    annotated_lines = materialize(
        _with_running_totals(lines.withColumns(line_flags)), "lines", compression="zstd"
    )
    block_states, n_bytes = materialize_lookup_table(
        _compute_block_start_states(annotated_lines), "block-openings"
    )

    def build_records(lines: DataFrame, block_states: DataFrame) -> DataFrame:
        return _assemble_records(
            lookup_join(lines, block_states, ["path", "block"], "inner", n_bytes)
        )

    header_blocks = block_states.filter("records_before <= 1")
    [last_header_block] = header_blocks.agg(F.zeroifnull(F.max("block"))).first()
    # The header is always the first record, so Parquet can skip the pages after a block's first record.
    is_header_candidate = (F.col("starts_from_outside") <= 1) | (
        F.col("starts_from_inside") <= 1
    )
    leading_records = build_records(
        annotated_lines.filter(
            (F.col("block") <= last_header_block) & is_header_candidate
        ),
        header_blocks,
    )
    return leading_records.filter("record_no = 0"), build_records(
        annotated_lines, block_states
    )


def _with_running_totals(lines: DataFrame) -> DataFrame:
    """Add the ``_with_prior_quote_state`` columns and three inclusive running counts, computed per block.

    The counts are non-blank lines (``n_texts``) and record starts assuming the block begins outside or inside
    quotes. Lines are already ordered in the task that reads the block, so this avoids a window's shuffle and sort.
    """
    totals_schema = "was_quoted long, was_reset boolean, n_texts long, starts_from_outside long, starts_from_inside long"
    output_cols = [
        *lines.columns,
        *(field.split()[0] for field in totals_schema.split(",")),
    ]

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_new_block = pc.or_(
            *(
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in ("path", "block")
            )
        )
        boundaries = [0, *(np.flatnonzero(is_new_block) + 1), batch.num_rows]
        return (batch[start:end] for start, end in pairwise(boundaries) if start < end)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        for chunk in (chunk for batch in batches for chunk in split_by_block(batch)):
            if (
                key := (chunk["path"][0].as_py(), chunk["block"][0].as_py())
            ) != current_block:
                # The state array has one row per possible block start state: outside and inside quotes.
                current_block = key
                state_after = np.array([[0], [1]])
                counts = np.zeros((3, 1), np.int64)
            ends_quoted, resets, has_text = (
                np.asarray(chunk[name])
                for name in ("ends_quoted", "resets", "has_text")
            )
            start_state = state_after[:, -1:]
            flips = np.cumsum(ends_quoted, dtype=np.int64)
            flips_before_reset = np.maximum.accumulate(
                np.where(resets, flips - ends_quoted, -1)
            )
            state_after = (
                np.where(
                    flips_before_reset < 0,
                    flips + start_state,
                    flips - flips_before_reset,
                )
                % 2
            )
            state_before = np.hstack([start_state, state_after[:, :-1]])
            counts = counts[:, -1:] + np.cumsum(
                [has_text, *(has_text & (state_before == 0))], axis=1
            )
            yield pa.record_batch(
                [
                    *chunk.columns,
                    *map(
                        pa.array,
                        (state_before[0], state_before[0] == state_before[1], *counts),
                    ),
                ],
                output_cols,
            )

    return lines.mapInArrow(
        scan_partition, ", ".join([*map(" ".join, lines.dtypes), totals_schema])
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assign record numbers to lines joined with their block's start state, and concatenate multiline records."""
    is_continuation = (_starts_inside_quotes(F.col("opens_quoted")) == 1) & F.expr(
        "stray_line IS NULL OR line_no <= stray_line"
    )
    starts_record = F.col("has_text") & ~is_continuation
    n_starts = F.expr("if(opens_quoted = 1, starts_from_inside, starts_from_outside)")
    n_starts_after_unclosed = F.expr(
        "if(line_no > stray_line, n_texts - n_texts_to_unpaired, 0)"
    )
    numbered_lines = lines.withColumn(
        "record_no", F.col("records_before") + n_starts + n_starts_after_unclosed - 1
    )

    is_single_line = starts_record & (F.col("ends_quoted") == 0)
    fragments = numbered_lines.filter(
        (starts_record | is_continuation) & ~is_single_line
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))[
        "line"
    ]
    multiline_records = fragments.groupBy("path", "record_no").agg(
        F.array_join(sorted_lines, "\n").alias("line")
    )
    records = (
        numbered_lines.filter(is_single_line)
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
    )
    return records.select(
        "path", "record_no", F.regexp_replace("line", r"\r\z", "").alias("record")
    )


def _with_prior_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``was_quoted`` and ``was_reset``, the combined quote state transition of all preceding rows in the window."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.col("flips")
    flips_before_reset = F.max(F.when(F.col("resets"), flips)).over(preceding_window)
    return (
        df.withColumn(
            "flips", F.zeroifnull(F.sum("ends_quoted").over(preceding_window))
        )
        .withColumn("forgotten", flips_before_reset)
        .selectExpr(
            "*",
            "int((flips - zeroifnull(forgotten)) % 2) AS was_quoted",
            "forgotten IS NOT NULL AS was_reset",
        )
        .drop("flips", "forgotten")
    )


def _starts_inside_quotes(block_start_state: Column) -> Column:
    """Return 1 if a line starts inside quotes and 0 otherwise, given its block's start state."""
    return F.when(F.col("was_reset"), F.col("was_quoted")).otherwise(
        (F.col("was_quoted") + block_start_state) % 2
    )


def _compute_block_start_states(annotated_lines: DataFrame) -> DataFrame:
    """Compute each block's start state (``opens_quoted``), record offset (``records_before``) and ``stray_line``.

    ``stray_line`` is the line number of an unclosed quote, -1 if it is in an earlier block, and null otherwise.
    ``n_texts_to_unpaired`` counts the block's non-blank lines up to its last unpaired quote.
    """
    state_after = F.expr("if(resets, ends_quoted, (was_quoted + ends_quoted) % 2)")
    blocks = annotated_lines.groupBy("path", "block").agg(
        F.max_by(state_after, "line_no").alias("ends_quoted"),
        F.some("resets").alias("resets"),
        F.array(F.max("starts_from_outside"), F.max("starts_from_inside")).alias(
            "starts"
        ),
        F.expr("max(line_no) FILTER (WHERE has_unpaired) AS last_unpaired"),
        F.expr(
            "zeroifnull(max(n_texts) FILTER (WHERE has_unpaired)) AS n_texts_to_unpaired"
        ),
        F.max("n_texts").alias("n_texts"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    reverse_window = Window.partitionBy("path").orderBy(F.desc("block"))
    n_later_unpaired = F.count("last_unpaired").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_unclosed_quote = (F.first(state_after).over(reverse_window) == 1) & (
        n_later_unpaired == 0
    )
    unclosed_quote_line = F.when(
        has_unclosed_quote, F.coalesce("last_unpaired", F.lit(-1))
    )
    n_starts = F.expr(
        "starts[was_quoted] + if(stray_line IS NULL, 0, n_texts - n_texts_to_unpaired)"
    )
    return (
        _with_prior_quote_state(blocks, file_window)
        .withColumn("stray_line", unclosed_quote_line)
        .withColumn("records_before", F.sum(n_starts).over(file_window) - n_starts)
        .withColumnRenamed("was_quoted", "opens_quoted")
        .select(
            "path",
            "block",
            "opens_quoted",
            "records_before",
            "stray_line",
            "n_texts_to_unpaired",
        )
    )
