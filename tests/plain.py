"""Brute-force, pure-Python reference implementation of the survey rules, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import re
import statistics
from collections import Counter
from collections.abc import Iterable

from tablewash.functions.tokens import READER_NA_TOKENS, SENTINELS
from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    FORM_COLUMNS,
    VALID_RANGES,
    SURVEY_SPEC,
)


def parse_number(text: str | None) -> float | None:
    normalized = (text or "").strip().lower()
    if not normalized.isascii() or "_" in normalized or "nan" in normalized:
        return None
    try:
        return float(normalized) + 0.0
    except ValueError:
        return None


def cast_cell(column: str, text: str | None):
    if text is None or text in READER_NA_TOKENS:
        return None
    if column in SURVEY_SPEC.measures:
        return parse_number(text)
    normalized = text.strip().lower()
    if column in SURVEY_SPEC.flags:
        return {"yes": 1, "no": 0}.get(normalized)
    return None if normalized in SENTINELS else normalized


def masked(form: dict) -> dict:
    cells = {name: cast_cell(name, form[name]) for name in ANSWER_COLUMNS}
    for name, (low, high) in VALID_RANGES.items():
        if cells[name] is not None and not low <= cells[name] <= high:
            cells[name] = None
    return form | cells


def get_answers(form: dict) -> tuple:
    return tuple(form[name] for name in ANSWER_COLUMNS)


def values(forms: Iterable[dict], column: str) -> list:
    return [form[column] for form in forms if form[column] is not None]


def fills(masked_forms: list[dict]) -> dict:
    def compute_fill_value(column: str):
        non_null = values(masked_forms, column)
        if not non_null:
            return None
        return (
            statistics.median(non_null)
            if column in SURVEY_SPEC.measures
            else min(statistics.multimode(non_null))
        )

    return {name: compute_fill_value(name) for name in ANSWER_COLUMNS}


def filled(masked_form: dict, fill_values: dict) -> dict:
    return masked_form | {
        name: value for name, value in fill_values.items() if masked_form[name] is None
    }


def clean(raw_forms: Iterable[dict]) -> list[dict]:
    forms = sorted(map(masked, raw_forms), key=lambda form: form.get("row_id", 0))
    fill_values, deduplicated = fills(forms), {}
    for form in forms:
        imputed_form = filled(form, fill_values)
        deduplicated.setdefault(get_answers(imputed_form), imputed_form)
    return list(deduplicated.values())


def is_valid(revision: dict) -> bool:
    has_key_and_timestamp = None not in (revision["row_id"], revision["revised_at"])
    return has_key_and_timestamp and revision["change_kind"] in ("upsert", "delete")


def merge_revisions(raw_forms: Iterable[dict], revisions: Iterable[dict]) -> list[dict]:
    forms_by_id = {form["row_id"]: form for form in raw_forms}
    valid_revisions = filter(is_valid, revisions)
    for revision in sorted(
        valid_revisions,
        key=lambda revision: (revision["revised_at"], revision["revision_id"]),
    ):
        forms_by_id[revision["row_id"]] = revision
    return [
        form for form in forms_by_id.values() if form.get("change_kind") != "delete"
    ]


def parse_csv_records(text: str) -> list[list[str]]:
    lines = re.findall(
        r"[^\n]*\n|[^\n]+", text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    )
    reader = csv.reader(lines)
    return [fields for fields in reader if lines[reader.line_num - 1].strip(" \t\r\n")]


def file_status(text: str) -> str:
    records = parse_csv_records(text)
    if not records:
        return "empty"
    header_counts = Counter(records[0])
    return (
        "ok" if all(header_counts[name] == 1 for name in FORM_COLUMNS) else "bad_header"
    )


def accepted(file: dict) -> list[dict]:
    if file_status(file["csv_text"]) != "ok":
        return []
    header, *records = parse_csv_records(file["csv_text"])
    return [
        dict.fromkeys(FORM_COLUMNS)
        | {
            name: field
            for name, field in zip(header, fields)
            if name in FORM_COLUMNS and field not in READER_NA_TOKENS
        }
        | {"file_id": file["file_id"], "record_no": record_no}
        for record_no, fields in enumerate(records, start=1)
        if len(fields) <= len(header)
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def connected_components(edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
