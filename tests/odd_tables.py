"""Small survey tables covering edge cases. All content, including the corrupt text, is synthetic test data."""

from __future__ import annotations

import csv
import hashlib
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewash.functions.tokens import READER_NA_TOKENS
from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    FORM_COLUMNS,
    QUESTIONNAIRE_SPEC,
    VALID_RANGES,
    SURVEY_SPEC,
)

TABLES = (
    "survey_raw",
    "survey_files",
    "version_pointers",
    "survey_revisions",
    "survey_target",
    "survey_wide",
    "survey_sites",
    "events",
    "lineitem",
)

PLACEHOLDERS = [None, *READER_NA_TOKENS, " NA ", " ", " N/A ", "?", "ERROR", "errors"]
BAD_NUMBERS = [
    "1,5",
    "1d",
    "0x1p3",
    "1_000",
    "70 kg",
    "٣",
    "9999",
    "-1",
    "-0",
    "inf",
    "-Infinity",
    "1e999",
]
BAD_FLAGS = ["1", "true", "yes.", "yes\N{ZERO WIDTH SPACE}"]
CSV_SYNTAX = ['q"r', "a,b", "two\nlines", "cr\r\nlf", "c:\\forms\\", "#4"]
NON_ASCII_VALUES = [
    "Téléphérique",
    "TE\N{COMBINING ACUTE ACCENT}LE",
    "\N{SHRUG}",
    "\N{FULLWIDTH QUESTION MARK}",
]
JUNK = [
    *PLACEHOLDERS,
    *BAD_NUMBERS,
    *BAD_FLAGS,
    *CSV_SYNTAX,
    *NON_ASCII_VALUES,
    "long remark " * 400,
]
PADDING = ("", " ", "\t", "\n", "\xa0", "\x1c", "\x85", "\N{IDEOGRAPHIC SPACE}")
WORDS = {
    "gender": ["Female", "Male"],
    "caec": ["no", "Sometimes", "Often"],
    "calc": ["no", "Sometimes"],
    "mtrans": ["Walking"] * 30
    + ["Car"] * 30
    + ["Tram"] * 30
    + ["Walkign", "Cár", "Tar", "Tra\N{SHRUG}"],
}
START = datetime(2024, 11, 2)


def _make_valid_form(rng: random.Random) -> dict:
    digits = rng.choice([1, 6])
    form = {
        name: str(round(rng.triangular(low, high), digits))
        for name, (low, high) in VALID_RANGES.items()
    }
    form |= {name: rng.choice(["yes", "no"]) for name in SURVEY_SPEC.flags}
    form |= {name: rng.choice(categories) for name, categories in WORDS.items()}
    bmi = float(form["weight"]) / float(form["height"]) ** 2
    return form | {
        "nobeyesdad": f"Class_{'ABCDEFG'[min(int(bmi / 12), 6)]}",
        "mixed_type_col": rng.choice(JUNK),
    }


def _vary_case_and_padding(rng: random.Random, text: str | None) -> str | None:
    return text and rng.choice(PADDING) + rng.choice([str.upper, str.lower])(
        text
    ) + rng.choice(PADDING)


def _maybe_corrupt(rng: random.Random, text: str) -> str | None:
    return rng.choices(
        [text, _vary_case_and_padding(rng, text), rng.choice(JUNK)], [82, 10, 8]
    )[0]


def _make_dirty_form(rng: random.Random) -> dict:
    return {
        name: _maybe_corrupt(rng, text) for name, text in _make_valid_form(rng).items()
    }


def _make_forms(rng: random.Random) -> list[dict]:
    """Generate dirty forms with exact and near duplicates, a chain of edits, and skew (one form is 1/3 of rows)."""
    forms = [
        _make_dirty_form(rng) | {"site_id": rng.choice([1, 1, 1, 2, 3, 4, 99, None])}
        for _ in range(260)
    ]
    forms = [
        form | {"faf": None, "calc": "?"} if form["site_id"] == 2 else form
        for form in forms
    ]
    forms += [form | {"mixed_type_col": "other"} for form in forms[:10]]
    forms += [
        form
        | {name: _vary_case_and_padding(rng, form[name]) for name in ANSWER_COLUMNS}
        for form in forms[5:20]
    ]
    forms += [
        form | {"age": age} for form in forms[20:25] for age in ("121", "4", None)
    ]
    forms += [
        dict.fromkeys(FORM_COLUMNS, na_value) | {"site_id": None}
        for na_value in (None, None, "?", "NA")
    ]
    forms += [
        dict.fromkeys(FORM_COLUMNS) | {"site_id": 3, "smoke": answer}
        for answer in ("yes", "no")
    ]
    forms = [
        (
            form | {"height": str(rng.randrange(150, 200))}
            if form["site_id"] == 4
            else form
        )
        for form in forms
    ]
    edited_form = _make_valid_form(rng) | {"site_id": 1}
    for step in range(40):
        name = SURVEY_SPEC.measures[step % 8]
        edited_form = edited_form | {
            name: str(round(rng.uniform(*VALID_RANGES[name]), 5))
        }
        forms.append(edited_form)
    forms += [_make_valid_form(rng) | {"site_id": 1}] * (len(forms) // 2)

    rows = []
    for row_id, form in zip(rng.sample([*range(-50, 2_000), 2**62], len(forms)), forms):
        received_at = START + timedelta(hours=rng.randrange(24 * 150))
        delay = rng.choice(
            [
                timedelta(),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(days=-40),
            ]
        )
        answered_at = None if rng.random() < 0.1 else received_at - delay
        rows.append(
            form
            | {"row_id": row_id, "received_at": received_at, "answered_at": answered_at}
        )
    return rows


def _make_csv_text(rng: random.Random, header: list[str], n_records: int) -> str:
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(
        rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + rng.choice(["", line_end])
    )
    writer.writerow(header)
    for _ in range(n_records):
        form = _make_dirty_form(rng)
        fields = [form.get(name, "extra") for name in header]
        writer.writerow(
            rng.choices(
                [fields, fields[:5], [*fields, ""], [""], [""] * len(fields)],
                [12, 1, 1, 1, 1],
            )[0]
        )
        buffer.write(rng.choices(["", line_end, " \t" + line_end], [8, 1, 1])[0])
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _make_files(rng: random.Random) -> list[dict]:
    columns = list(FORM_COLUMNS)
    headers = [
        columns,
        rng.sample(columns, len(columns)),
        [*columns, "note", "note"],
    ] * 8
    headers += [
        columns[1:],
        [*columns, "age"],
        ["Age", *columns[1:]],
        [" age", *columns[1:]],
    ]
    csv_texts = [
        _make_csv_text(rng, header, rng.choice([0, 1, 12, 12])) for header in headers
    ]
    csv_texts += ["", "", "\n \n", "\N{ZERO WIDTH NO-BREAK SPACE}", *csv_texts[:3]]
    paths = [
        "a.csv",
        "A.csv",
        "site 1/réédité [2].csv",
        "x/y/z.csv",
        *(f"raw/{n}.csv" for n in range(12)),
    ]
    return [
        {
            "file_id": file_id,
            "file_path": rng.choice(paths),
            "delivered_at": START + timedelta(days=rng.randrange(3)),
            "csv_text": csv_text,
        }
        for file_id, csv_text in zip(
            rng.sample(range(-5, 60), len(csv_texts)), csv_texts
        )
    ]


def _make_pointers(rng: random.Random, files: list[dict]) -> list[dict]:
    def make_entry(path: str | None = None) -> dict:
        file = rng.choice(files)
        content = file["csv_text"].encode()
        return {
            "md5": hashlib.md5(content).hexdigest(),
            "size": len(content),
            "path": path or file["file_path"],
        }

    def make_dirty_entry() -> dict | None:
        entry = make_entry()
        overrides = [
            {},
            {},
            {"md5": entry["md5"].upper()},
            {"md5": None},
            {"md5": "0" * 32},
            {"size": None},
            {"size": 1},
        ]
        return rng.choice(
            [
                None,
                entry | {"path": None},
                *(entry | override for override in overrides),
            ]
        )

    # Path traversal attempts and paths that are invalid on any file system.
    unsafe_paths = ["../escaped.csv", "/absolute.csv", "x/../../escaped.csv"]
    unsafe_paths += ["x/y", "x/y/z.csv", "n" * 300, "nul\0", ".", "a//b"]
    entry_lists = [
        None,
        [],
        [make_entry(path) for path in unsafe_paths],
        [make_entry() | {"path": ""}],
    ]
    entry_lists += [
        [make_dirty_entry() for _ in range(rng.randrange(1, 4))] for _ in range(16)
    ]
    dates = [datetime(2025, 6, 29), datetime(2025, 6, 30), datetime(2025, 7, 1)]
    return [
        {
            "pointer_id": pointer_id,
            "committed_at": dates[0] if pointer_id < 4 else rng.choice(dates),
            "outs": outs,
        }
        for pointer_id, outs in enumerate(entry_lists)
    ]


def _revisions(rng: random.Random, forms: list[dict]) -> list[dict]:
    revisions = []
    for revision_id in rng.sample(range(1_000), 150):
        form = rng.choice([forms[0]] * 20 + forms[:40])
        payload = rng.choice(
            [
                form,
                _make_dirty_form(rng),
                form | {"gender": _vary_case_and_padding(rng, form["gender"])},
            ]
        )
        revisions.append(
            {name: payload[name] for name in ANSWER_COLUMNS}
            | {
                "revision_id": revision_id,
                "row_id": rng.choices(
                    [form["row_id"], 5_000 + rng.randrange(8), None], [8, 2, 1]
                )[0],
                "change_kind": rng.choices(
                    ["upsert", "delete", "UPSERT", None], [12, 4, 1, 1]
                )[0],
                "revised_at": (
                    None
                    if rng.random() < 0.05
                    else START + timedelta(days=rng.randrange(4))
                ),
                "received_at": START + timedelta(days=rng.randrange(100)),
                "site_id": rng.choice([1, None]),
            }
        )
    return revisions + revisions[:30]


def _make_interviews(rng: random.Random, forms: list[dict]) -> list[dict]:
    def make_interview(row_id: int) -> dict:
        edge_values = [None, math.nan, math.inf, -0.0, 500.0]
        measures = {
            name: rng.choice([rng.uniform(*bounds)] * 10 + edge_values)
            for name, bounds in VALID_RANGES.items()
        }
        return _make_dirty_form(rng) | measures | {"row_id": row_id}

    interviews = [make_interview(rng.choice(forms)["row_id"]) for _ in range(150)] + [
        make_interview(77_777)
    ]
    return interviews + interviews[:5]


def _make_questionnaires(rng: random.Random) -> list[dict]:
    def make_answer(name: str) -> str | None:
        if name in ("amount_60", "eats_30", "style_30"):
            return rng.choice([None, "?", "NA"])
        valid_values = {
            "amount": [f"{rng.uniform(0, 55):.2f}"],
            "eats": ["yes", "no"],
            "style": ["Baked", "Sautéed"],
        }
        return _maybe_corrupt(rng, rng.choice(valid_values[name.split("_")[0]]))

    return [
        {"row_id": row_id}
        | {name: make_answer(name) for name in QUESTIONNAIRE_SPEC.columns}
        for row_id in range(12)
    ]


def _make_events(rng: random.Random) -> list[dict]:
    choices = {
        "event_id": range(40),
        "ts": [START, None],
        "user_id": [1, None],
        "event_type": ["click", " CLICK\t", "error", "NA", "", " ", "Null", None],
        "value": [0.0, -0.0, 300.0, 300.5, 12.25, math.nan, None],
        "props": ["{}", None],
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(80)
    ]


def _make_line_items(rng: random.Random) -> list[dict]:
    return [
        {
            "l_orderkey": 9 + i % 2,
            "l_partkey": i - 30,
            "l_suppkey": rng.choice([None, -2, 100]),
            "l_linenumber": i % 12,
            "l_quantity": rng.choice([1.0, 2.0, None, math.nan]),
            "l_extendedprice": rng.choice(
                [rng.uniform(-1e5, 1e5), 1 + rng.random() * 1e-12, math.inf, -math.inf]
            ),
            "l_discount": 0.05 if i == 0 else None,
            "l_tax": rng.choice([None, math.nan]),
            "l_returnflag": "aBé"[i % 3],
            "l_linestatus": rng.choice(["O", "O ", None]),
        }
        for i in range(120)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    forms, files = _make_forms(rng), _make_files(rng)
    districts = {1: "North", 2: "north", 3: None, 4: "unknown", 5: "South"}
    return {
        "survey_raw": forms,
        "survey_files": files,
        "version_pointers": _make_pointers(rng, files),
        "survey_revisions": _revisions(rng, forms),
        "survey_target": _make_interviews(rng, forms),
        "survey_wide": _make_questionnaires(rng),
        "survey_sites": [
            {"site_id": site_id, "district": district}
            for site_id, district in districts.items()
        ],
        "events": _make_events(rng),
        "lineitem": _make_line_items(rng),
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]], like: str) -> str:
    """Write each table to Parquet using the schemas in directory ``like``. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        schema = pq.read_schema(f"{like}/{name}.parquet").remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
