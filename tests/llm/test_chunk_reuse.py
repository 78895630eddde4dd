"""Tests that encoding with chunk reuse exactly matches full-text encoding by the tokenizers library."""

import random
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewash.llm.bpe import Codec, EncodedSpan, token_ids_to_arrow
from tablewash.llm.chunk_reuse import (
    DEFAULT_TOKENIZER,
    split_into_chunks,
    decode_documents,
    encode_documents,
)
from tablewash.llm.tasks import resolve_tokenizer_path
from tests.helpers import assert_rows_equal, make_df
from tests.llm.prose import EDGE_CASE_TEXTS, TextGenerator

TOKENIZERS = (DEFAULT_TOKENIZER, "byte_bpe_50k.json")
# Synthetic fragments that trigger BPE merges, Unicode composition, case changes or special tokens when concatenated.
EDGE_CASE_FRAGMENTS = [
    *(
        "the",
        "re",
        "ing",
        "'",
        "ll",
        "'s",
        "12",
        "!",
        "..",
        "e",
        "\N{COMBINING ACUTE ACCENT}",
        "Σ",
        "İ",
        "ᄀ",
        "ᅡ",
        "😀",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "\0",
        "<|endoftext|>",
        "<|",
        "|>",
    ),
]


@cache
def loaded(name: str) -> tuple[Tokenizer, Codec]:
    tokenizer_json = resolve_tokenizer_path(None, name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Codec(tokenizer_json)


def reference_tokenize(name: str, text: str | None) -> tuple[list[int], str]:
    tokenizer, _ = loaded(name)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=30).map(
        "".join
    ),
    st.data(),
)
def test_joined_chunks_match_reference_for_any_boundaries(name, text, data):
    _, codec = loaded(name)
    boundaries = {
        0,
        len(text),
        *data.draw(st.lists(st.integers(0, len(text)), max_size=6)),
    }
    spans = list(
        pairwise(len(text[:boundary].encode()) for boundary in sorted(boundaries))
    )
    encoded = codec.encode([text.encode()[start:end] for start, end in spans])
    ids = token_ids_to_arrow(
        [
            codec.join(
                text.encode(),
                [
                    EncodedSpan(*span, span_ids)
                    for span, span_ids in zip(spans, encoded)
                ],
            )
        ]
    )
    assert (*ids.to_pylist(), *codec.decode(ids).to_pylist()) == reference_tokenize(
        name, text
    )


def test_unicode_letters_and_marks_match_reference_encoding():
    rng = random.Random(1)
    characters = list(map(chr, range(0x21, 0x560)))
    words = (
        char + "".join(rng.choices(characters, k=2)) + suffix
        for char in characters
        for suffix in ("", "'", ",!")
    )
    text = " ".join(words)
    [ids] = token_ids_to_arrow(
        loaded(DEFAULT_TOKENIZER)[1].encode([text.encode()])
    ).to_pylist()
    assert ids == reference_tokenize(DEFAULT_TOKENIZER, text)[0]


def test_chunking_is_stable_across_passage_offsets():
    generator = TextGenerator(1, "cc")
    passage = generator.text(2_000)
    texts = [passage, generator.text(33) + passage + generator.text(50)]
    rows, starts, chunks = split_into_chunks(pa.array(texts), 256)
    assert all(
        texts[row].encode()[start:].startswith(chunk)
        for row, start, chunk in zip(rows, starts, chunks)
    )
    standalone, embedded = (
        {chunk.decode() for row, chunk in zip(rows, chunks) if row == index}
        for index in (0, 1)
    )
    assert sum(map(len, standalone & embedded)) > 0.9 * len(passage)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encodes_duplicates_shared_passages_and_edge_cases(spark, name):
    generator = TextGenerator(2)
    rng = random.Random(3)
    passage = generator.text(300)
    edge_case_text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=1_500))
    texts = [passage] * 40 + [
        generator.text(rng.randrange(40)) + rng.choice([passage, edge_case_text]) + "z"
        for _ in range(60)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (0, passage),
        (1, edge_case_text),
        (None, passage),
        (None, None),
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows).withColumns(
        {"ids": F.lit("clash"), "chunk": F.lit(1)}
    )
    encoded = encode_documents(
        docs_df,
        str(resolve_tokenizer_path(None, name)),
        chunk_bytes=64,
        with_decoded=True,
    ).collect()
    actual = [(row.doc_id, row.ids, row.decoded) for row in encoded]
    assert_rows_equal(
        actual, [(doc_id, *reference_tokenize(name, text)) for doc_id, text in rows]
    )
    assert all(row.n_reused > 5 for row in encoded if row.doc_id in range(len(texts)))


def test_decode_documents_handles_null_and_invalid_ids(spark):
    ids, decoded = reference_tokenize(DEFAULT_TOKENIZER, "Some text<|endoftext|>")
    df = make_df(
        spark,
        "ids array<int>, decoded int",
        [(ids, 1), ([None, *ids, -1, 10**6], 2), (None, 3), ([], 4)],
    )
    assert [row.decoded for row in decode_documents(df).collect()] == [
        decoded,
        decoded,
        "",
        "",
    ]
