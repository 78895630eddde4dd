"""Scan texts for licence notices and SPDX identifier tags.

An Aho-Corasick automaton matches all phrases in a single pass over a text's words. The matches are
combined into one licence expression: each tag supplies its own subexpression, notices separated by "or"
are joined with OR, and everything else is joined with AND. The scan requires no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewash.llm.license_expressions import (
    MalformedExpression,
    evaluate,
    to_postfix,
    tokenize_from,
)
from tablewash.llm.tasks import Scorer, add_scores

# Maps licence notice phrases, written as lowercase words, to their labels.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = BASE_NOTICES | {
    "affero general public license": "agpl",
    "apache license": "apache",
    "apache licence": "apache",
    "bsd license": "bsd",
    "bsd licence": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "general public licence": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "cc0 1 0": "public-domain",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
}
TAG_PHRASE = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"
# Score for texts with no licence information.
DEFAULT_PERMISSIVENESS = 0.5
# Two notices are joined with OR if at most this many words separate them and one of those words is "or".
ALTERNATIVE_WORDS = 8

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_NON_WORD_TO_SPACE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)
_TAG_END = re.compile(r"[ \t]*:?")

_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_RESULT_TYPES = (
    pa.int64(),
    pa.list_(_NOTICE_TYPE),
    pa.list_(pa.string()),
    pa.list_(pa.string()),
    pa.float64(),
)


class Finding(NamedTuple):
    """A phrase match starting at the zero-based word index ``word``."""

    word: int
    phrase: str
    label: str | None

    @property
    def end(self) -> int:
        """The index of the first word after the phrase."""
        return self.word + self.phrase.count(" ") + 1


class ScanResult(NamedTuple):
    """The scan result for one text; see ``scan_licenses``."""

    n_words: int
    notices: list[Finding]
    expression: list[str]
    labels: list[str]
    score: float


class LicenseScanner:
    """Finds licence notices and SPDX tags. Bytes are decoded as Latin-1, and only ASCII letters are lowercased."""

    fields = """
        n_words long, notices array<struct<word: long, phrase: string, label: string>>,
        expression array<string>, labels array<string>, score double
    """

    def __init__(self, notices: Mapping[str, str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, TAG_PHRASE: None}.items():
            self._automaton.add_word(
                f" {phrase} ".encode().decode("latin-1"), (phrase, label)
            )
        self._automaton.make_automaton()

    def scorer(self) -> Scorer:
        """Return a function that scans an Arrow array of texts."""

        def scan_batch(texts: pa.Array) -> dict[str, pa.Array]:
            results = map(self.scan, texts.cast(pa.large_binary()).to_pylist())
            return {
                name: pa.array(values, dtype)
                for name, dtype, values in zip(
                    ScanResult._fields, _RESULT_TYPES, zip(*results)
                )
            }

        return scan_batch

    def scan(self, text: bytes) -> ScanResult:
        """Scan the full text of one document."""
        lowercase_text = text.lower()
        words = lowercase_text.translate(_NON_WORD_TO_SPACE).split()
        findings = sorted(
            self._findings(words), key=lambda finding: (finding.word, -finding.end)
        )
        notices = [finding for finding in findings if finding.label]
        labels = {notice.label for notice in notices}
        subexpressions = [to_postfix(_notice_tokens(notices, words))] if notices else []
        for tokens in _tag_tokens(
            [finding for finding in findings if not finding.label], lowercase_text
        ):
            try:
                subexpressions.append(to_postfix(tokens))
                labels |= evaluate(subexpressions[-1]).families
            except MalformedExpression:
                labels.add(MALFORMED_TAG)
        expression = [token for postfix in subexpressions for token in postfix] + [
            "and"
        ] * (len(subexpressions) - 1)
        score = (
            evaluate(expression).openness if subexpressions else DEFAULT_PERMISSIVENESS
        )
        return ScanResult(len(words), notices, expression, sorted(labels), score)

    def _findings(self, words: Sequence[bytes]) -> Iterator[Finding]:
        padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
        prev_end_index = n_words = 0
        for end_index, (phrase, label) in self._automaton.iter(padded_text):
            n_words += padded_text.count(" ", prev_end_index, end_index)
            prev_end_index = end_index
            yield Finding(n_words - phrase.count(" ") - 1, phrase, label)


def _notice_tokens(notices: Sequence[Finding], words: Sequence[bytes]) -> Iterator[str]:
    """Yield the sorted notices as the tokens of one infix expression. Overlaps resolve to the leftmost-longest match."""
    yield from ("(", notices[0].label)
    end = notices[0].end
    for notice in notices[1:]:
        if notice.word >= end:
            is_alternative = (
                notice.word - end <= ALTERNATIVE_WORDS
                and b"or" in words[end : notice.word]
            )
            yield from (
                ("or", notice.label)
                if is_alternative
                else (")", "and", "(", notice.label)
            )
            end = notice.end
    yield ")"


def _tag_tokens(
    tags: Sequence[Finding], lowercase_text: bytes
) -> Iterator[Iterator[str]]:
    """Yield a token iterator for the text after each SPDX tag, preserving parentheses and hyphens."""
    if tags:
        text = lowercase_text.decode("latin-1")
        word_ends = [
            word.end()
            for word in re.finditer(
                rb"[^ ]+", lowercase_text.translate(_NON_WORD_TO_SPACE)
            )
        ]
        for tag in tags:
            yield tokenize_from(
                text, _TAG_END.match(text, word_ends[tag.end - 1]).end()
            )


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each row's full ``text`` and add these licence columns, replacing any with the same name.

    * ``n_words``: the number of runs of digits, ASCII letters and non-ASCII characters;
    * ``notices``: every phrase match, including overlapping ones, as ``word``, ``phrase`` and ``label``;
    * ``expression``: all notices and tags combined into one postfix expression;
    * ``labels``: the sorted notice labels and tag licence families, with 'malformed-tag' for unparsable tags;
    * ``score``: the permissiveness of the expression.

    Texts with no matches, including null or empty ones, get empty lists and the score ``DEFAULT_PERMISSIVENESS``.
    """
    return add_scores(docs, LicenseScanner(notices))
