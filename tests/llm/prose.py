"""Synthetic text for tests. All words and texts, including the insults, are made up."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tests.helpers import make_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ten", "ra", "su", "no", "vel", "di", "po"),
    "bb": ("sch", "ung", "ei", "ber", "ö", "ach", "tz", "ge", "lich", "no"),
    "cc": ("же", "ни", "ко", "ва", "ст", "ль", "да", "ро", "ше", "ми"),
}
INSULTS = ("blorfwit", "snarkle", "dunderpox", "grubnose")

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "1234 ... !!",
    "x",
    "one two",
    "\0",
    "İ ß Σ 😀 é",
    "word " * 30_000,
    "z" * 20_000,
]


class TextGenerator:
    """Samples words from a synthetic language using a Zipf distribution."""

    def __init__(self, seed: int, language: str = "aa") -> None:
        vocab_rng = random.Random(language)
        candidates = (
            "".join(vocab_rng.choices(SYLLABLES[language], k=vocab_rng.randint(1, 4)))
            for _ in range(6_000)
        )
        self.vocabulary = list(dict.fromkeys(candidates))
        self._weights = list(
            accumulate(1 / (rank + 2) for rank in range(len(self.vocabulary)))
        )
        self.rng = random.Random(seed)

    def words(self, n: int) -> list[str]:
        return self.rng.choices(self.vocabulary, cum_weights=self._weights, k=n)

    def text(self, n: int) -> str:
        return sentences(self.words(n))

    def edited(self, words: Sequence[str], n_edits: int) -> list[str]:
        """Return a copy of ``words`` with ``n_edits`` random substitutions."""
        edit_indices = set(self.rng.sample(range(len(words)), n_edits))
        return [
            f"edit{self.rng.randrange(10**6)}" if i in edit_indices else word
            for i, word in enumerate(words)
        ]


def sentences(words: Sequence[str]) -> str:
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, len(words), 9)
    )


def make_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))
