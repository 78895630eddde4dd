"""Executor-side byte-pair encoding and decoding that matches the output of the ``tokenizers`` library.

Token ids are packed into bytes as 32-bit integers, which makes concatenation and comparison cheap.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewash.llm.arrays import to_list_array, lengths_to_offsets

ID_BYTES = 4
# A worker clears its cache of encoded words once the estimated size exceeds this limit.
MAX_CACHE_BYTES = 48 << 20

# No token spans the boundary between a printable character and the whitespace after it.
WORD_END = re.compile(rb"[!-~](?=\s)")
_LAST_WORD_END = re.compile(rb".*" + WORD_END.pattern, re.DOTALL)
_CACHE_ENTRY_BYTES = 130
# Latin, Greek and Cyrillic letters lie below this code point. Unicode normalisation never composes two of them.
_ALPHABETS_END = 0x530


@dataclass(frozen=True)
class EncodedSpan:
    """A text's byte range from ``start`` to ``end``, with the token ``ids`` from encoding it in isolation."""

    start: int
    end: int
    ids: bytes


class Codec:
    """A tokenizer loaded from a JSON string that does not add special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, and every extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )
        # A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently.
        combined_ids, *separate_ids = self._encode_directly([b" a\t\nb ", b"a", b"b"])
        self._is_wordwise = bool(
            getattr(self._model, "end_of_word_suffix", "")
        ) and combined_ids == b"".join(separate_ids)
        self._words: dict[bytes, bytes] = {}
        self._memo_bytes = 0
        self._spellings = self._letter_spellings() if self._is_wordwise else {}
        letters = re.escape("".join(map(chr, self._spellings)))
        punctuation = re.escape(self._separate_marks())
        # Words never contain spaces; the space only keeps the character classes from being empty.
        self._plain_word = re.compile(f"([{letters} ]+)([{punctuation} ]*)")

    def _letter_spellings(self) -> dict[int, str]:
        """Map each letter that does not split a word to its normalised, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(token.content[0].isalpha() for token in added_tokens)
        ):
            return {}
        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        pre_tokenized = {
            letter: pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            for letter in letters
        }
        unsplit_words = {
            letter: parts[0][0]
            for letter, parts in pre_tokenized.items()
            if len(parts) == 1
        }
        return {
            ord(letter): word[1:-1]
            for letter, word in unsplit_words.items()
            if word[0] == word[-1] == "a"
        }

    def _separate_marks(self) -> str:
        """Return the punctuation characters that are encoded independently of the preceding letters."""
        encodings = {
            char: self._encode_directly([f"a{char}".encode(), b"a", char.encode()])
            for char in string.punctuation
        }
        return "".join(
            char
            for char, (combined_ids, *separate_ids) in encodings.items()
            if combined_ids == b"".join(separate_ids)
        )

    def _encode_word(self, word: bytes) -> bytes:
        """Encode and cache a word. Plain letters are passed directly to the model, which is several times faster."""
        if match := self._plain_word.fullmatch(word.decode()):
            tokens = self._model.tokenize(match[1].translate(self._spellings))
            ids = array("i", [token.id for token in tokens]).tobytes()
            if punctuation := match[2].encode():
                ids += self._words.get(punctuation) or self._encode_word(punctuation)
        else:
            [ids] = self._encode_directly([word])
        self._words[word] = ids
        self._memo_bytes += _CACHE_ENTRY_BYTES + len(word) + len(ids)
        return ids

    def _encode_directly(self, texts: Sequence[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        if not self._is_wordwise:
            return self._encode_directly(texts)
        if self._memo_bytes > MAX_CACHE_BYTES:
            self._words, self._memo_bytes = {}, 0
        get_cached = self._words.get
        return [
            b"".join(
                [get_cached(word) or self._encode_word(word) for word in text.split()]
            )
            for text in texts
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens. Unknown and null ids are skipped."""
        values = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(values, 0), pc.less(values, len(self._tokens))
        ).fill_null(False)
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if in_vocab.false_count:
            values = values.filter(in_vocab)
            offsets = lengths_to_offsets(in_vocab.to_numpy(zero_copy_only=False))[
                offsets
            ]
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                to_list_array(self._tokens.take(values), offsets), " "
            )
        texts = self._tokenizer.decode_batch(
            to_list_array(values, offsets).to_pylist(), skip_special_tokens=False
        )
        return pa.array(texts, pa.string())

    def join(self, text: bytes, spans: Sequence[EncodedSpan]) -> bytes:
        """Merge independently encoded spans into the token ids of the full text.

        A span boundary may fall inside a token. A growing window of words around each boundary is
        re-encoded until the result matches the existing ids at both ends, then replaces the ids in that window.
        """
        ids = bytearray(spans[0].ids if spans else b"")
        for span in spans[1:]:
            start = boundary = end = span.start
            for attempt in count():
                for _ in range(1 << attempt):
                    start = (
                        match.end()
                        if (match := _LAST_WORD_END.match(text, 0, start))
                        else 0
                    )
                    end = (
                        match.end()
                        if (match := WORD_END.search(text, end, span.end))
                        else span.end
                    )
                left_ids, right_ids, window_ids = self.encode(
                    [text[start:boundary], text[boundary:end], text[start:end]]
                )
                left_matches = (
                    ids.endswith(left_ids)
                    and window_ids[:ID_BYTES] == left_ids[:ID_BYTES]
                )
                right_matches = (
                    span.ids.startswith(right_ids)
                    and window_ids[-ID_BYTES:] == right_ids[-ID_BYTES:]
                )
                if (left_matches or start == 0) and (right_matches or end == span.end):
                    break
            ids[len(ids) - len(left_ids) :] = window_ids + span.ids[len(right_ids) :]
        return bytes(ids)


def token_ids_to_arrow(encoded: Sequence[bytes]) -> pa.ListArray:
    """Convert the output of ``Codec.encode`` to an Arrow list array."""
    offsets = lengths_to_offsets(list(map(len, encoded))) // ID_BYTES
    return to_list_array(np.frombuffer(b"".join(encoded), np.int32), offsets)
