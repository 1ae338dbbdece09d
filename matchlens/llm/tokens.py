"""Encode batches of texts as token ids using a ``tokenizers`` definition file."""

import re
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matchlens.llm.words import TokenizedTexts

REMEMBERED_WORDS = 1_000_000
TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# A plain word is a sequence of these letters, optionally followed by up to two of these punctuation marks.
LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
PUNCTUATION_MARKS = ".,;:!?"
PLAIN_WORD_PATTERN = re.compile(f"([{LETTERS}]+)([{PUNCTUATION_MARKS}]{{0,2}})")


class TextEncoder:
    """Encodes texts to the same ids as the underlying tokenizer, without special tokens.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. In that case each distinct
    word is encoded once and cached, which is several times faster than encoding the full text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's 12 3,\tof  the\r\n\x0b\x0cé . ! "
        self._by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]
        self._spelling = self._letter_spelling()
        suffixes = {
            first + second
            for first in ["", *PUNCTUATION_MARKS]
            for second in ["", *PUNCTUATION_MARKS]
        }
        self._ending_ids = {suffix: self._ids(suffix) for suffix in suffixes}
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. A null text has no tokens."""
        if not self._by_word:
            ids = pa.array(
                [self._ids(text or "") for text in texts.to_pylist()], TOKEN_IDS_TYPE
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = TokenizedTexts.split(texts)
        ids = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_spelling(self) -> dict[int, str]:
        """Map each letter to its normalized, pre-tokenized form; empty unless plain words normalize letter by letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(
                set(token) <= {*LETTERS, *PUNCTUATION_MARKS} for token in added_tokens
            )
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in LETTERS}
        probe = LETTERS + LETTERS[::-1]
        is_consistent = all(
            pre_tokenize(probe + mark)
            == [probe.translate(char_map), *pre_tokenize(mark)]
            for mark in PUNCTUATION_MARKS
        )
        return char_map if is_consistent else {}

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], TOKEN_IDS_TYPE
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        # It is cheaper to build the hash table from the small batch and probe it with the large cache than the reverse.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, uncached_words]),
            word_ids,
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Plain words skip normalization and pre-tokenization, which would cost twice as much."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        suffix_ids = self._ending_ids

        def encode_word(word: str) -> list[int]:
            if char_map and (match := PLAIN_WORD_PATTERN.fullmatch(word)):
                return [
                    token.id for token in tokenize(match[1].translate(char_map))
                ] + suffix_ids[match[2]]
            return self._ids(word)

        return pa.array(
            map(encode_word, words.to_numpy(zero_copy_only=False)),
            TOKEN_IDS_TYPE,
            size=len(words),
        )
