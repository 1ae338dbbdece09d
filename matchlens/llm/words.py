"""Split batches of texts into dictionary-encoded words, so string operations run once per distinct word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchlens.llm.batches import offsets_to_parent_indices

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes are unchanged.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def get_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and each text's offsets. Nulls are treated as empty."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def strip_punctuation(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace each non-alphanumeric ASCII character with a space."""
    data, offsets = get_text_bytes(texts)
    normalized = pa.py_buffer(data.translate(_NORMALIZATION_TABLE))
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), normalized
    ).cast(pa.string())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(non_empty).dictionary_encode()
        offsets = tokens.offsets.to_numpy()
        bounds = offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
        return cls(words.dictionary, words.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    sorted_keys = np.sort(keys)
    is_first = np.ones(len(sorted_keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    starts = np.flatnonzero(is_first)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of 32-bit integers, such as (text index, word code), and their counts."""
    pairs, counts = count_by_key((left.astype(np.int64) << 32) | right)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
