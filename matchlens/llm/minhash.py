"""Word shingle sets, circulant MinHash signatures (Li and Li, 2021), and exact Jaccard similarity checks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from matchlens.llm.batches import (
    MAX_SLICE_BYTES,
    matrix_to_list_array,
    sizes_to_offsets,
    map_texts,
    make_struct_array,
)
from matchlens.llm.words import TokenizedTexts

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PARITY_BITS_PER_SHINGLE = 4
MIN_PARITY_BITS = 1024


def permute(values: np.ndarray, key: int) -> np.ndarray:
    """Apply a keyed permutation to 32-bit integers. Every step is invertible, so the mapping is a bijection."""
    mixed = values * np.uint32((key * 0x9E3779B2 + 0x2C1B3C6D) % 2**32)
    mixed ^= mixed >> 16
    mixed *= np.uint32(0x85EBCA6B)
    mixed ^= mixed >> 13
    mixed *= np.uint32(0xC2B2AE35)
    return mixed


@dataclass(frozen=True)
class ShingleSets:
    """One sorted set of 64-bit shingle hashes per text: set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.hashes[start:end] for start, end in pairwise(self.bounds.tolist()))


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least ``percent`` / 100.

    A shingle is a sequence of ``shingle_words`` consecutive words; a shorter text forms a single shingle. Words are
    split on ASCII whitespace, and only A-Z are case-folded. The number of LSH bands, each with ``band_rows`` rows, is
    chosen so that the false negative rate for a pair exactly at the threshold is below ``miss_chance``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_chance: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"the similarity must be above 0 and at most 100 percent; got {self.percent}"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            ceil(log(self.miss_chance) / log(band_miss_prob)) if band_miss_prob else 1
        )

    def allows(
        self, total_size: np.ndarray | Column, diff_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the Jaccard threshold given the sum of two set sizes and the size of their symmetric difference."""
        return (100 - self.percent) * total_size >= (100 + self.percent) * diff_size

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Compute the shingle set of each text."""
        tokens = TokenizedTexts.split(pc.ascii_lower(texts))
        width = self.shingle_words
        padding = np.where(tokens.counts > 0, np.maximum(width - tokens.counts, 0), 0)
        word_hashes = np.insert(
            tokens.hashes(), np.repeat(tokens.bounds[1:], padding), 0
        )
        shingle_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for shift in range(width):
            shingle_hashes = (
                shingle_hashes ^ word_hashes[shift : shift + len(shingle_hashes)]
            ) * HASH_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> 32
        lengths = tokens.counts + padding
        sizes = np.maximum(lengths - width + 1, 0)
        spans = zip(
            sizes_to_offsets(lengths)[:-1].tolist(), sizes.tolist(), strict=True
        )
        offsets = sizes_to_offsets(sizes)
        sorted_hashes = np.concatenate(
            [np.sort(shingle_hashes[start : start + size]) for start, size in spans]
        )
        duplicate_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]) + 1
        duplicate_indices = duplicate_indices[~np.isin(duplicate_indices, offsets)]
        return ShingleSets(
            np.delete(sorted_hashes, duplicate_indices),
            offsets - np.searchsorted(duplicate_indices, offsets),
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute one MinHash signature row per set. An empty set gets all zeros.

        The first permutation is applied to the shingles once. Signature element k is then the minimum under the
        second permutation, circularly shifted by k positions.
        """
        permuted = permute((sets.hashes >> 32).astype(np.uint32), 2 * self.seed)
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.bounds[non_empty]
        min_hashes = np.zeros((self.bands * self.band_rows, len(sets.sizes)), np.uint32)
        for shift, row in enumerate(min_hashes):
            row[non_empty] = np.minimum.reduceat(
                permute(permuted - np.uint32(shift), 2 * self.seed + 1), starts
            )
        return min_hashes.T

    def sketch(self, text_col: str) -> Column:
        """Return a struct of the set size ``n_shingles``, a 128-bit ``fingerprint`` and LSH ``buckets``, one per band."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = self.sets(texts)
            buckets = np.arange(self.bands, dtype=np.uint64) * HASH_MULTIPLIER
            for rows in (
                self.signatures(sets)
                .reshape(len(texts), self.bands, self.band_rows)
                .transpose(2, 0, 1)
            ):
                buckets = (buckets ^ rows) * HASH_MULTIPLIER
                buckets ^= buckets >> 32
            fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            return make_struct_array(
                n_shingles=sets.sizes,
                fingerprint=fingerprints,
                buckets=matrix_to_list_array(np.int64(buckets >> 1)),
            )

        schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
        return map_texts(
            compute_sketches, schema, text_col, slice_bytes=MAX_SLICE_BYTES // 4
        )

    def shingles(self, text_col: str) -> Column:
        """Return the distinct shingle hashes as an array column."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            sets = self.sets(texts)
            return pa.ListArray.from_arrays(sets.bounds, sets.hashes.view(np.int64))

        return map_texts(compute_shingles, "array<bigint>", text_col)

    def outline(self, text_col: str) -> Column:
        """Return a struct of the set's ``size`` and a ``parity`` bitmap in which each shingle flips one bit.

        Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the
        sets' symmetric difference. Bitmap lengths are powers of two, so a longer one can be XOR-folded to a shorter one.
        """

        def build_parity_bitmap(hashes: np.ndarray) -> bytes:
            num_bits = max(
                MIN_PARITY_BITS,
                1 << (PARITY_BITS_PER_SHINGLE * len(hashes)).bit_length(),
            )
            return np.packbits(
                np.bincount(hashes.view(np.int64) & (num_bits - 1), minlength=num_bits)
                & 1
            ).tobytes()

        def compute_parity_sketches(texts: pa.Array) -> pa.Array:
            sets = self.sets(texts)
            return make_struct_array(
                size=sets.sizes,
                parity=pa.array(map(build_parity_bitmap, sets), pa.binary()),
            )

        return map_texts(
            compute_parity_sketches, "size bigint, parity binary", text_col
        )

    def confirms(self, left_col: str, right_col: str) -> Column:
        """Return whether two texts are near-duplicates by exact Jaccard similarity. Both must contain words."""

        def check_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            left_sets = self.sets(left_texts)
            right_sets = self.sets(right_texts)
            pairs = zip(left_sets, right_sets, strict=True)
            intersection_sizes = np.array(
                [
                    len(np.intersect1d(left, right, assume_unique=True))
                    for left, right in pairs
                ]
            )
            total_sizes = left_sets.sizes + right_sets.sizes
            return pa.array(
                self.allows(total_sizes, total_sizes - 2 * intersection_sizes)
            )

        return map_texts(check_similarity, "boolean", left_col, right_col)
