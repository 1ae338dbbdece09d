"""Pack tokenised documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k + 1) of the capacity and at most 1/k of it belongs to size class k, and a sequence of that
class holds exactly k pieces. Only one open sequence per class is needed, so each task packs its own partition in a
single streaming pass and tokens are never shuffled.

Standard Harmonic packing spends about a fifth of all positions on padding. To reduce this, a document that would
underfill its slot is split at the next smaller slot size, and the remainder is packed in the same way.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matchlens.llm.batches import MAX_SLICE_BYTES, map_batch_slices
from matchlens.llm.tokens import TextEncoder

TOKEN_ID_DTYPE = np.dtype("<u4")
MIXED_SIZE_CLASS = 0
PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "size_class": pa.int32(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(PIECE_TYPE),
    }
)


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    Pieces too short for any of the size ``classes`` are concatenated into mixed sequences and split at sequence
    boundaries. ``max_gap`` is the fraction of its slot that a piece may leave empty: 0 minimises padding, and 1
    never splits a piece to fit a slot.
    """

    capacity: int = 2048
    classes: int = 32
    max_gap: float = 0.03
    end_id: int = 1
    pad_id: int = 0


class Piece(NamedTuple):
    """A contiguous range of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


class HarmonicBinPacker:
    """Streaming bin packer that keeps one open sequence per size class and buffers completed sequences."""

    def __init__(self, settings: PackingSettings) -> None:
        self._packing = settings
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._mixed_room = settings.capacity
        self._finished: list[tuple] = []

    def add(self, document: Piece) -> None:
        """Split a document into pieces that fill their slots and add each to the open sequence of its size class."""
        capacity = self._packing.capacity
        offset = 0
        total_tokens = document.length
        while offset < total_tokens:
            length = min(total_tokens - offset, capacity)
            size_class = capacity // length
            if length < (1 - self._packing.max_gap) * (capacity // size_class):
                length = capacity // (size_class + 1)
            if capacity // length > self._packing.classes:
                self._add_mixed(document.part(offset, total_tokens))
                return
            self._add_to_class(document.part(offset, offset + length))
            offset += length

    def close(self) -> None:
        """Flush all open sequences, merging incomplete ones so that at most one is left partially filled."""
        for size_class in sorted(self._open.keys() - {MIXED_SIZE_CLASS}):
            for piece in self._open.pop(size_class):
                self._add_mixed(piece)
        if MIXED_SIZE_CLASS in self._open:
            self._finish(MIXED_SIZE_CLASS)

    def take(self) -> pa.RecordBatch:
        """Return the sequences completed since the last call and clear the buffer."""
        rows, self._finished = self._finished, []
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(SEQUENCE_SCHEMA))
        )

    def _add_to_class(self, piece: Piece) -> None:
        size_class = self._packing.capacity // piece.length
        self._open[size_class].append(piece)
        if len(self._open[size_class]) == size_class:
            self._finish(size_class)

    def _add_mixed(self, piece: Piece) -> None:
        remaining = self._mixed_room
        self._open[MIXED_SIZE_CLASS].append(piece.part(0, remaining))
        self._mixed_room -= piece.length
        if piece.length >= remaining:
            self._finish(MIXED_SIZE_CLASS)
            self._mixed_room = self._packing.capacity
        if piece.length > remaining:
            self._add_mixed(piece.part(remaining, piece.length))

    def _finish(self, size_class: int) -> None:
        pieces = self._open.pop(size_class)
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        pad_length = (
            0 if n_tokens.bit_count() == 1 else self._packing.capacity - n_tokens
        )
        padding = (
            self._packing.pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            * pad_length
        )
        piece_metadata = [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets, strict=True)
        ]
        self._finished.append(
            (
                size_class,
                n_tokens,
                b"".join([*(piece.ids for piece in pieces), padding]),
                piece_metadata,
            )
        )


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenise and pack all documents. The tokenizer file is read on the driver and broadcast to the executors.

    Returns one row per sequence: a unique ``sequence_id``, its ``size_class`` (0 if mixed), ``n_tokens`` excluding
    padding, ``token_ids`` as little-endian 32-bit integers, and its ``pieces``. Each piece records its ``doc_id``, its
    ``start`` and ``length`` within that document's ``doc_tokens`` tokens, and its ``offset`` in the sequence. A
    sequence is padded to the capacity unless its length is a power of two, which can be batched without padding.

    ``end_id`` is appended to every document, so a null or empty text yields that single token. Long texts span
    multiple sequences. All rows are packed, including duplicates and rows with a null id. Which documents share a
    sequence depends on the input partitioning.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = settings.end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        packer = HarmonicBinPacker(settings)
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = token_ids.astype(TOKEN_ID_DTYPE, copy=False)
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist()), strict=True
            ):
                packer.add(
                    Piece(
                        doc_id,
                        0,
                        end - start + 1,
                        token_ids[start:end].tobytes() + eos_bytes,
                    )
                )
            yield packer.take()
        packer.close()
        yield packer.take()

    sequences = map_batch_slices(
        docs.select("doc_id", "text"),
        pack_partition,
        from_arrow_schema(SEQUENCE_SCHEMA),
        2 * MAX_SLICE_BYTES,
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def build_piece_manifest(sequences: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return one row per packed piece, with a CRC-32 of its token ids and, if ``with_ids`` is set, the ids too."""
    pieces_df = sequences.select("sequence_id", "token_ids", inline("pieces"))
    byte_offset, byte_length = [
        (col(name) * TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    ]
    sliced_df = pieces_df.withColumn(
        "token_ids", substring("token_ids", byte_offset + 1, byte_length)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    manifest_df = sliced_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
    return manifest_df if with_ids else manifest_df.drop("token_ids")
