"""Tests that packed sequences preserve token ids exactly and satisfy the Harmonic bin-packing invariants."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlens.llm import queries, tokens
from matchlens.llm.packing import (
    HarmonicBinPacker,
    PackingSettings,
    Piece,
    pack_sequences,
    build_piece_manifest,
)
from matchlens.llm.tables import load_corpus_table
from matchlens.llm.tokens import TextEncoder
from tests.llm.corpora import make_edge_case_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack_lengths(lengths, packing_settings):
    packer = HarmonicBinPacker(packing_settings)
    for doc_id, length in enumerate(lengths):
        packer.add(
            Piece(doc_id, 0, length, np.arange(1, length + 1, dtype="<u4").tobytes())
        )
    packer.close()
    return packer.take().to_pylist()


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 250), max_size=80),
    st.sampled_from([0, 0.1, 1]),
    st.sampled_from([1, 4, 100]),
)
def test_each_token_is_packed_once_and_piece_count_matches_size_class(
    lengths, max_gap, num_classes
):
    unpacked_ids = defaultdict(list)
    for sequence in pack_lengths(lengths, PackingSettings(100, num_classes, max_gap)):
        ids, pieces, offset = (
            np.frombuffer(sequence["token_ids"], "<u4").tolist(),
            sequence["pieces"],
            0,
        )
        for piece in pieces:
            assert (piece["offset"], piece["start"] + 1) == (offset, ids[offset])
            unpacked_ids[piece["doc_id"]] += ids[offset : offset + piece["length"]]
            offset += piece["length"]
        assert offset == sequence["n_tokens"] <= 100 and not any(ids[offset:])
        assert len(ids) == (offset if offset in (1, 2, 4, 8, 16, 32, 64) else 100)
        if size_class := sequence["size_class"]:
            assert [100 // piece["length"] for piece in pieces] == [
                size_class
            ] * size_class
    assert [sorted(unpacked_ids[doc_id]) for doc_id in range(len(lengths))] == [
        list(range(1, n + 1)) for n in lengths
    ]


def test_splitting_documents_bounds_padding():
    rng = random.Random(1)
    lengths = [rng.randint(1, 2048) for _ in range(3000)]
    unsplit_padding, split_padding = (
        1
        - sum(lengths)
        / (2048 * len(pack_lengths(lengths, PackingSettings(max_gap=gap))))
        for gap in (1, 0.03)
    )
    assert unsplit_padding > 0.15 and split_padding < 0.01


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(file, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 300)
    tokenizer_json = (
        Path(queries.get_tokenizer_path()).with_name(file).read_text(encoding="utf-8")
    )
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\0'sAΣİ7.é😀\N{COMBINING ACUTE ACCENT}",
        "the",
        "'re",
        "<|endoftext|>",
        " ",
    ]
    for _ in range(6):
        texts = [
            None,
            "",
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(50)),
        ]
        texts += [
            "".join(
                rng.choices(
                    tokens.LETTERS + 5 * f" {tokens.PUNCTUATION_MARKS}   ", k=3_000
                )
            )
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packs_all_edge_case_rows(odd_docs, no_docs, ids_of):
    pieces = build_piece_manifest(
        pack_sequences(odd_docs, queries.get_tokenizer_path()), with_ids=True
    ).collect()
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        actual[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    for doc_id, text in make_edge_case_rows():
        expected[doc_id] += ids_of(text)
    assert actual.keys() == expected.keys() and all(
        sorted(actual[key]) == sorted(expected[key]) for key in actual
    )
    assert pack_sequences(no_docs, queries.get_tokenizer_path()).collect() == []


def test_query_packs_every_token_with_low_padding(spark, sample_dir, ids_of):
    docs = load_corpus_table(spark, sample_dir, "documents").collect()
    token_ids_by_doc = {doc.doc_id: np.array(ids_of(doc.text), "<u4") for doc in docs}
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(tokens_per_sequence.values()) == 2048 and sum(
        tokens_per_sequence.values()
    ) > 0.99 * 2048 * len(tokens_per_sequence)
