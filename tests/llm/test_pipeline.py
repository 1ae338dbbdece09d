"""Tests that each pipeline stage reads the previous stage's output and that its changes reach the packed sequences."""

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from matchlens.llm.queries import get_tokenizer_path
from matchlens.llm.tables import CORPUS_SCHEMAS
from matchlens.sources.store import read_published
from matchlens.sources.tables import create_small_df
from tests.llm.corpora import make_edge_case_rows, random_text


def write_corpus(spark, corpus_dir, **rows_by_table):
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            create_small_df(spark, rows_by_table.get(name, []), schema).toArrow(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The toxic word, benchmark item and address are synthetic.
    labelled_rows = [
        (100 + i, f"{random_text(i, 30)} {'quorx' * (i % 5 == 0)}") for i in range(200)
    ]
    toxic_original = (10, random_text("twin", 99) + " quorx")
    clean_copy = (11, random_text("twin", 99))
    second_copy = (12, random_text("twin", 95))
    leaked_row = (13, f"{random_text('a', 30)} {random_text('item', 20)}")
    pii_row = (14, "Reach 192.0.2.17 or jo@example.com.")
    input_rows = [
        *make_edge_case_rows(),
        *labelled_rows,
        toxic_original,
        clean_copy,
        second_copy,
        leaked_row,
        pii_row,
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(*row, None, None, None) for row in input_rows],
        labels=[(doc_id, 1, int("quorx" in text)) for doc_id, text in labelled_rows],
        benchmark=[(1, random_text("item", 20))],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out")).collect()

    stage_dfs = [
        read_published(spark, str(tmp_path / "out"), name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    retained_ids = [
        {doc_id for doc_id, _ in input_rows},
        *({row.doc_id for row in df.collect()} for df in stage_dfs),
    ]
    dropped_ids = [
        before - after
        for before, after in zip(retained_ids, retained_ids[1:], strict=False)
    ]
    assert dropped_ids == [{10, *range(100, 300, 5)}, {12}, {13}, set()]

    final_rows = stage_dfs[-1].collect()
    [pseudonymised_row] = [row for row in final_rows if row.doc_id == 14]
    assert len(final_rows) == len(
        retained_ids[-1]
    ) and pseudonymised_row.n_chars == len(pseudonymised_row.text)
    assert (
        "192.0.2.17" not in pseudonymised_row.text
        and "jo@example.com" not in pseudonymised_row.text
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for row in final_rows:
        doc_pieces = sorted(
            (piece.start, piece.token_ids)
            for piece in pieces
            if piece.doc_id == row.doc_id
        )
        ids = np.frombuffer(
            b"".join(token_bytes for _, token_bytes in doc_pieces), "<u4"
        ).tolist()
        assert ids == [
            *tokenizer.encode(row.text or "", add_special_tokens=False).ids,
            1,
        ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
