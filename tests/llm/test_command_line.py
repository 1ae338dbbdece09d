"""Tests for running corpus queries from the command line."""

import pytest

from matchlens.llm.__main__ import main
from matchlens.llm.queries import PSEUDONYM_KEY_CONF
from matchlens.llm.tables import load_corpus_table
from matchlens.sources.store import read_published


def test_cli_publishes_query_and_uses_configured_pseudonym_key(
    spark, tiny_dir, tmp_path
):
    def publish_and_read_texts():
        main(["pseudonymised_documents", tiny_dir, str(tmp_path)])
        return dict(
            read_published(spark, str(tmp_path), "pseudonymised_documents")
            .select("doc_id", "text")
            .collect()
        )

    with pytest.warns(UserWarning, match="trial key"):
        trial_key_texts = publish_and_read_texts()
    # Dummy key for testing only.
    spark.conf.set(PSEUDONYM_KEY_CONF, "key for tests")
    try:
        assert (
            publish_and_read_texts() != trial_key_texts
            and len(trial_key_texts)
            == load_corpus_table(spark, tiny_dir, "documents").count()
        )
    finally:
        spark.conf.unset(PSEUDONYM_KEY_CONF)


def test_help_describes_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "85% Jaccard" in " ".join(capsys.readouterr().out.split())
