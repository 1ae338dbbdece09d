"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from matchlens.plans import seasons, training
from matchlens.plans.seasons_sql import EXACT_TEAM_COUNTS
from matchlens.plans.training_sql import TRAINING_TABLE
from tests.compare import to_sorted_rows, run_sql


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_approx_team_counts_within_relative_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx_rows = to_sorted_rows(seasons.approx_team_counts(spark, data_dir))
    exact_rows = to_sorted_rows(run_sql(EXACT_TEAM_COUNTS, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_approx_quantiles_within_rank_error(spark, sample_dir):
    training_pdf = run_sql(TRAINING_TABLE, sample_dir).to_pandas()
    quantiles = training.approx_feature_quantiles(spark, sample_dir).collect()
    assert len(quantiles) == 2 * 4 * 7
    for row in quantiles:
        values = np.sort(training_pdf[training_pdf.ftr == row.ftr][row.feature])
        ranks = np.flatnonzero(values == row.quantile) + 1
        assert row.matches == len(values)
        assert (
            np.abs(ranks - len(values) * row.percent / 100).min()
            <= len(values) / 1000 + 1
        )
