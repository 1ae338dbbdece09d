"""Test that streams resumed after a stop or a crash between writes match an uninterrupted run."""

import os
import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from matchlens.models.tiers import ProfileBounds
from matchlens.operators.feed import merge_feed
from matchlens.operators.profiles import compute_team_totals
from matchlens.plans import feed_sql
from matchlens.schema import PROFILE_COLUMNS
from matchlens.sources import buckets, store
from matchlens.sources.store import StoredTable
from matchlens.sources.tables import load_table
from matchlens.streaming.feed import BUCKET_COUNT_KEY, CurrentResults
from matchlens.streaming.inbox import Inbox
from matchlens.streaming.monitors import (
    ForecastMonitor,
    SeasonCompletion,
    WeeklyWinRates,
)
from matchlens.streaming.season_files import SeasonFileLoader
from matchlens.streaming.teams import TeamClusters, TeamForm, TeamTotals
from tests.compare import assert_matches_sql, assert_same_rows
from tests.leagues import (
    BASE_TIMESTAMP,
    to_csv_text,
    make_edge_case_tables,
    make_season_records,
    simulate_season,
    corrupt_other_buckets,
    make_table,
)


def write_to_inbox(spark, inbox, messages):
    make_table(spark, "result_feed", messages).coalesce(1).write.parquet(
        inbox.folder, mode="append"
    )


def run_with_injected_failure(job, inbox, table_name, after_writing):
    """Run ``job`` and inject a failure just before or just after a micro-batch writes to ``table_name``."""
    original_write = StoredTable._write

    def failing_write(table, df, kind, version, *layout_args):
        if not (version and table.path.endswith(table_name)):
            return original_write(table, df, kind, version, *layout_args)
        if after_writing:
            original_write(table, df, kind, version, *layout_args)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(StoredTable, "_write", failing_write)
        job.run(inbox)


def weekly_win_rates(spark, state_dir, _):
    return WeeklyWinRates(spark, state_dir)


def monitor_of_even_forecasts(spark, state_dir, _):
    pairings_df = make_table(
        spark, "result_feed", make_edge_case_tables()["result_feed"]
    )
    return ForecastMonitor(
        spark, state_dir, pairings_df.selectExpr("*", "0.5D AS probability")
    )


EVEN_FORECAST_SCORES = f"""
    SELECT season_id, count(*) AS matches, count(*) FILTER (result = 'H') AS home_wins,
           0.5::DOUBLE AS mean_probability, 0.25::DOUBLE AS brier
    FROM ({feed_sql.CURRENT_RESULTS}) WHERE home_team IS NOT NULL AND away_team IS NOT NULL GROUP BY season_id
"""
RESUMABLE_JOBS = {
    "totals": (TeamTotals, feed_sql.MERGED_TEAM_TOTALS),
    "team_states": (TeamForm, feed_sql.MERGED_TEAM_FORM),
    "weeks": (weekly_win_rates, feed_sql.WEEKLY_WIN_RATES),
    "season_sizes": (SeasonCompletion, feed_sql.SEASON_COMPLETION),
    "scores": (monitor_of_even_forecasts, EVEN_FORECAST_SCORES),
}


def test_handles_late_duplicate_and_withdrawn_messages(spark, tmp_path):
    inbox = Inbox(str(tmp_path / "inbox"))

    def send_and_get_current_ids(message_id, withdrawn=False):
        base_message = {"season_id": 1, "line_no": 1, "sent_at": BASE_TIMESTAMP}
        write_to_inbox(
            spark,
            inbox,
            [base_message | {"message_id": message_id, "withdrawn": withdrawn}] * 2,
        )
        return [
            row.message_id
            for row in CurrentResults(spark, str(tmp_path / "state"))
            .run(inbox)
            .collect()
        ]

    spark.conf.set(BUCKET_COUNT_KEY, 5)
    try:
        assert send_and_get_current_ids(2) == [2]
    finally:
        spark.conf.unset(BUCKET_COUNT_KEY)
    assert CurrentResults(spark, str(tmp_path / "state")).messages.count == 5
    assert send_and_get_current_ids(4, withdrawn=True) == []
    assert send_and_get_current_ids(3) == []
    assert send_and_get_current_ids(5) == [5]


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    inbox = Inbox(str(tmp_path / "inbox"), interval="1 second")
    processed_batches = []
    write_to_inbox(spark, inbox, [{"message_id": 1}])

    def process_batch(batch_df, version):
        processed_batches.append((version, batch_df.first().message_id))
        if version == 2:
            raise OSError("seen enough")
        write_to_inbox(spark, inbox, [{"message_id": 2}])

    with pytest.raises(StreamingQueryException, match="seen enough"):
        inbox.consume(
            inbox.reader(spark).schema("message_id bigint").parquet(inbox.folder),
            str(tmp_path),
            process_batch,
        )
    assert processed_batches == [(1, 1), (2, 2)]


@pytest.mark.parametrize("table_name", RESUMABLE_JOBS)
def test_crash_recovery_counts_messages_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, table_name
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 1)
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 1_000)
    job_factory, expected_sql = RESUMABLE_JOBS[table_name]
    messages = make_edge_case_tables()["result_feed"]
    inbox = Inbox(str(tmp_path / "inbox"))

    def create_job():
        return job_factory(
            spark, str(tmp_path / "state"), load_table(spark, awkward_dir, "matches")
        )

    write_to_inbox(spark, inbox, messages[:100])
    run_with_injected_failure(create_job(), inbox, table_name, after_writing=False)
    run_with_injected_failure(create_job(), inbox, table_name, after_writing=True)
    write_to_inbox(spark, inbox, messages[80:])
    assert_matches_sql(create_job().run(inbox), expected_sql, awkward_dir)


def test_batch_does_not_read_or_rewrite_unaffected_buckets(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 500)
    messages = make_edge_case_tables()["result_feed"]
    inbox = Inbox(str(tmp_path / "inbox"))
    state_dir = tmp_path / "state"
    job = TeamForm(spark, str(state_dir), load_table(spark, awkward_dir, "matches"))
    late_messages = [
        message
        for message in messages
        if (message["season_id"], message["line_no"] >> 14) == (-1, 58)
    ]
    write_to_inbox(
        spark, inbox, [message for message in messages if message not in late_messages]
    )
    job.run(inbox)
    [affected_bucket] = job.messages.touched_by(
        make_table(spark, "result_feed", late_messages)
    )
    corrupted_files = corrupt_other_buckets(
        state_dir / "base", affected_bucket
    ) | corrupt_other_buckets(state_dir / "messages", affected_bucket)
    write_to_inbox(spark, inbox, late_messages)
    assert_matches_sql(job.run(inbox), feed_sql.MERGED_TEAM_FORM, awkward_dir)
    assert len({file.parent.name for file in corrupted_files}) > 3
    assert (
        corrupt_other_buckets(state_dir / "messages", affected_bucket).keys()
        <= corrupted_files.keys()
    )


def test_clusters_are_independent_of_batching_and_message_order(
    spark, awkward_dir, tmp_path
):
    messages = make_edge_case_tables()["result_feed"]
    shuffled = random.Random(1).sample(messages, len(messages))
    batch_scenarios = [
        [messages],
        [messages[:50], messages[50:100], messages[100:]],
        [shuffled[::2], shuffled[1::2]],
    ]
    results = []
    for index, batches in enumerate(batch_scenarios):
        inbox = Inbox(str(tmp_path / f"inbox {index}"), files_per_batch=1)
        for batch in batches:
            write_to_inbox(spark, inbox, batch)
        job = TeamClusters(
            spark,
            str(tmp_path / f"state {index}"),
            load_table(spark, awkward_dir, "matches"),
        )
        results.append(job.run(inbox).toArrow())
    assert_same_rows(results[0], results[1])
    assert_same_rows(results[0], results[2])


def test_winning_streak_shifts_centroids_and_changes_team_cluster(spark, tmp_path):
    rng = random.Random(1)
    season_counts = {"Long": 3, "Mid": 2, "Short": 1}
    base_matches = [
        match
        for name, count in season_counts.items()
        for _ in range(count)
        for match in simulate_season(rng, name, 10)
    ]
    matches_df = make_table(spark, "matches", make_season_records(base_matches))
    template_matches = [
        match for match in base_matches if match["home_team"] == "Long0"
    ] * 2
    streak_matches = [
        match | {"home_team": "Short0", "away_team": None}
        for match in template_matches[:40]
    ]
    messages = [
        row
        | {"message_id": row["line_no"], "sent_at": BASE_TIMESTAMP, "withdrawn": False}
        for row in make_season_records(streak_matches, 2)
    ]
    inbox = Inbox(str(tmp_path / "inbox"))
    write_to_inbox(spark, inbox, messages)
    run_with_injected_failure(
        TeamClusters(spark, str(tmp_path / "state"), matches_df),
        inbox,
        "totals",
        after_writing=False,
    )
    clusters_pdf = (
        TeamClusters(spark, str(tmp_path / "state"), matches_df).run(inbox).toPandas()
    )

    assert (
        list(clusters_pdf.team[clusters_pdf.changed]) == ["Short0"]
        and clusters_pdf.centre_drift.max() > 0
    )
    assert list(clusters_pdf.team[clusters_pdf.initial_cluster.isna()]) == [None]
    totals_df = compute_team_totals(
        merge_feed(matches_df, make_table(spark, "result_feed", messages))
    )
    profiles_pdf = clusters_pdf.merge(
        ProfileBounds.fit(compute_team_totals(matches_df)).scale(totals_df).toPandas(),
        on="team",
    )
    expected_centroids = profiles_pdf.groupby("initial_cluster")[PROFILE_COLUMNS].mean()
    np.testing.assert_allclose(
        np.stack(profiles_pdf.centre), expected_centroids.loc[profiles_pdf.cluster]
    )


def test_loads_each_season_file_once_regardless_of_mtime_and_name(spark, tmp_path):
    inbox = Inbox(str(tmp_path / "inbox"), files_per_batch=2)
    late_files = ["_old/2020.csv", "_2021.csv", ".2022.csv"]
    (tmp_path / "inbox" / "_old").mkdir(parents=True)
    csv_text = to_csv_text(simulate_season(random.Random(1), "Ash")) + "," * 10
    (tmp_path / "inbox" / "2020.csv").write_text(csv_text)
    run_with_injected_failure(
        SeasonFileLoader(spark, str(tmp_path / "state")),
        inbox,
        "loaded",
        after_writing=False,
    )
    for name in [*late_files, "2023.csv.tmp"]:
        (tmp_path / "inbox" / name).write_text(csv_text)
        os.utime(tmp_path / "inbox" / name, (1, 1))
    run_with_injected_failure(
        SeasonFileLoader(spark, str(tmp_path / "state")),
        inbox,
        "load_report",
        after_writing=False,
    )

    loader = SeasonFileLoader(spark, str(tmp_path / "state"))
    report_df = loader.run(inbox).select(
        "path", "match_rows", "rejected_lines", "complete"
    )
    assert_same_rows(
        report_df, [(name, 380, 1, True) for name in ["2020.csv", *late_files]]
    )
    assert (loader.matches.read().count(), loader.quarantine.read().count()) == (
        4 * 380,
        4,
    )


def test_loader_with_trigger_interval_picks_up_new_files(spark, tmp_path, monkeypatch):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.csv").write_text("FTR\nH\n")
    loader = SeasonFileLoader(spark, str(tmp_path / "state"))
    original_load = loader._load

    def load_and_write_next_file(root, files, version):
        original_load(root, files, version)
        if version == 2:
            raise OSError("seen enough")
        (tmp_path / "inbox" / "2.csv").write_text("FTR\nA\n")

    monkeypatch.setattr(loader, "_load", load_and_write_next_file)
    with pytest.raises(StreamingQueryException, match="seen enough"):
        loader.run(Inbox(str(tmp_path / "inbox"), interval="1 second"))
    assert_same_rows(
        loader.report.read().select("path", "home_wins"), [("1.csv", 1), ("2.csv", 0)]
    )
