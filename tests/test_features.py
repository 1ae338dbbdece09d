"""Tests for team totals, features and the train/test split, using a four-team league with hand-computed values."""

import hashlib
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, concat, desc

from matchlens.functions.results import match_points, team_outcome
from matchlens.operators import seasons, split
from matchlens.operators.features import (
    features_by_previous_game,
    features_by_week,
    leak_free_features,
    training_table,
    find_week_lookup_errors,
)
from matchlens.operators.history import build_form_strings
from matchlens.operators.ordering import add_row_number
from matchlens.operators.profiles import compute_team_totals
from matchlens.schema import LeagueFormat
from matchlens.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.leagues import FOUR_TEAM_SEASON, make_season_records, make_table

FOUR_TEAM_LEAGUE = LeagueFormat(4)
# One tuple per match: match week, then home and away goal difference, points and form.
EXPECTED_FEATURES = [
    (1, 0, 0, 0, 0, "MMM", "MMM"),
    (1, 0, 0, 0, 0, "MMM", "MMM"),
    (2, 2, 0, 3, 1, "WMM", "DMM"),
    (2, -2, 0, 0, 1, "LMM", "DMM"),
    (3, -2, 1, 1, 3, "LDM", "LWM"),
    (3, 0, 1, 3, 4, "WLM", "WDM"),
    (4, -2, 1, 3, 4, "LWL", "DLW"),
    (4, -2, 3, 2, 7, "DLD", "WWD"),
    (5, 2, 3, 7, 7, "LWW", "WDL"),
    (5, -1, -4, 5, 3, "WDL", "LLW"),
    (6, 3, -1, 8, 6, "DWD", "DWD"),
    (6, 2, -4, 8, 4, "DLW", "DLL"),
]


@pytest.fixture(scope="module")
def matches(spark):
    """Return the four-team season with widely spaced line numbers so that it spans several blocks."""
    return make_table(
        spark, "matches", make_season_records(FOUR_TEAM_SEASON, step=6_000)
    )


def collect_sorted_features(features):
    form_cols = [concat(*(f"{side}m{lag}" for lag in (1, 2, 3))) for side in "ha"]
    return [
        tuple(row)
        for row in features.sort("line_no")
        .select("mw", "htgd", "atgd", "htp", "atp", *form_cols)
        .collect()
    ]


def test_team_totals(matches):
    expected = [
        ("A", 6, 11, 12, 5, 82, 44, 36, 18),
        ("B", 6, 4, 5, 10, 45, 66, 17, 27),
        ("C", 6, 11, 7, 4, 60, 56, 24, 18),
        ("D", 6, 6, 5, 10, 46, 67, 15, 29),
    ]
    assert_same_rows(compute_team_totals(matches), expected)


@pytest.mark.parametrize(
    "build", [features_by_week, leak_free_features, features_by_previous_game]
)
def test_feature_builders_agree_on_regular_season(matches, build):
    assert (
        collect_sorted_features(build(matches, FOUR_TEAM_LEAGUE)) == EXPECTED_FEATURES
    )


def test_postponed_match_causes_stale_features_and_leakage_in_week_lookup(spark):
    first, second, third, *rest = FOUR_TEAM_SEASON
    postponed = make_table(
        spark, "matches", make_season_records([first, third, second, *rest])
    )
    by_week, by_game = (
        collect_sorted_features(build(postponed, FOUR_TEAM_LEAGUE))
        for build in (features_by_week, leak_free_features)
    )
    assert by_week[1:3] == [
        (1, 0, 0, 0, 0, "MMM", "MMM"),
        (2, 1, 0, 3, 1, "WMM", "DMM"),
    ]
    assert by_game[1:3] == [
        (1, 2, 0, 3, 0, "WMM", "MMM"),
        (2, 1, 0, 3, 0, "WMM", "MMM"),
    ]
    assert by_week[3:] == by_game[3:] and by_week[5] == (3, 0, 1, 3, 4, "WLM", "DWM")
    lookup_errors = find_week_lookup_errors(postponed, FOUR_TEAM_LEAGUE).select(
        "line_no", "team", "problem"
    )
    assert_same_rows(lookup_errors, [(1, "A", "stale"), (2, "D", "leak")])


def test_changed_result_only_affects_features_of_later_matches(spark):
    """Season ``n`` is a copy of the four-team season with match ``n`` changed to a 0-9 home defeat."""
    result_override = {"home_goals": 0, "away_goals": 9, "result": "A"}
    records = [
        match
        for season_id in range(12)
        for match in make_season_records(FOUR_TEAM_SEASON, season_id)
    ]
    modified_records = [
        match | result_override if match["line_no"] == match["season_id"] else match
        for match in records
    ]
    features = features_by_previous_game(
        make_table(spark, "matches", modified_records), FOUR_TEAM_LEAGUE
    )
    assert set(collect_sorted_features(features.filter("line_no <= season_id"))) == set(
        EXPECTED_FEATURES
    )
    assert set(collect_sorted_features(features.filter("line_no > season_id"))) - set(
        EXPECTED_FEATURES
    )


def test_custom_length_form_carries_across_blocks(matches):
    forms = (
        build_form_strings(matches, length=5)
        .filter("team = 'A'")
        .sort("game_no")
        .collect()
    )
    assert [row.form for row in forms] == ["W", "L", "D", "W", "DWDLW", "WDWDL"]


def test_select_matches_combines_optional_filters(spark, matches):
    empty_seasons = make_table(spark, "seasons", [])
    selected = seasons.select_matches(matches, empty_seasons, result="H", home_team="A")
    assert_same_rows(selected.select("league", "away_team"), [(None, "B"), (None, "D")])
    assert seasons.select_matches(matches, empty_seasons, start_year=2020).isEmpty()


def test_unknown_result_is_draw_for_form_but_raises_for_points(spark):
    unknown_result_df = create_small_df(spark, [("void",)], "result string")
    assert unknown_result_df.select(team_outcome("home")).first()[0] == "D"
    with pytest.raises(SparkRuntimeException, match="unknown match result: void"):
        unknown_result_df.select(match_points("away")).collect()


def test_oversized_seasons_are_dropped_when_broadcast_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(seasons, "BROADCAST_SEASONS", 1)
    season_records = [
        make_season_records([{}] * size, season_id=size, step=20_000)
        for size in (11, 12, 13, 14, 15)
    ]
    df = make_table(
        spark, "matches", [match for season in season_records for match in season]
    )
    assert_same_rows(
        seasons.filter_complete_seasons(df, FOUR_TEAM_LEAGUE).select("season_id"),
        [(12,)] * 12,
    )


@pytest.mark.parametrize("group", [[], ["half"]])
def test_rows_are_numbered_across_range_partitions(spark, group):
    df = spark.range(1_000).select("id", (col("id") >= 500).alias("half"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked = add_row_number(df, group, [desc("id")], "position").select(
            "id", "position"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        ranked, [(i, (999 - i) % (500 if group else 1_000)) for i in range(1_000)]
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((5, 5), (2, 1)),
        ((7, 4), (3, 1)),
        ((0, 1), (0, 1)),
        ((0, 0), (0, 0)),
        ((20, 0), (6, 0)),
    ],
)
def test_label_quotas_round_total_up_and_ties_down(sizes, expected):
    assert split.compute_label_quotas(dict(enumerate(sizes))) == dict(
        enumerate(expected)
    )


def test_split_is_exact_with_multi_pass_search(spark, monkeypatch):
    monkeypatch.setattr(split, "DIGITS_PER_PASS", 1)
    monkeypatch.setattr(split, "FINAL_BUCKET_ROWS", 2)
    df = spark.range(3_000).selectExpr(
        "'a/é.csv' AS season_id", "id AS line_no", "int(id < 1000) AS label"
    )
    lines_by_hash = sorted(
        range(3_000),
        key=lambda line: hashlib.md5(f"9:a/é.csv:{line}".encode()).hexdigest(),
    )
    expected = [line for line in lines_by_hash if line < 1_000][:250] + [
        line for line in lines_by_hash if line >= 1_000
    ][:500]
    test_df = split.with_split(df, Fraction(1, 4), seed=9).filter("split = 'test'")
    assert_same_rows(test_df.select("line_no"), [(line,) for line in expected])


def test_league_format_rejects_odd_team_count():
    with pytest.raises(ValueError, match="even number"):
        LeagueFormat(19)
