"""Small synthetic leagues, feeds and design matrices for the tests. All names and results are fictional."""

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchlens.schema import (
    CSV_COLUMNS,
    FORM_COLUMNS,
    INDICATORS,
    MATCH_COLUMNS,
    PROFILE_COLUMNS,
    RATE_COLUMNS,
)
from matchlens.sources.tables import TABLE_SCHEMAS, create_small_df

# Four teams, twelve matches, two a week: small enough to check by hand.
FOUR_TEAM_SEASON = [
    ("01/08/20", "A", "B", 2, 0, "H", 12, 6, 5, 2),
    ("01/08/20", "C", "D", 1, 1, "D", 9, 10, 3, 4),
    ("08/08/20", "A", "C", 0, 1, "A", 14, 7, 4, 3),
    ("08/08/20", "B", "D", 3, 1, "H", 11, 8, 6, 2),
    ("15/08/20", "D", "A", 2, 2, "D", 10, 13, 5, 6),
    ("15/08/20", "B", "C", 0, 2, "A", 5, 12, 1, 5),
    ("22/08/20", "B", "A", 1, 3, "A", 7, 15, 3, 8),
    ("22/08/20", "D", "C", 1, 0, "H", 8, 9, 2, 3),
    ("29/08/20", "C", "A", 1, 1, "D", 10, 10, 4, 4),
    ("29/08/20", "D", "B", 0, 0, "D", 6, 7, 1, 2),
    ("05/09/20", "A", "D", 4, 0, "H", 18, 4, 9, 1),
    ("05/09/20", "C", "B", 2, 1, "H", 13, 9, 6, 3),
]
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)


def make_season_records(
    rows: Iterable[Sequence | dict], season_id: int = 1, step: int = 1
) -> list[dict]:
    """Convert match rows to the records of one season, with line numbers ``step`` apart."""
    records = (
        row if isinstance(row, dict) else dict(zip(MATCH_COLUMNS, row, strict=True))
        for row in rows
    )
    return [
        {**record, "season_id": season_id, "line_no": index * step}
        for index, record in enumerate(records)
    ]


def make_table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing columns with null."""
    columns = [column.split()[0] for column in TABLE_SCHEMAS[name].split(", ")]
    return create_small_df(
        spark,
        ([record.get(column) for column in columns] for record in records),
        TABLE_SCHEMAS[name],
    )


def write_tables(
    spark: SparkSession, folder: Path, **records_by_table: Iterable[dict]
) -> str:
    """Write every input table to ``folder`` and return its path. Tables without records are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_table(spark, name, records_by_table.get(name, [])).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def corrupt_other_buckets(folder: Path, intact_bucket: int) -> dict[Path, bytes]:
    """Corrupt every Parquet file under ``folder`` outside ``intact_bucket`` and return the original contents."""
    files = [
        file
        for file in folder.rglob("*.parquet")
        if file.parent.name != f"bucket={intact_bucket}"
    ]
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"spoilt on purpose")
    return original_contents


def simulate_match(
    rng: random.Random, home: str | None, away: str | None, home_advantage: float = 0.0
) -> dict:
    """Simulate a match in which the home team is stronger by ``home_advantage``."""
    goals = [
        sum(rng.random() < goal_prob for _ in range(6))
        for goal_prob in (0.26 + home_advantage, 0.2 - home_advantage)
    ]
    result = "H" if goals[0] > goals[1] else "A" if goals[0] < goals[1] else "D"
    shots = [
        scored + rng.randrange(miss_limit) for miss_limit in (15, 5) for scored in goals
    ]
    return dict(
        zip(
            MATCH_COLUMNS,
            [f"{rng.randint(1, 3):02d}/09/21", home, away, *goals, result, *shots],
            strict=True,
        )
    )


def simulate_season(rng: random.Random, prefix: str, teams: int = 20) -> list[dict]:
    """Simulate a double round-robin season in which teams play once a week and lower-numbered teams are stronger."""
    rotation, matches = list(range(teams)), []
    for week in range(2 * (teams - 1)):
        for pair in zip(rotation[: teams // 2], reversed(rotation), strict=False):
            home, away = pair if week % 2 else reversed(pair)
            matches.append(
                simulate_match(
                    rng,
                    f"{prefix}{home}",
                    f"{prefix}{away}",
                    (away - home) / (7 * teams),
                )
            )
        rotation.insert(1, rotation.pop())
    return matches


def to_csv_text(
    matches: Iterable[dict],
    headers: Sequence[str] = tuple(CSV_COLUMNS),
    line_end: str = "\n",
) -> str:
    """Serialize matches as a season CSV file. Values are not escaped, so names must not contain commas or quotes."""
    rows = (
        [match.get(CSV_COLUMNS.get(header)) for header in headers] for match in matches
    )
    lines = [
        headers,
        *(["" if value is None else str(value) for value in row] for row in rows),
    ]
    return "".join(",".join(line) + line_end for line in lines)


def maybe_corrupt_match(rng: random.Random, match: dict) -> dict:
    """Return the match, occasionally modified in place with a null value or a possibly invalid result code."""
    if rng.random() < 0.1:
        match[rng.choice(MATCH_COLUMNS)] = None
    if rng.random() < 0.05:
        match["result"] = rng.choice(["h", "X", "H ", "", "A"])
    return match


def make_edge_case_matches(rng: random.Random) -> list[dict]:
    """Generate valid and invalid seasons, plus a season of friendlies whose line numbers span many blocks."""
    postponed_season, null_goals_season, misnamed_team_season = (
        simulate_season(rng, prefix) for prefix in ("Ash", "Bay", "Bay")
    )
    postponed_season.insert(200, postponed_season.pop(3))
    postponed_season[50]["result"], postponed_season[60]["result"] = None, "void"
    null_goals_season[100]["away_goals"] = None
    misnamed_team_season[7]["home_team"] = misnamed_team_season[7]["home_team"].upper()
    names = ["Ash0"] * 6 + [
        "Ash1",
        "Bay1",
        "Quillmere Athletic",
        'Zoë, "Old" Boys',
        " pad ",
        "two\nlines",
        "",
        None,
    ]
    friendlies = [
        simulate_match(rng, rng.choice(names), rng.choice(names)) for _ in range(400)
    ]
    friendlies[300:] = [maybe_corrupt_match(rng, match) for match in friendlies[300:]]
    seasons = [
        make_season_records(simulate_season(rng, "Ash"), 1),
        make_season_records(postponed_season, 2, step=100),
        make_season_records(simulate_season(rng, "Bay"), 3),
        make_season_records(null_goals_season, 4),
        make_season_records(misnamed_team_season, 5),
        make_season_records(simulate_season(rng, "Cay")[:379], 6),
        make_season_records([*simulate_season(rng, "Cay"), {}], 7),
        make_season_records([{}, {}], 8),
        make_season_records(
            [simulate_match(rng, "Quillmere Athletic", "Ash0") for _ in range(380)], 9
        ),
        [
            match | {"line_no": match["line_no"] - 40_000}
            for match in make_season_records(friendlies, -1, step=2_500)
        ],
    ]
    return [match for season in seasons for match in season]


def make_edge_case_feed(rng: random.Random, matches: Sequence[dict]) -> list[dict]:
    """Generate feed messages that complete, invalidate and correct seasons.

    The feed includes duplicates, timestamp ties, withdrawals and reinstated matches.
    """
    matches_by_key = {
        (match["season_id"], match["line_no"]): match for match in matches
    }
    payloads = [
        matches_by_key[1, 40] | {"home_goals": 9, "result": "H"},
        {"season_id": 3, "line_no": 5, "withdrawn": True},
        matches_by_key[4, 100] | {"away_goals": 1},
        make_season_records(simulate_season(rng, "Cay"), 6)[379],
        {"season_id": 7, "line_no": 380, "withdrawn": True},
        {"season_id": 11, "line_no": 1, "withdrawn": True},
    ]
    for _ in range(150):
        key = {
            "season_id": rng.choice([-1, 10]),
            "line_no": 2_500 * rng.randrange(370, 400),
        }
        match = maybe_corrupt_match(
            rng,
            simulate_match(
                rng, rng.choice(["Ash0", "New0", f"Rare{rng.randrange(20)}"]), "Ash1"
            ),
        )
        payloads.append(key | ({"withdrawn": True} if rng.random() < 0.25 else match))
    messages = [
        {
            "message_id": message_id,
            "sent_at": BASE_TIMESTAMP + timedelta(hours=rng.randrange(6)),
            "played_at": rng.choice(
                [
                    None,
                    *(
                        BASE_TIMESTAMP + timedelta(days=5, seconds=offset)
                        for offset in (-1, 0)
                    ),
                ]
            ),
            "withdrawn": False,
            **payload,
        }
        for message_id, payload in enumerate(payloads)
    ]
    messages += rng.sample(messages, 20)
    rng.shuffle(messages)
    return messages


def make_edge_case_files(rng: random.Random) -> list[dict]:
    """Generate deliberately malformed season files that cover CSV format edge cases."""
    header = ",".join(CSV_COLUMNS)
    wide_headers = ["Note", *reversed(CSV_COLUMNS), "", ""]
    contents = {
        "ash/2020-21.csv": to_csv_text(simulate_season(rng, "Ash")),
        "ash/2020-21 copy+1%20.csv": "\N{BYTE ORDER MARK}"
        + to_csv_text(simulate_season(rng, "Bay"), wide_headers, "\r\n"),
        "ash/deep/er/season19.csv": to_csv_text(simulate_season(rng, "Cay"))
        + "1,2,3,4,5,6,7,8,9,10,11\n",
        "[é] {x}/faults.csv": (
            f' \t\n\n{header}\r\n,,,,,,,,,\n\nd,"Old, ""Boys""", pad ,NA,-1,h,007,1234567890,1.5,?\r\n'
            f'short,line\n{header}\n,,,,,,,,,,\nd,"open, to the end\nd,mid"quote,"a"b,1,"2",H\r\r\n"",""\nlast,lone\r'
        ),
        "_twice.csv": 'FTHG,"FTAG",FTHG,Odds,Seats,fthg\n1,2,x,1.25,-40,\n3,,y,2\n',
        "a:b/12:30.csv": f"{header}\nd,A,B,1,0,H,1,1,1,1",
        "a:b/.hidden.csv": f"{header}\nd,B,A,1,0,H,1,1,1,1",
        "empty.csv": "",
        "blank.csv": "\n \n\t\r\n" * 40,
        "ash/header.csv": header,
        "ash/2020-21.CSV": to_csv_text(simulate_season(rng, "Day", teams=4)),
        "ash/notes.txt": "not a season",
    }
    return [
        {"path": path, "modified_at": BASE_TIMESTAMP, "content": content}
        for path, content in contents.items()
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate small sets of edge-case records for all five input tables."""
    rng = random.Random(7)
    matches = make_edge_case_matches(rng)
    season_rows = [
        (1, "ASH", 2021),
        (2, "ASH", 2022),
        (3, None, 2022),
        (4, "BAY", None),
        (99, "CAY", 2022),
    ]
    fixtures = [
        (6, "Cay0", "Cay1"),
        (6, "Cay0", "Cay1"),
        (6, "TBC", None),
        (-1, "Ash0", "Ash1"),
        (12, "A", "B"),
    ]
    fixtures += [(4, f"Bay{index}", f"Bay{19 - index}") for index in range(10)]
    feed = make_edge_case_feed(rng, matches)
    fixtures += [
        (6, message["home_team"], message["away_team"])
        for message in feed
        if message["season_id"] == 6
    ] * 2
    return {
        "matches": rng.sample(matches, len(matches)),
        "result_feed": feed,
        "season_files": make_edge_case_files(rng),
        "seasons": [
            dict(zip(["season_id", "league", "start_year"], row, strict=True))
            for row in season_rows
        ],
        "upcoming_matches": [
            {
                "fixture_id": fixture_id,
                "season_id": season_id,
                "home_team": home,
                "away_team": away,
            }
            for fixture_id, (season_id, home, away) in enumerate(fixtures)
        ],
    }


def make_totals_table(
    spark: SparkSession, totals: dict[str | None, Sequence[int]]
) -> DataFrame:
    """Create a DataFrame of team totals."""
    schema = "team string, " + ", ".join(f"{name} bigint" for name in PROFILE_COLUMNS)
    return create_small_df(
        spark, [(team, *values) for team, values in totals.items()], schema
    )


def make_random_features(num_rows: int, seed: int, copies: int = 0) -> np.ndarray:
    """Generate feature rows on a coarse grid to force distance ties; the last ``copies`` rows duplicate the first."""
    rng = np.random.default_rng(seed)
    strengths = np.tile(rng.normal(size=(num_rows, 2)), 2)
    rates = np.round(4 * (strengths + 0.3 * rng.normal(size=(num_rows, 4)))) / 4
    form_indicators = np.eye(3)[
        rng.choice(3, size=(num_rows, len(FORM_COLUMNS)), p=[0.1, 0.2, 0.7])
    ].reshape(num_rows, -1)
    features = np.column_stack([rates, form_indicators])
    features[num_rows - copies :] = features[0]
    return features


def make_design_matrix(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, season_id: int = 1
) -> DataFrame:
    """Create a design matrix DataFrame with the row index as ``line_no``."""
    columns = [
        *(f"{name} double" for name in RATE_COLUMNS),
        *(f"{name} int" for name in INDICATORS),
    ]
    rows = [
        (season_id, index, *row[:4].tolist(), *row[4:].astype(int).tolist(), int(label))
        for index, (row, label) in enumerate(zip(features, labels, strict=True))
    ]
    return create_small_df(
        spark,
        rows,
        f"season_id bigint, line_no bigint, {', '.join(columns)}, label int",
    )
