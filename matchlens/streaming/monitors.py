"""Baseline win rates, season row counts and forecast metrics, updated incrementally from the result feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
    when,
)

from matchlens.functions.results import result_is
from matchlens.schema import STANDARD_LEAGUE, LeagueFormat
from matchlens.sources.store import StoredTable
from matchlens.streaming.feed import CurrentResults, sum_by_key

MICROS_PER_DAY = 86_400_000_000
# 1 January 1970 was a Thursday.
EPOCH_WEEKDAY = 3
FIXTURE_KEY = ["season_id", "home_team", "away_team"]
# Decimal sums are exact, so a retraction cancels its insert without rounding error.
DECIMAL_FRACTION_TYPE = "decimal(16, 15)"
DECIMAL_SUM_TYPE = "decimal(38, 15)"


def _net_count(condition: Column) -> Column:
    """Return an aggregate expression for the net change in the number of matches that meet ``condition``."""
    return F.sum(when(condition, col("sign")).otherwise(0))


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week in UTC, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    epoch_day = F.round(
        (micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    ).cast("int")
    return date_from_unix_date(epoch_day - pmod(epoch_day + EPOCH_WEEKDAY, lit(7)))


class WeeklyWinRates(CurrentResults):
    """Baseline home and away win rates of the reported matches, per calendar week of ``played_at``."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        schema = "week_start date, matches bigint, home_wins bigint, away_wins bigint"
        self.weeks = self._table("weeks", schema, sum_by_key(["week_start"]))

    def result(self) -> DataFrame:
        """Return the win rates for each week with at least one match."""
        rates = [
            (col(f"{side}_wins") / col("matches")).alias(f"{side}_win_rate")
            for side in ("home", "away")
        ]
        return (
            self.weeks.read()
            .filter("matches > 0")
            .select("week_start", "matches", *rates)
        )

    def _apply(self, changes: DataFrame, version: int) -> None:
        by_week = changes.filter("played_at IS NOT NULL").groupBy(
            utc_week_start(col("played_at")).alias("week_start")
        )
        weekly_deltas = by_week.agg(
            F.sum("sign").alias("matches"),
            _net_count(result_is("H")).alias("home_wins"),
            _net_count(result_is("A")).alias("away_wins"),
        )
        self.weeks.update(weekly_deltas, version)


class SeasonCompletion(CurrentResults):
    """Tracks which seasons reach or lose their expected row count, and so enter or leave the analysis."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        matches: DataFrame,
        league: LeagueFormat = STANDARD_LEAGUE,
    ) -> None:
        super().__init__(spark, state_dir, matches)
        self.league = league
        schema = (
            "season_id bigint, rows_before bigint, rows_after bigint, changes bigint"
        )
        self.sizes = self._table("season_sizes", schema, sum_by_key(["season_id"]))

    def result(self) -> DataFrame:
        """Return the row counts before and after the feed, and the ``status``, of every season with a message."""
        was_complete, is_complete = (
            col(name) == self.league.matches for name in ("rows_before", "rows_after")
        )
        status = (
            when(was_complete & is_complete, "complete")
            .when(is_complete, "completed")
            .when(was_complete, "reopened")
            .otherwise("incomplete")
        )
        return (
            self.sizes.read()
            .filter("changes > 0")
            .drop("changes")
            .withColumn("status", status)
        )

    def _start(self) -> None:
        self.sizes.start_from(
            _aggregate_season_sizes(self.matches, count("*"), count("*"), lit(0))
        )

    def _apply(self, changes: DataFrame, version: int) -> None:
        self.sizes.update(
            _aggregate_season_sizes(changes, lit(0), F.sum("sign"), count("*")), version
        )


def _aggregate_season_sizes(
    df: DataFrame, rows_before: Column, rows_after: Column, change_count: Column
) -> DataFrame:
    agg_exprs = {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "changes": change_count,
    }
    return df.groupBy("season_id").agg(
        *(expr.cast("bigint").alias(name) for name, expr in agg_exprs.items())
    )


class ForecastMonitor(CurrentResults):
    """Scores forecasts against the results as they arrive.

    ``forecasts`` has ``season_id``, ``home_team``, ``away_team`` and ``probability``. It is snapshotted on the
    first run and ignored on later runs, so that results cannot leak into the forecasts.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, forecasts: DataFrame
    ) -> None:
        super().__init__(spark, state_dir)
        self.offered = forecasts
        forecast_schema = (
            "season_id bigint, home_team string, away_team string, probability double"
        )
        self.forecasts = StoredTable(spark, f"{state_dir}/forecasts", forecast_schema)
        schema = f"season_id bigint, matches bigint, home_wins bigint, probability {DECIMAL_SUM_TYPE}, error {DECIMAL_SUM_TYPE}"
        self.scores = self._table("scores", schema, sum_by_key(["season_id"]))

    def result(self) -> DataFrame:
        """Return the match count, home wins, mean probability and Brier score per season with scored matches."""
        mean_to_sum_column = {"mean_probability": "probability", "brier": "error"}
        return (
            self.scores.read()
            .filter("matches > 0")
            .withColumns(
                {
                    name: col(total).cast("double") / col("matches")
                    for name, total in mean_to_sum_column.items()
                }
            )
            .drop(*mean_to_sum_column.values())
        )

    def _start(self) -> None:
        if not self.forecasts.exists():
            valid_forecasts = self.offered.filter("probability IS NOT NULL")
            self.forecasts.replace(
                valid_forecasts.groupBy(*FIXTURE_KEY).agg(
                    F.min("probability").alias("probability")
                )
            )

    def _apply(self, changes: DataFrame, version: int) -> None:
        def signed_decimal_sum(fraction: Column) -> Column:
            return F.sum(col("sign") * fraction.cast(DECIMAL_FRACTION_TYPE)).cast(
                DECIMAL_SUM_TYPE
            )

        label = result_is("H").cast("int").alias("label")
        outcomes = changes.groupBy(*FIXTURE_KEY, label).agg(F.sum("sign").alias("sign"))
        score_deltas = (
            outcomes.join(self.forecasts.read(), FIXTURE_KEY)
            .groupBy("season_id")
            .agg(
                F.sum("sign").alias("matches"),
                _net_count(col("label") == 1).alias("home_wins"),
                signed_decimal_sum(col("probability")).alias("probability"),
                signed_decimal_sum((col("probability") - col("label")) ** 2).alias(
                    "error"
                ),
            )
        )
        self.scores.update(score_deltas, version)
