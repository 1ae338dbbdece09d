"""Command-line interface. Run ``python -m matchlens <command> --help`` for details of each job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from matchlens.jobs import tables
from matchlens.jobs.archive import archive_training_table, baseline_report, load_archive
from matchlens.jobs.clustering import cluster_teams, report_centres
from matchlens.jobs.console import show
from matchlens.jobs.prediction import StudySettings, home_win_study
from matchlens.models.clustering import NUM_CLUSTERS, SCALERS
from matchlens.plans import archive, feed, history, prediction, seasons, teams, training
from matchlens.schema import STANDARD_LEAGUE, LeagueFormat
from matchlens.session import build_session
from matchlens.sources.store import StoredTable, publish
from matchlens.sources.uniform_csv import export_seasons
from matchlens.streaming.feed import CurrentResults
from matchlens.streaming.inbox import Inbox
from matchlens.streaming.monitors import (
    ForecastMonitor,
    SeasonCompletion,
    WeeklyWinRates,
)
from matchlens.streaming.season_files import SeasonFileLoader
from matchlens.streaming.teams import TeamClusters, TeamForm, TeamTotals

FOLDER_JOBS = {
    "load-archive": load_archive,
    "archive-training": archive_training_table,
    "baseline-report": baseline_report,
    "cluster-teams": cluster_teams,
    "cluster-centres": report_centres,
    "home-win-study": home_win_study,
}
TABLE_JOBS = {
    "quarantine": tables.quarantine_matches,
    "build-training": tables.build_training_table,
    "refresh-training": tables.refresh_training_table,
    "merge-feed": tables.merge_results,
    "export-seasons": export_seasons,
}
STREAMING_JOBS = {
    "season-files": SeasonFileLoader,
    "current-results": CurrentResults,
    "weekly-win-rates": WeeklyWinRates,
}
# These jobs require a base table: forecasts for the forecast monitor, matches for the others.
STREAMING_JOBS_WITH_BASE = {
    "team-totals": TeamTotals,
    "team-form": TeamForm,
    "team-clusters": TeamClusters,
    "season-completion": SeasonCompletion,
    "forecast-monitor": ForecastMonitor,
}

SubparserFactory = Callable[..., argparse.ArgumentParser]


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``matchlens.plans``, keyed by name."""
    return {
        name: function
        for module in (archive, seasons, history, training, prediction, teams, feed)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    command(SparkSession.getActiveSession() or build_session(), **options)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> None:
    result_df = get_named_queries()[name](spark, data_dir)
    if output_dir:
        publish(spark, output_dir, **{name: result_df})
    else:
        show(name, result_df)


def _run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    league: LeagueFormat,
    **settings: object,
) -> None:
    home_win_study(spark, input_dir, output_dir, league, StudySettings(**settings))


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    table = StoredTable(spark, path.rstrip("/"))
    return table.read() if table.exists() else spark.read.parquet(path)


def _run_table_job(
    spark: SparkSession, job: Callable, output_dir: str, **paths: str
) -> None:
    job(
        output_dir=output_dir,
        **{name: _read_table(spark, path) for name, path in paths.items()},
    )


def _run_stream(
    spark: SparkSession,
    job: type,
    state_dir: str,
    base: str | None = None,
    **inbox: object,
) -> None:
    inputs = [_read_table(spark, base)] if base else []
    show(job.__name__, job(spark, state_dir, *inputs).run(Inbox(**inbox)))


def _get_doc_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _league(teams_in_league: str) -> LeagueFormat:
    try:
        return LeagueFormat(int(teams_in_league))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchlens", description="Football results analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for add_commands in (_add_folder_jobs, _add_table_jobs, _add_query, _add_streams):
        add_commands(subparsers.add_parser)
    return parser


def _add_folder_jobs(new_command: SubparserFactory) -> None:
    for name, job in FOLDER_JOBS.items():
        parser = new_command(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        parser.set_defaults(command=job)
        parser.add_argument("input_dir", help="folder tree of season CSV files")
        parser.add_argument(
            "output_dir", help="folder to publish the job's tables under"
        )
        job_params = inspect.signature(job).parameters
        if "scaling" in job_params:
            parser.add_argument("--scaling", choices=SCALERS, default="minmax")
        if "k" in job_params:
            parser.add_argument(
                "-k", type=int, default=NUM_CLUSTERS, help="number of clusters"
            )
        if "league" in job_params:
            parser.add_argument(
                "--teams",
                dest="league",
                type=_league,
                default=STANDARD_LEAGUE,
                help="league size",
            )
        if job is home_win_study:
            parser.set_defaults(command=_run_study)
            for setting in fields(StudySettings):
                flag = f"--{setting.name.replace('_', '-')}"
                parser.add_argument(
                    flag, type=setting.type, default=setting.default, **setting.metadata
                )


def _add_table_jobs(new_command: SubparserFactory) -> None:
    for name, job in TABLE_JOBS.items():
        parser = new_command(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        parser.set_defaults(command=_run_table_job, job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is DataFrame:
                parser.add_argument(parameter.name, help="Parquet or published table")
        parser.add_argument(
            "output_dir", help="folder to write the job's results under"
        )


def _add_query(new_command: SubparserFactory) -> None:
    query_help = "\n".join(
        f"  {name}: {_get_doc_summary(query)}"
        for name, query in get_named_queries().items()
    )
    parser = new_command(
        "query",
        help="Run a ready-made query over a folder of Parquet tables.",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(command=_run_query)
    parser.add_argument("name", choices=get_named_queries(), metavar="name")
    parser.add_argument(
        "data_dir", help="folder with matches.parquet and the other input tables"
    )
    parser.add_argument(
        "--output-dir", help="publish the result here instead of showing its first rows"
    )


def _add_streams(new_command: SubparserFactory) -> None:
    stream_parser = new_command(
        "stream", help="Keep a table current as files land in a folder."
    )
    subparsers = stream_parser.add_subparsers(required=True, metavar="job")
    for name, job in (STREAMING_JOBS | STREAMING_JOBS_WITH_BASE).items():
        parser = subparsers.add_parser(name, help=_get_doc_summary(job))
        parser.set_defaults(command=_run_stream, job=job)
        parser.add_argument("folder", help="folder that the files land in")
        parser.add_argument(
            "state_dir",
            help="folder for the job's tables and progress; reuse it to resume",
        )
        if name in STREAMING_JOBS_WITH_BASE:
            parser.add_argument(
                "base", help="Parquet or published table that the job starts from"
            )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help='keep watching, for example every "1 minute"'
        )
