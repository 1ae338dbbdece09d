"""Incremental ingestion of season files from a directory tree."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlens.functions.csv_text import is_season_file
from matchlens.operators.archive import load_report
from matchlens.schema import MATCH_SCHEMA
from matchlens.session import run_concurrently
from matchlens.sources.folders import LISTING_SCHEMA, list_files
from matchlens.sources.hadoop import escape_glob, make_folder
from matchlens.sources.scratch import materialize
from matchlens.sources.season_files import SeasonArchive, kept_rows, rejected_lines
from matchlens.sources.store import MergeOnReadTable, StoredTable
from matchlens.streaming.inbox import Inbox

LOADED_SCHEMA = f"path string, season string, match_seq bigint, {MATCH_SCHEMA}"
QUARANTINE_SCHEMA = "path string, line_no bigint, line_text string"
REPORT_SCHEMA = "path string, season string, match_rows bigint, rejected_lines bigint, home_wins bigint, complete boolean"
FILES_PER_BATCH = 1_000_000


class SeasonFileLoader:
    """Appends each new season file, exactly once, to a match table, a quarantine table and a load report.

    Every ``.csv`` file is ingested, so upload with a different extension and rename when done. The executors
    list the directory tree, and files not yet in the ``loaded`` table are written to manifests, one per batch.
    The stream reads the manifests, so Spark's file source only lists and tracks one file per batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = state_dir
        self.manifests = f"{state_dir}/manifests"
        self.matches = StoredTable(spark, f"{state_dir}/matches", LOADED_SCHEMA)
        self.quarantine = StoredTable(
            spark, f"{state_dir}/rejected_lines", QUARANTINE_SCHEMA
        )
        self.report = MergeOnReadTable(
            StoredTable(spark, f"{state_dir}/load_report", REPORT_SCHEMA), lambda df: df
        )
        self.loaded = MergeOnReadTable(
            StoredTable(spark, f"{state_dir}/loaded", LISTING_SCHEMA), lambda df: df
        )

    def run(self, inbox: Inbox) -> DataFrame:
        """Load the new files in ``inbox`` and return the cumulative load report."""
        make_folder(self.spark, self.manifests)
        self._announce(inbox)
        reader = self.spark.readStream.option("maxFilesPerTrigger", 1).schema(
            LISTING_SCHEMA
        )
        load_batch = partial(self._load, inbox.folder)
        write_manifests = partial(self._announce, inbox)
        inbox.consume(
            reader.parquet(escape_glob(self.manifests)),
            self.state_dir,
            load_batch,
            when_idle=write_manifests,
        )
        return self.report.read()

    def _announce(self, inbox: Inbox) -> None:
        files = list_files(self.spark, inbox.folder).filter(is_season_file(col("path")))
        new_files = materialize(files.join(self.loaded.read(), "path", "left_anti"))
        if num_batches := math.ceil(
            new_files.count() / (inbox.files_per_batch or FILES_PER_BATCH)
        ):
            new_files.repartition(num_batches).write.parquet(
                self.manifests, mode="append"
            )

    def _load(self, root: str, manifest_df: DataFrame, version: int) -> None:
        # Skip loaded files: a file that was still pending when a run stopped appears in two manifests.
        new_files = materialize(
            manifest_df.join(self.loaded.read(before=version), "path", "left_anti")
        )
        lines = materialize(SeasonArchive.from_listing(new_files, root).typed_lines())
        run_concurrently(
            self.spark,
            lambda: self.matches.append(kept_rows(lines), version),
            lambda: self.quarantine.append(rejected_lines(lines), version),
            lambda: self.report.update(load_report(lines), version),
            lambda: self.loaded.update(new_files, version),
        )
