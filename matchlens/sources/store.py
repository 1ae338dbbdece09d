"""Versioned Parquet tables with atomic commits.

Each write goes to a new numbered directory and is committed only once its ``_SUCCESS`` marker exists. A job
that fails midway therefore leaves the previous version intact, and nothing is ever overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession

from matchlens.session import run_concurrently
from matchlens.sources.hadoop import (
    escape_glob,
    exists,
    glob,
    make_empty_file,
    make_folder,
    make_temporary_folder,
    move,
)
from matchlens.sources.tables import create_small_df

SNAPSHOT = "whole"
DELTA = "added"
BUCKET = "bucket"
SCHEMA_BUCKET = -1
# Compact an incrementally updated table into a snapshot after this many deltas, to limit read amplification.
COMPACT_AFTER = 32


class _Version(NamedTuple):
    number: int
    kind: str
    folder: str
    bucket_count: int


@dataclass(frozen=True)
class StoredTable:
    """A table under ``path``, made up of its latest snapshot and any subsequent deltas.

    In a bucketed table, a later version replaces every bucket for which it has a partition directory.

    Writing an existing version number is a no-op, so a stream that uses micro-batch IDs as version numbers
    can safely replay a batch. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._versions())

    def bucket_count(self) -> int:
        """Return the number of buckets, or 0 if the table is not bucketed."""
        return next((version.bucket_count for version in self._versions()), 0)

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a version, optionally limited to ``buckets``."""
        paths = [escape_glob(path) for path in self._folders(before, buckets)]
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return self.spark.read.parquet(*paths)
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new snapshot and return the written rows."""
        return self._write(df, SNAPSHOT, version)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` as a delta and return the written rows."""
        return self._write(df, DELTA, version)

    def replace_buckets(
        self,
        df: DataFrame,
        count: int,
        buckets: Collection[int] | None,
        version: int | None = None,
    ) -> DataFrame:
        """Overwrite ``buckets`` (all if None) with ``df``, whose ``bucket`` values must be less than ``count``."""
        return self._write(
            df, SNAPSHOT if buckets is None else DELTA, version, count, buckets or []
        ).drop(BUCKET)

    def additions(self) -> int:
        """Return the number of deltas since the latest snapshot."""
        return sum(version.kind == DELTA for version in self._current())

    def adopt(self, staging_dir: str) -> None:
        """Commit a Parquet directory that this job has just written as a new snapshot, by moving it into place."""
        version_dir = self._new_folder(self.next_number(), SNAPSHOT)
        move(self.spark, staging_dir, version_dir)
        make_empty_file(self.spark, f"{version_dir}/_SUCCESS")

    def next_number(self) -> int:
        """Return the next version number."""
        return next((version.number + 1 for version in self._versions()), 0)

    def _new_folder(self, number: int, kind: str, bucket_count: int = 0) -> str:
        return f"{self.path}/{number:08d}-{kind}-{uuid.uuid4().hex[:8]}" + (
            f"-{bucket_count}" if bucket_count else ""
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        number: int | None,
        bucket_count: int = 0,
        buckets: Collection[int] = (),
    ) -> DataFrame:
        number = self.next_number() if number is None else number
        recent_versions = takewhile(
            lambda version: version.number >= number, self._versions()
        )
        version_dir = next(
            (v.folder for v in recent_versions if (v.number, v.kind) == (number, kind)),
            None,
        )
        if version_dir is None:
            version_dir = self._new_folder(number, kind, bucket_count)
            # A bucket that becomes empty still needs a directory, as a tombstone for its older versions.
            for bucket in buckets:
                make_folder(self.spark, f"{version_dir}/{BUCKET}={bucket}")
            # Without an explicit schema, write an empty file so that inference works even if all buckets are empty.
            if bucket_count and kind == SNAPSHOT and self.schema is None:
                df.drop(BUCKET).limit(0).write.parquet(
                    f"{version_dir}/{BUCKET}={SCHEMA_BUCKET}"
                )
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                version_dir,
                mode="append",
                partitionBy=[BUCKET] if bucket_count else None,
            )
        return self.spark.read.schema(df.schema).parquet(escape_glob(version_dir))

    def _versions(self) -> Iterator[_Version]:
        """Yield committed versions, newest first. A snapshot includes and supersedes a delta with the same number."""
        for version_dir in glob(
            self.spark, self.path, f"[0-9]*-{{{DELTA},{SNAPSHOT}}}-*"
        ):
            if exists(self.spark, f"{version_dir}/_SUCCESS"):
                number, kind, _, *bucket_count = version_dir.rpartition("/")[2].split(
                    "-"
                )
                yield _Version(int(number), kind, version_dir, int(*bucket_count))

    def _folders(
        self, before: int | None, buckets: Collection[int] | None
    ) -> Iterator[str]:
        """Yield the directories to read: every active version, or the latest directory for each requested bucket."""
        remaining_buckets = set(
            range(self.bucket_count()) if buckets is None else buckets
        )
        if self.schema is None:
            remaining_buckets.add(SCHEMA_BUCKET)
        for version in self._current(before):
            if not version.bucket_count:
                yield version.folder
                continue
            for bucket_dir in glob(self.spark, version.folder, f"{BUCKET}=*"):
                if (bucket := int(bucket_dir.rpartition("=")[2])) in remaining_buckets:
                    remaining_buckets.remove(bucket)
                    yield bucket_dir
            if not remaining_buckets:
                return

    def _current(self, before: int | None = None) -> Iterator[_Version]:
        """Yield the active versions, from the newest back to and including the latest snapshot."""
        for version in self._versions():
            if before is None or version.number < before:
                yield version
                if version.kind == SNAPSHOT:
                    return


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed merge-on-read table in which each micro-batch writes only its changed rows.

    ``combine`` merges the stored rows into one per key, by taking the latest or by summing. The initial rows
    are stored separately as a base table, so unchanged keys are never rewritten.
    """

    stored: StoredTable
    combine: Callable[[DataFrame], DataFrame]

    @property
    def start(self) -> StoredTable:
        """The base table, which holds the rows from before the first update."""
        return replace(self.stored, path=f"{self.stored.path}/start")

    def read(self, before: int | None = None) -> DataFrame:
        """Return one merged row per key, for the current table or its state ``before`` a version."""
        changes_df = self.stored.read(before)
        return self.combine(
            self.start.read().unionByName(changes_df)
            if self.start.exists()
            else changes_df
        )

    def start_from(self, df: DataFrame) -> None:
        """Initialize the base table with ``df``, unless an earlier run has already done so."""
        self.start.replace(df, 0)

    def update(self, df: DataFrame, version: int) -> DataFrame:
        """Merge ``df`` into the table exactly once per ``version`` and return the written rows."""
        delta_df = self.stored.append(df, version)
        if self.stored.additions() >= COMPACT_AFTER:
            self.stored.replace(self.combine(self.stored.read()), version)
        return delta_df


def publish(
    spark: SparkSession, output_dir: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Concurrently replace the named tables under ``output_dir`` and return the written DataFrames by name."""
    writes = [
        partial(StoredTable(spark, f"{output_dir}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def publish_tables(
    df: DataFrame, output_dir: str, table_col: Column, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Replace and return the tables in ``names``, routing rows by ``table_col`` in a single pass over ``df``."""
    spark = df.sparkSession
    staging_dir = f"{make_temporary_folder(spark, output_dir)}/split"
    df.withColumn("table", table_col).write.partitionBy("table").parquet(staging_dir)
    tables = {
        name: StoredTable(spark, f"{output_dir}/{name}", df.schema.toNullable().toDDL())
        for name in names
    }
    for name, table in tables.items():
        if exists(spark, partition_dir := f"{staging_dir}/table={name}"):
            table.adopt(partition_dir)
        else:
            table.replace(df.limit(0))
    return {name: table.read() for name, table in tables.items()}


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current version of a table published under ``output_dir``."""
    return StoredTable(spark, f"{output_dir}/{name}").read()


def publish_model(spark: SparkSession, output_dir: str, model: PipelineModel) -> None:
    """Save a pipeline model to a new directory under ``output_dir``, then record its path in the ``model`` table."""
    model_dir = f"pipelines/{uuid.uuid4().hex}"
    model.save(f"{output_dir}/{model_dir}")
    publish(
        spark, output_dir, model=create_small_df(spark, [(model_dir,)], "folder string")
    )


def read_published_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the latest pipeline model published under ``output_dir``."""
    return PipelineModel.load(
        f"{output_dir}/{read_published(spark, output_dir, 'model').first().folder}"
    )
