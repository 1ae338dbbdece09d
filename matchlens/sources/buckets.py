"""Tables partitioned by a hash bucket of the season, so that updates rewrite only the affected buckets."""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set

from matchlens.functions.hashing import hash_salt
from matchlens.operators.ordering import line_block_id
from matchlens.sources import store
from matchlens.sources.store import BUCKET, StoredTable

BUCKET_ROWS = 250_000
# Caps both the number of partition directories and the list of buckets affected by an update.
MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class SeasonBuckets:
    """A plain Parquet table hash-partitioned on ``season_id`` into ``count`` buckets, each sorted by season."""

    stored: StoredTable
    count: int

    @classmethod
    def open(
        cls,
        stored: StoredTable,
        load_initial_df: Callable[[], DataFrame],
        count: int | None = None,
    ) -> Self:
        """Open the stored table if it is already bucketed; otherwise initialize it from ``load_initial_df``.

        If ``count`` is omitted, the number of buckets is derived from the initial row count.
        """
        if existing_count := stored.bucket_count():
            return cls(stored, existing_count)
        df = load_initial_df()
        table = cls(
            stored,
            count or min(max(math.ceil(df.count() / BUCKET_ROWS), 1), MAX_BUCKETS),
        )
        stored.replace_buckets(table._laid_out(df), table.count, None)
        return table

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the sorted IDs of the buckets that the rows of ``df`` hash to."""
        if self.count == 1:
            return [0]
        return sorted(df.agg(collect_set(self._bucket())).first()[0])

    def read(self, buckets: Collection[int], before: int | None = None) -> DataFrame:
        """Read ``buckets``, optionally as they were ``before`` a version. Other buckets are pruned before listing."""
        return self.stored.read(before, buckets)

    def replace(
        self, buckets: Collection[int], df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Overwrite ``buckets`` with ``df``, leaving other buckets unchanged, and return the written rows.

        The table is periodically compacted into a snapshot to bound how many versions a read must scan. The interval
        is at least the bucket count, which keeps the amortized cost to at most one bucket rewrite per version.
        """
        version_number = self.stored.next_number() if version is None else version
        written_df = self.stored.replace_buckets(
            self._laid_out(df), self.count, buckets, version_number
        )
        if version_number % max(store.COMPACT_AFTER, self.count) == 0:
            self.stored.replace_buckets(
                self._laid_out(self.stored.read()), self.count, None, version_number
            )
        return written_df

    def _bucket(self) -> Column:
        return hash_salt("season_id", salts=self.count).cast("int")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Bucket and sort ``df``. Rebalancing avoids small files but still splits skewed buckets across tasks."""
        bucketed_df = df.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
        return bucketed_df.sortWithinPartitions(BUCKET, "season_id")


class MatchBuckets(SeasonBuckets):
    """A table with the match key, bucketed by season and line block to spread very large seasons across buckets."""

    def _bucket(self) -> Column:
        return hash_salt("season_id", line_block_id(), salts=self.count).cast("int")
