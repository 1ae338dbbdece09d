"""Streaming upserts from the result feed: the current version of every match and a changelog per micro-batch.

A correction may arrive years after its match, so there is no watermark and late messages are never dropped.
State is persisted in tables bucketed by season rather than held in executor memory. A batch reads and
writes only the buckets that its messages affect.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from matchlens.operators.feed import message_struct, get_feed_keys
from matchlens.operators.joins import union_by_name
from matchlens.schema import FEED_SCHEMA, MATCH_COLUMNS, MATCH_KEY
from matchlens.session import run_concurrently
from matchlens.sources.buckets import MatchBuckets
from matchlens.sources.hadoop import escape_glob
from matchlens.sources.store import MergeOnReadTable, StoredTable
from matchlens.sources.tables import TABLE_SCHEMAS
from matchlens.streaming.inbox import Inbox

# Bucket count for a new state directory. By default it is sized from the base matches, if the stream has any.
BUCKET_COUNT_KEY = "spark.matchlens.stream.buckets"
DEFAULT_BUCKET_COUNT = 16


class CurrentResults:
    """Maintains the latest message for every reported match, regardless of out-of-order or duplicate delivery.

    Subclasses maintain a derived table, initializing it once in ``_start`` and updating it in ``_apply`` with
    each batch's change records: match rows with a ``sign`` of 1 for an inserted version, -1 for a retracted
    version, and 0 for a withdrawal (tombstone). ``matches`` is the initial snapshot, before any message.
    It is written to buckets on the first run and must not change until that write completes.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, matches: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.state_dir = state_dir
        self.matches = matches
        self.buckets = int(spark.conf.get(BUCKET_COUNT_KEY, "0"))

    @cached_property
    def base(self) -> MatchBuckets | None:
        """The persisted, bucketed snapshot of ``matches``."""
        if self.matches is None:
            return None
        table = StoredTable(
            self.spark, f"{self.state_dir}/base", TABLE_SCHEMAS["matches"]
        )
        return MatchBuckets.open(
            table, lambda: self.matches.select(*MATCH_KEY, *MATCH_COLUMNS), self.buckets
        )

    @cached_property
    def messages(self) -> MatchBuckets:
        """The latest message for each reported match, bucketed the same way as ``base``."""
        table = StoredTable(self.spark, f"{self.state_dir}/messages", FEED_SCHEMA)
        bucket_count = (
            self.base.count if self.base else self.buckets or DEFAULT_BUCKET_COUNT
        )
        return MatchBuckets(table, table.bucket_count() or bucket_count)

    def run(self, inbox: Inbox) -> DataFrame:
        """Ingest the new Parquet message files in ``inbox`` and return the ``result``."""
        run_concurrently(self.spark, self._start, lambda: self.base)
        feed = (
            inbox.reader(self.spark)
            .schema(FEED_SCHEMA)
            .parquet(escape_glob(inbox.folder))
        )
        inbox.consume(
            feed,
            self.state_dir,
            lambda batch_df, version: self._apply(
                self._upsert(batch_df, version), version
            ),
        )
        return self.result()

    def result(self) -> DataFrame:
        """Return every reported match that is not withdrawn, with the ``message_id`` of its current version."""
        return (
            self.messages.stored.read()
            .filter("NOT withdrawn")
            .select(*MATCH_KEY, "message_id", *MATCH_COLUMNS)
        )

    def _start(self) -> None:
        """Write the initial state, unless a previous run already did."""

    def _apply(self, changes: DataFrame, version: int) -> None:
        """Apply one batch's change records to the persisted state and commit it as ``version``."""

    def _table(
        self, name: str, schema: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            StoredTable(self.spark, f"{self.state_dir}/{name}", schema), merge_fn
        )

    def _upsert(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Upsert the messages in ``batch_df`` that supersede the existing state and return the change records."""
        buckets = self.messages.touched_by(batch_df)
        existing_dfs = [self.messages.read(buckets, before=version)]
        if self.base:
            # Base matches have no ``sent_at``, so they sort as older than every message.
            base_df = self.base.read(buckets).join(
                get_feed_keys(batch_df), MATCH_KEY, "left_semi"
            )
            existing_dfs.append(base_df.withColumn("withdrawn", lit(False)))
        merged_df = (
            union_by_name(
                [union_by_name(existing_dfs).withColumn("known", lit(True)), batch_df]
            )
            .groupBy(*MATCH_KEY)
            .agg(
                F.max(message_struct()).alias("latest"),
                F.max(when(col("known"), message_struct())).alias("before"),
            )
            .withColumn("changed", ~col("latest").eqNullSafe(col("before")))
            .select(
                *MATCH_KEY,
                "latest.*",
                "changed",
                when(col("changed"), col("before")).alias("replaced"),
            )
        )
        change_structs = [
            struct(message.alias("message"), lit(sign).cast("bigint").alias("sign"))
            for message, sign in ((message_struct(), 1), (col("replaced"), -1))
        ]
        return (
            self.messages.replace(buckets, merged_df, version)
            .filter("changed")
            .select(*MATCH_KEY, inline(array(*change_structs)))
            .filter("message IS NOT NULL")
            .select(*MATCH_KEY, "message.*", "sign")
            .withColumn("sign", when(col("withdrawn"), 0).otherwise(col("sign")))
        )


def to_change_records(matches: DataFrame) -> DataFrame:
    """Convert matches to insert change records, with a ``sign`` of 1."""
    return matches.withColumn("sign", lit(1).cast("bigint"))


def sum_by_key(key_columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums all non-key columns per key."""
    return lambda df: df.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in key_columns)
    )


def latest_by_key(key_columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest ``version`` per key."""
    return (
        lambda df: df.groupBy(*key_columns)
        .agg(max_by(struct("*"), "version").alias("newest"))
        .select("newest.*")
    )
