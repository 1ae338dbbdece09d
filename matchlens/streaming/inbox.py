"""Micro-batch streaming from a landing directory."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis, unix_millis
from pyspark.sql.streaming import DataStreamReader

from matchlens.sources.season_files import unpack_files

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Inbox:
    """A streaming file source that reads ``folder`` in micro-batches of up to ``files_per_batch`` files.

    Without an ``interval``, a run processes the available files and returns, which suits scheduled jobs.
    With a trigger interval such as ``"1 minute"``, it keeps polling for new files.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger, if set."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)

    def consume(
        self,
        stream_df: DataFrame,
        state_dir: str,
        process_batch: Callable[[DataFrame, int], None],
        when_idle: Callable[[], None] | None = None,
    ) -> None:
        """Call ``process_batch(batch_df, version)`` for each new micro-batch, with versions starting at 1.

        Progress is checkpointed under ``state_dir``. After a restart, the unfinished batch is replayed with the
        same rows and version, so a handler that writes each version only once gets exactly-once semantics. When
        polling, ``when_idle`` is called one interval after all available batches have been processed.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            if self.interval and when_idle:
                interval_seconds = _interval_to_seconds(
                    stream_df.sparkSession, self.interval
                )
                while query.isActive:
                    query.processAllAvailable()
                    if not query.awaitTermination(interval_seconds):
                        when_idle()
            query.awaitTermination()
        finally:
            query.stop()


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    epoch_plus_interval = timestamp_millis(lit(0)) + lit(interval).cast("interval")
    return spark.range(1).select(unix_millis(epoch_plus_interval)).first()[0] / 1000


def replay_feed(
    feed: DataFrame, folder: str, num_batches: int = REPLAY_BATCHES
) -> Inbox:
    """Write a stored feed to a new ``folder`` so that it streams out of order in ``num_batches`` micro-batches."""
    files_per_batch = max(feed.rdd.getNumPartitions(), 1)
    feed.repartition(num_batches * files_per_batch).write.parquet(folder)
    return Inbox(folder, files_per_batch)


def replay_files(
    files_df: DataFrame, folder: str, num_batches: int = REPLAY_BATCHES
) -> Inbox:
    """Unpack a table of files into ``folder`` so that they stream in about ``num_batches`` micro-batches."""
    return Inbox(
        unpack_files(files_df, folder),
        max(math.ceil(files_df.count() / num_batches), 1),
    )
