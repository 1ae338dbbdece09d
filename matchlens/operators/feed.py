"""Merging a change feed of new, corrected and withdrawn results into the match table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, struct, when

from matchlens.operators.features import TRAINING_VALUE_COLUMNS
from matchlens.operators.joins import can_broadcast
from matchlens.schema import MATCH_COLUMNS, MATCH_KEY

# Message columns other than the match key. The first two determine the latest message for a match.
MESSAGE_COLUMNS = ["sent_at", "message_id", "withdrawn", "played_at", *MATCH_COLUMNS]


def message_struct() -> Column:
    """Return the message columns as a struct that sorts from oldest to newest."""
    return struct(*MESSAGE_COLUMNS)


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each match by ``sent_at``, breaking ties by highest ``message_id``."""
    return (
        feed.groupBy(*MATCH_KEY)
        .agg(F.max(message_struct()).alias("latest"))
        .select(*MATCH_KEY, "latest.*")
    )


def get_feed_keys(feed: DataFrame) -> DataFrame:
    """Return the feed's match keys for a semi or anti join: broadcast if small enough, otherwise deduplicated."""
    keys = feed.select(MATCH_KEY)
    return broadcast(keys) if can_broadcast(keys) else keys.distinct()


def merge_feed(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply each match's latest message to ``matches`` as a full-row upsert, or as a delete if withdrawn.

    ``origin`` marks each row as ``kept``, ``updated`` or ``inserted``. It carries over from previous
    merges, so reapplying the same feed is idempotent. ``matches`` is not shuffled unless the feed is too
    large to broadcast.
    """
    previous_origin = col("origin") if "origin" in matches.columns else lit("kept")
    existing = matches.select(
        *MATCH_KEY, *MATCH_COLUMNS, previous_origin.alias("origin")
    )
    feed_keys = get_feed_keys(feed)
    matched = existing.select(*MATCH_KEY, "origin").join(
        feed_keys, MATCH_KEY, "left_semi"
    )
    origin = when(col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    upserts = (
        get_latest_messages(feed)
        .filter("NOT withdrawn")
        .join(matched, MATCH_KEY, "left")
        .withColumn("origin", origin)
    )
    return existing.join(feed_keys, MATCH_KEY, "left_anti").union(
        upserts.select(existing.columns)
    )


def diff_training_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` rows that turn the old training table into the new one."""
    values = struct(*TRAINING_VALUE_COLUMNS)
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        old_df.select(*MATCH_KEY, values.alias("old"))
        .join(new_df.select(*MATCH_KEY, values.alias("new")), MATCH_KEY, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*MATCH_KEY, change_type.alias("change"), "new.*")
    )
