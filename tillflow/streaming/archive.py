"""Archive topic messages durably, beyond the source's retention period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillflow.operators.joins import is_hot_key, find_hot_key_hashes
from tillflow.operators.keyed import filter_new_rows
from tillflow.operators.messages import MESSAGE_ID_COLUMNS, decode
from tillflow.sources.dated_tables import (
    DAY_COLUMN,
    append_rows,
    to_day_partition,
    prune_partitions,
)
from tillflow.sources.warehouse import Snapshot, Transaction, Warehouse
from tillflow.streaming.runner import commit_batches

ARCHIVE = "topic_messages"
ARCHIVED_DEAD_LETTERS = "archived_dead_letters"

_TOPIC_PARTITION = list(MESSAGE_ID_COLUMNS[:2])


def archive_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    progress_dir: str | None = None,
) -> None:
    """Append a stream of raw messages to `topic_messages`, partitioned by day, for downstream batch jobs.

    Messages are deduplicated by topic, partition and offset, so redeliveries are archived only once. Invalid messages
    are also written to `archived_dead_letters` with the failure reason. Each run resumes from the checkpoint in
    `progress_dir`, by default inside the warehouse. Messages stay in the archive after they expire from the source.
    """

    def archive_batch(changes: Transaction, batch: DataFrame) -> None:
        new_messages = _deduplicate_messages(batch)
        if ARCHIVE in changes.before:
            new_messages = filter_new_rows(
                new_messages,
                prune_partitions(changes.before, ARCHIVE, batch),
                MESSAGE_ID_COLUMNS,
            )
        new_messages = changes.stage(new_messages)
        append_rows(changes, ARCHIVE, new_messages)
        dead_letters = decode(new_messages).filter(col("reason").isNotNull())
        append_rows(
            changes,
            ARCHIVED_DEAD_LETTERS,
            dead_letters.select(*new_messages.columns, "reason"),
        )

    messages_with_day = messages.withColumn(DAY_COLUMN, to_day_partition("msg_time"))
    commit_batches(
        messages_with_day,
        warehouse,
        "archive",
        archive_batch,
        interval,
        checkpoint_dir=progress_dir,
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, partition and offset.

    Spark uses a sort to deduplicate rows with string columns. Before the shuffle, that would sort a whole scan split,
    which is many times its on-disk size and has few duplicates, so deduplication runs after the shuffle. Only hot keys
    are deduplicated map-side, since all of their duplicates would otherwise go to a single task.
    """
    key_columns = list(MESSAGE_ID_COLUMNS)

    def deduplicate_after_shuffle(df: DataFrame) -> DataFrame:
        return df.repartition(*key_columns).dropDuplicates(key_columns)

    if not (hot_key_hashes := find_hot_key_hashes(messages, key_columns)):
        return deduplicate_after_shuffle(messages)
    is_hot = is_hot_key(key_columns, hot_key_hashes)
    return deduplicate_after_shuffle(messages.filter(~is_hot)).union(
        messages.filter(is_hot).dropDuplicates(key_columns)
    )


def build_archive_report(
    before: Snapshot, after: Snapshot, expired: DataFrame | None = None
) -> DataFrame:
    """Return archive statistics per topic partition, computed from the files in the `after` snapshot.

    `n_read` counts the messages added since `before`. `n_lost` counts expired messages missing from the archive, if
    retention has listed their IDs in `expired`. Offsets aren't contiguous, so the archive alone can't reveal data loss.
    """
    archived = after[ARCHIVE]
    messages_by_kind = {
        "archived": archived,
        "earlier": before.or_empty(ARCHIVE, like=archived),
        "dead": after[ARCHIVED_DEAD_LETTERS],
        "lost": (
            archived.limit(0)
            if expired is None
            else filter_new_rows(expired, archived, MESSAGE_ID_COLUMNS).distinct()
        ),
    }

    def count_kind(kind: str) -> Column:
        return count_if(col("kind") == kind)

    labeled_dfs = (
        df.select(*MESSAGE_ID_COLUMNS, lit(kind).alias("kind"))
        for kind, df in messages_by_kind.items()
    )
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy(*_TOPIC_PARTITION)
        .agg(
            (count_kind("archived") - count_kind("earlier")).alias("n_read"),
            count_kind("archived").alias("n_archived"),
            count_kind("dead").alias("n_dead_letters"),
            F.max(when(col("kind") == "archived", col("msg_offset"))).alias(
                "last_offset"
            ),
            count_kind("lost").alias("n_lost"),
        )
    )
