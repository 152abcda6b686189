"""Corrections of a result store: recount stored errors, take over a consumer group's progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import epoch_seconds_ntz
from tidemark.operators.commits import start_position
from tidemark.operators.logs import count_by_minute, error_minutes
from tidemark.operators.records import of_topics
from tidemark.operators.text import word_count_backfill
from tidemark.sinks.committed import CommittedCounts
from tidemark.sources.tables import PARTITION_KEY


def _below(records: DataFrame, offsets: list[tuple]) -> DataFrame:
    """Records below the offset given for their partition; none of other partitions."""
    ends = records.sparkSession.createDataFrame(offsets, "topic string, partition int, _end long")
    return records.join(ends, PARTITION_KEY).where(F.col("offset") < F.col("_end")).drop("_end")


def repair_error_counts(store: CommittedCounts, records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """Recount the stored ERROR minutes whose records are all retained; returns the new result table.

    Retention has removed records up to the latest first record of the partitions
    that no longer start at offset 0.  Minutes up to then keep their stored count;
    later ones are recounted over the records that the ledger says were read.  The
    table is replaced in one commit and the ledger stays; if either changed
    meanwhile, ``ConcurrentCommit`` is raised and nothing changes.
    """
    version = store.version()
    src = of_topics(records, topic)
    firsts = src.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("first"), F.min_by(F.unix_micros("timestamp"), "offset").alias("at"))
    removed_until = firsts.where("first > 0").agg(F.max("at")).first()[0]
    complete = F.lit(True)
    if removed_until is not None:
        complete = epoch_seconds_ntz(F.col("log_time")).cast("long") * 1_000_000 > removed_until
    consumed = _below(src, [(t, p, o) for (t, p), o in store.positions(version, topic).items()])
    corrected = (store.totals(version).select("log_time", "log_count").where(~complete)
                 .unionByName(count_by_minute(error_minutes(consumed)).where(complete)))
    return store.totals(store.commit(version, corrected, replace=True))


def switch_group_to_ledger(store: CommittedCounts, records: DataFrame, commits: DataFrame, partitions: DataFrame,
                           topic: str = "chat-text", group: str = "wordcount-live") -> DataFrame:
    """Start the exactly-once word totals where a consumer group stands; returns the totals.

    The totals cover the distinct retained records below the group's positions, and
    the ledger rows of the topic become these positions, in one commit.  A partition
    that the group never committed starts at its first record.
    """
    version = store.version()
    src = of_topics(records, topic)
    known = partitions.select(*PARTITION_KEY).union(src.select(*PARTITION_KEY)).distinct()
    # One row per partition.
    positions = [tuple(r) for r in start_position(known, src, commits, topic, group).select(*PARTITION_KEY, "start_offset").collect()]
    others = {k: o for k, o in store.positions(version).items() if k[0] != topic}
    totals = word_count_backfill(_below(src, positions), topic)
    return store.totals(store.commit(version, totals, others | {(t, p): o for t, p, o in positions}, replace=True))
