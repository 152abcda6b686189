"""Commit a batch's results and its offset ranges in one transaction.

``commit_batch`` adds the batch's counts and moves every ranged partition's position
with a compare-and-set: either both change together or neither does and an error is
raised.  There is one position per partition, so they are compared in the driver;
the counts stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ledger import OffsetMismatch
from tidemark.operators.logs import count_error_minutes, error_minute_or_null
from tidemark.operators.records import batch_offset_ranges
from tidemark.sinks.committed import CommittedCounts, StagedCounts, absent_offsets
from tidemark.sources.tables import PARTITION_KEY, RECORD_KEY


def seed_store(store: CommittedCounts, ledger: DataFrame, results: DataFrame) -> int:
    """Begin with an existing ledger and result table (key, count)."""
    positions = {(r.topic, r.partition): r.offset for r in ledger.collect()}
    return store.commit(store.version(), results, positions, replace=True)


def commit_batch(store: CommittedCounts, version: int, counts: DataFrame | StagedCounts, ranges, absent: DataFrame | None = None,
                 late: DataFrame | None = None) -> int:
    """Add ``counts`` and advance the positions by ``ranges``, both or neither.

    ``ranges`` holds (topic, partition, from_offset, until_offset), as rows or
    a DataFrame with one row per partition.  Every from_offset must equal its
    partition's position at commit ``version`` and no other commit may have landed
    since; otherwise ``OffsetMismatch`` or ``ConcurrentCommit`` is raised and nothing
    changes.  Returns the new commit's number.
    """
    if isinstance(ranges, DataFrame):
        ranges = [tuple(r) for r in ranges.select(*PARTITION_KEY, "from_offset", "until_offset").collect()]
    positions = store.positions(version)
    misses = [{"topic": t, "partition": p, "from_offset": f, "until_offset": u}
              for t, p, f, u in ranges if positions.get((t, p)) != f]
    if misses:
        raise OffsetMismatch(sorted(misses, key=lambda m: (m["topic"], m["partition"])))
    positions |= {(t, p): u for t, p, _, u in ranges}
    return store.commit(version, counts, positions, absent=absent, late=late)


def transactional_sink(store: CommittedCounts, records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """Commit one batch: every distinct record of ``topic`` at or above its position.

    The batch's ranges are its smallest and largest + 1 offsets per partition,
    so a partition whose first batch record lies above the stored offset fails
    the compare-and-set.  Returns the topic's ledger after the commit.
    """
    version = store.version()
    stored = store.ledger(version).where(F.col("topic") == topic)
    batch = (error_minute_or_null(records.where(F.col("topic") == topic))
             .join(stored.withColumnRenamed("offset", "_stored"), PARTITION_KEY)
             .where(F.col("offset") >= F.col("_stored")).drop("_stored")
             .dropDuplicates(RECORD_KEY)).persist()
    try:
        number = commit_batch(store, version, count_error_minutes(batch), batch_offset_ranges(batch), absent_offsets(batch, stored))
    finally:
        batch.unpersist()
    return store.ledger(number).where(F.col("topic") == topic)
