"""Consumer-group commit log: positions, lag, repeats and replays of ranges.

The commit log has one row per (batch, partition), so it grows with the number
of batches, not with the records.  Sweeps over committed ranges run per offset
block, and record-side work is an aggregation or an equi-join on (topic,
partition, offset block), never a pairing of every record with every commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.records import partition_bounds
from tidemark.operators.sequence import DEFAULT_BLOCK_SIZE
from tidemark.sources.tables import PARTITION_KEY, RECORD_KEY

GROUP_KEY = ["group_id", "topic", "partition"]


class MissingPosition(RuntimeError):
    """Start policy ``none`` met a partition without a stored position."""


def committed_positions(commits: DataFrame) -> DataFrame:
    """Where each group resumes per partition: the until_offset of its newest commit.

    Among commits with the same newest time the largest until_offset wins; a
    rewind therefore moves the position back.  Commits without a time are ignored.
    """
    newest = F.max(F.struct("committed_at", "until_offset"))
    return (commits.where(F.col("committed_at").isNotNull())
            .groupBy(*GROUP_KEY).agg(newest.alias("_n"))
            .select(*GROUP_KEY, F.col("_n.until_offset").alias("position"),
                    F.col("_n.committed_at").alias("committed_at")))


def consumer_group_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group position: the partition's end offset, lag to it and distinct records pending."""
    pos = committed_positions(commits)
    keys = records.select(*RECORD_KEY).dropDuplicates(RECORD_KEY)
    bounds = keys.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))
    pending = (keys.join(pos.select(*GROUP_KEY, "position"), PARTITION_KEY)
               .where(F.col("offset") >= F.col("position"))
               .groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("pending")))
    return (pos.join(bounds, PARTITION_KEY, "left").join(pending, GROUP_KEY, "left")
            .select(*GROUP_KEY, "position",
                    F.coalesce("end_offset", F.lit(0)).cast("long").alias("end_offset"),
                    (F.coalesce("end_offset", F.lit(0)) - F.col("position")).cast("long").alias("lag"),
                    F.coalesce("pending", F.lit(0)).cast("long").alias("pending")))


def _commit_ranges(commits: DataFrame) -> DataFrame:
    return (commits.where(F.col("until_offset") > F.col("from_offset"))
            .select(*GROUP_KEY, "from_offset", "until_offset", "committed_at").distinct())


def _block_pieces(ranges: DataFrame, keys, block_size: int) -> DataFrame:
    """Cut [from, until) ranges at offset-block boundaries: one piece per block touched."""
    b = int(block_size)
    block = F.col("_block")
    return (ranges
            .withColumn("_block", F.explode(F.sequence(F.expr(f"from_offset div {b}"),
                                                      F.expr(f"(until_offset - 1) div {b}"))))
            .select(*keys, "_block",
                    F.greatest(F.col("from_offset"), block * b).alias("from_offset"),
                    F.least(F.col("until_offset"), (block + 1) * b).alias("until_offset")))


def _coverage_segments(ranges: DataFrame, keys, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Sweep over range ends, per offset block: segments [pos, next) and how many ranges cover them.

    Ranges are cut at block boundaries first, so each window sorts only the
    range ends inside one block of one partition, however long the commit
    history of a hot partition grows.
    """
    bk = list(keys) + ["_block"]
    pieces = _block_pieces(ranges, keys, block_size)
    ev = (pieces.select(*bk, F.col("from_offset").alias("pos"), F.lit(1).alias("d"))
          .unionByName(pieces.select(*bk, F.col("until_offset").alias("pos"), F.lit(-1).alias("d")))
          .groupBy(*bk, "pos").agg(F.sum("d").alias("d")))
    w = Window.partitionBy(*bk).orderBy("pos")
    return (ev.withColumn("depth", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next", F.lead("pos").over(w))
            .where(F.col("next").isNotNull() & (F.col("depth") > 0))
            .select(*bk, F.col("pos").alias("from_offset"), F.col("next").alias("until_offset"), "depth"))


def redelivered_offsets(commits: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per group and partition: offsets covered by any commit, and by two or more."""
    seg = _coverage_segments(_commit_ranges(commits), GROUP_KEY, block_size)
    length = F.col("until_offset") - F.col("from_offset")
    return seg.groupBy(*GROUP_KEY).agg(
        F.sum(length).cast("long").alias("covered"),
        F.coalesce(F.sum(F.when(F.col("depth") >= 2, length)), F.lit(0)).cast("long").alias("redelivered"))


def covered_records(keys: DataFrame, intervals: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE,
                    carry=()) -> DataFrame:
    """Records whose offset lies in one of the disjoint [from, until) intervals.

    An interval join done as an equi-join: intervals are cut at offset-block
    boundaries and joined on (topic, partition, block), so each record meets
    only the pieces of its own block.  ``carry`` names interval columns to keep.
    """
    b = int(block_size)
    pieces = (intervals
              .withColumn("_block", F.explode(F.sequence(F.expr(f"from_offset div {b}"),
                                                        F.expr(f"(until_offset - 1) div {b}"))))
              .select(*PARTITION_KEY, "_block", "from_offset", "until_offset", *carry))
    return (keys.withColumn("_block", F.expr(f"`offset` div {b}"))
            .join(pieces, PARTITION_KEY + ["_block"])
            .where((F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset")))
            .select(*keys.columns, *carry))


def merged_coverage(commits: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Disjoint offset intervals each group has committed, per partition and offset block.

    Touching segments inside a block are merged; intervals never cross a
    block boundary, so two may touch there.
    """
    bk = GROUP_KEY + ["_block"]
    seg = _coverage_segments(_commit_ranges(commits), GROUP_KEY, block_size)
    w = Window.partitionBy(*bk).orderBy("from_offset")
    starts = (seg.withColumn("_prev_end", F.lag("until_offset").over(w))
              .withColumn("_new", F.when(F.col("_prev_end") == F.col("from_offset"), 0).otherwise(1))
              .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return starts.groupBy(*bk, "_run").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")) \
        .drop("_run")


def group_coverage(commits: DataFrame, group: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Disjoint offset intervals one group has committed, per partition."""
    return (merged_coverage(commits.where(F.col("group_id") == group), block_size)
            .drop("group_id", "_block"))


def commit_gaps(commits: DataFrame, records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Offsets a group skipped between its first and last committed offset.

    The at-most-once counterpart of ``redelivered_offsets``: one row per
    maximal run of offsets no commit of the group covers, with ``records``,
    the retained records inside it (records skipped, not only offset holes).
    Gaps inside a block come from a window over the block's intervals; gaps
    between blocks from a window over one row per non-empty block.
    """
    cov = merged_coverage(commits, block_size)
    inside_w = Window.partitionBy(*GROUP_KEY, "_block").orderBy("from_offset")
    within = (cov.withColumn("_next", F.lead("from_offset").over(inside_w))
              .where(F.col("_next") > F.col("until_offset"))
              .select(*GROUP_KEY, F.col("until_offset").alias("from_offset"), F.col("_next").alias("until_offset")))
    blocks = cov.groupBy(*GROUP_KEY, "_block").agg(F.min("from_offset").alias("_lo"),
                                                   F.max("until_offset").alias("_hi"))
    across_w = Window.partitionBy(*GROUP_KEY).orderBy("_block")
    between = (blocks.withColumn("_next", F.lead("_lo").over(across_w))
               .where(F.col("_next") > F.col("_hi"))
               .select(*GROUP_KEY, F.col("_hi").alias("from_offset"), F.col("_next").alias("until_offset")))
    gaps = within.unionByName(between)
    keys = records.select(*RECORD_KEY).dropDuplicates(RECORD_KEY)
    counted = (covered_records(keys, gaps, block_size, carry=("group_id", "from_offset"))
               .groupBy(*GROUP_KEY, "from_offset").agg(F.count(F.lit(1)).alias("records")))
    return (gaps.join(counted, GROUP_KEY + ["from_offset"], "left")
            .select(*GROUP_KEY, "from_offset", "until_offset",
                    (F.col("until_offset") - F.col("from_offset")).alias("size"),
                    F.coalesce("records", F.lit(0)).cast("long").alias("records")))


def start_position(partitions: DataFrame, records: DataFrame, commits: DataFrame,
                   topic: str = "chat-text", group: str = "wordcount-live",
                   policy: str = "earliest") -> DataFrame:
    """Start offset per declared partition: the group's position, else by policy.

    ``earliest`` is the smallest present offset, ``latest`` the largest + 1
    (0 for an empty partition under both); ``none`` raises ``MissingPosition``
    naming every partition without a stored position.
    """
    if policy not in ("earliest", "latest", "none"):
        raise ValueError(f"unknown start policy {policy!r}")
    declared = partitions.where(F.col("topic") == topic).select(*PARTITION_KEY).distinct()
    pos = (committed_positions(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
           .select(*PARTITION_KEY, "position"))
    joined = declared.join(pos, PARTITION_KEY, "left")
    if policy == "none":
        missing = joined.where(F.col("position").isNull()).select(*PARTITION_KEY).collect()
        if missing:
            names = ", ".join(f"{r.topic}:{r.partition}" for r in sorted(missing))
            raise MissingPosition(f"no stored position for {names} and start policy is none")
        fallback = F.lit(None).cast("long")
    else:
        bounds = partition_bounds(records.where(F.col("topic") == topic))
        joined = joined.join(bounds, PARTITION_KEY, "left")
        fallback = F.coalesce("first_offset" if policy == "earliest" else "end_offset", F.lit(0))
    return joined.select(*PARTITION_KEY,
                         F.coalesce("position", fallback).cast("long").alias("start_offset"),
                         F.col("position").isNotNull().alias("from_stored"))


# Equivalent SQL (DuckDB) for the commit-log queries with their default
# parameters, over tables registered as views under their own names.
COMMITTED_POSITIONS_SQL = """
SELECT group_id, topic, "partition", until_offset AS position, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, until_offset DESC) AS rn
  FROM group_commits WHERE committed_at IS NOT NULL)
WHERE rn = 1
"""

CONSUMER_GROUP_LAG_SQL = """
WITH p AS (""" + COMMITTED_POSITIONS_SQL + """),
     r AS (SELECT DISTINCT topic, "partition", "offset" FROM
             (SELECT topic, "partition", "offset" FROM log_records
              UNION ALL SELECT topic, "partition", "offset" FROM text_records)),
     e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY 1, 2)
SELECT p.group_id, p.topic, p."partition", p.position, coalesce(e.end_offset, 0) AS end_offset,
       coalesce(e.end_offset, 0) - p.position AS lag,
       (SELECT count(*) FROM r WHERE r.topic = p.topic AND r."partition" = p."partition"
                                 AND r."offset" >= p.position) AS pending
FROM p LEFT JOIN e ON p.topic = e.topic AND p."partition" = e."partition"
"""

REDELIVERED_OFFSETS_SQL = """
WITH c AS (SELECT DISTINCT * FROM group_commits WHERE until_offset > from_offset),
     o AS (SELECT group_id, topic, "partition", unnest(range(from_offset, until_offset)) AS off FROM c),
     n AS (SELECT group_id, topic, "partition", off, count(*) AS k FROM o GROUP BY ALL)
SELECT group_id, topic, "partition", count(*) AS covered, count(*) FILTER (WHERE k >= 2) AS redelivered
FROM n GROUP BY ALL
"""
