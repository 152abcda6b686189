"""Order-dependent scans within a partition's offset sequence, without hot tasks.

A topic partition can hold a large share of all records, so nothing here puts a
whole partition into one window task.  Offsets are cut into fixed blocks: the
per-record work is a window over one (topic, partition, block), and the link
between blocks is a window over one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import floor_timestamp

# Offsets per block: bounds the rows one window task sorts per partition.
DEFAULT_BLOCK_SIZE = 1 << 16

_BLOCK = "_block"


def _with_block(df: DataFrame, block_size: int) -> DataFrame:
    return df.withColumn(_BLOCK, F.expr(f"`offset` div {int(block_size)}"))


def with_arrival(records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE,
                 raw: DataFrame | None = None) -> DataFrame:
    """Add ``arrival``: the largest timestamp at or below each record's offset.

    Producers' clocks can step back, so a record becomes readable only once the
    newest record before it in its partition has landed.  ``records`` holds
    topic, partition, offset and timestamp; repeated records do not change the
    result because a running maximum ignores copies.  ``raw`` may give the
    same records before de-duplication: the per-block maxima are then taken
    from it, which saves a shuffle.
    """
    blocked = _with_block(records, block_size)
    maxima_from = blocked if raw is None else _with_block(
        raw.select("topic", "partition", "offset", "timestamp"), block_size)
    inside = Window.partitionBy("topic", "partition", _BLOCK).orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block_max = maxima_from.groupBy("topic", "partition", _BLOCK).agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy("topic", "partition").orderBy(_BLOCK) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select("topic", "partition", _BLOCK, F.max("_bmax").over(before).alias("_prior"))
    return (blocked.withColumn("_running", F.max("timestamp").over(inside))
            .join(prior, ["topic", "partition", _BLOCK], "left")
            .withColumn("arrival", F.greatest("_running", "_prior"))
            .drop(_BLOCK, "_running", "_prior"))


def with_batch_start(records: DataFrame, interval_seconds: float,
                     block_size: int = DEFAULT_BLOCK_SIZE, raw: DataFrame | None = None) -> DataFrame:
    """Add ``batch_start``: the arrival time floored to a multiple of the interval.

    This is the micro-batch a trigger every ``interval_seconds`` (aligned to the
    epoch) would read the record in.  Each batch holds a contiguous run of each
    partition's offsets.
    """
    return (with_arrival(records, block_size, raw)
            .withColumn("batch_start", floor_timestamp(F.col("arrival"), interval_seconds))
            .drop("arrival"))


def offset_holes(keys: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Maximal runs of absent offsets between each partition's first and last record.

    ``keys`` holds distinct (topic, partition, offset).  Returns topic,
    partition, from_offset, until_offset and size.
    """
    blocked = _with_block(keys.select("topic", "partition", "offset"), block_size)
    inside = Window.partitionBy("topic", "partition", _BLOCK).orderBy("offset")
    within = (blocked.withColumn("_next", F.lead("offset").over(inside))
              .where(F.col("_next") > F.col("offset") + 1)
              .select("topic", "partition", (F.col("offset") + 1).alias("from_offset"),
                      F.col("_next").alias("until_offset")))
    blocks = blocked.groupBy("topic", "partition", _BLOCK).agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = Window.partitionBy("topic", "partition").orderBy(_BLOCK)
    between = (blocks.withColumn("_next", F.lead("_lo").over(across))
               .where(F.col("_next") > F.col("_hi") + 1)
               .select("topic", "partition", (F.col("_hi") + 1).alias("from_offset"),
                       F.col("_next").alias("until_offset")))
    return (within.unionByName(between)
            .withColumn("size", F.col("until_offset") - F.col("from_offset")))
