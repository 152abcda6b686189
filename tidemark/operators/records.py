"""Operators over raw records: de-duplication, decoding, quality and batches.

A record is named by (topic, partition, offset); re-delivered copies are
identical rows.  Per-row derived columns are computed before de-duplication, so
the shuffle that collapses copies carries only the narrow columns a query needs;
partial aggregation collapses copies inside each task before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import decode_utf8, floor_timestamp
from tidemark.operators.sequence import DEFAULT_BLOCK_SIZE, offset_holes, with_batch_start
from tidemark.sources.tables import RECORD_KEY


def of_topics(records: DataFrame, topics) -> DataFrame:
    """Records whose topic equals one of the names exactly."""
    if isinstance(topics, str):
        topics = [topics]
    return records.where(F.col("topic").isin(list(topics)))


def distinct_records(records: DataFrame, *columns) -> DataFrame:
    """One row per (topic, partition, offset) with the given extra columns."""
    cols = RECORD_KEY + [c for c in columns if c not in RECORD_KEY]
    return records.select(*cols).dropDuplicates(RECORD_KEY)


def dedupe_records(records: DataFrame) -> DataFrame:
    """Collapse copies to one row per record, counting the copies.

    Copies are identical, so ``min`` picks the one value deterministically,
    whatever the row order or partitioning.
    """
    return records.groupBy(*RECORD_KEY).agg(
        F.min("key").alias("key"), F.min("value").alias("value"),
        F.min("timestamp").alias("timestamp"), F.min("timestamp_type").alias("timestamp_type"),
        F.count(F.lit(1)).alias("copies"))


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text, one row per record."""
    return (distinct_records(records, "key", "value")
            .select(*RECORD_KEY, decode_utf8(F.col("key")).alias("key"),
                    decode_utf8(F.col("value")).alias("value")))


def record_quality_summary(records: DataFrame) -> DataFrame:
    """Per partition: records, extra copies, null/empty/invalid values, null keys."""
    per_record = (records
                  .select(*RECORD_KEY,
                          F.col("value").isNull().cast("int").alias("nv"),
                          (F.octet_length("value") == 0).cast("int").alias("ev"),
                          (~F.is_valid_utf8(F.col("value").cast("string"))).cast("int").alias("iv"),
                          F.col("key").isNull().cast("int").alias("nk"))
                  .groupBy(*RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("rows"), F.max("nv").alias("nv"),
                       F.max("ev").alias("ev"), F.max("iv").alias("iv"), F.max("nk").alias("nk")))
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).alias("extra_copies"),
        F.coalesce(F.sum("nv"), F.lit(0)).cast("long").alias("null_values"),
        F.coalesce(F.sum("ev"), F.lit(0)).cast("long").alias("empty_values"),
        F.coalesce(F.sum("iv"), F.lit(0)).cast("long").alias("invalid_utf8"),
        F.coalesce(F.sum("nk"), F.lit(0)).cast("long").alias("null_keys"))


def batched_records(records: DataFrame, interval_seconds: float, *columns,
                    block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Distinct records with ``batch_start`` and the given extra columns."""
    return with_batch_start(distinct_records(records, "timestamp", *columns),
                            interval_seconds, block_size, raw=records)


def offset_ranges(records: DataFrame, interval_seconds: float = 5.0,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Half-open offset range each batch consumed per partition.

    Counts every record, including those a later parser drops.
    """
    return (batched_records(records, interval_seconds, block_size=block_size)
            .groupBy("batch_start", "topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("record_count")))


def batch_offset_ranges(batch: DataFrame) -> DataFrame:
    """Range of one micro-batch per partition: smallest offset to largest + 1."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))


def missing_offset_ranges(records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Holes in each partition's offsets between its first and last record."""
    keys = records.select(*RECORD_KEY).dropDuplicates(RECORD_KEY)
    return offset_holes(keys, block_size)


def partition_throughput(records: DataFrame) -> DataFrame:
    """Records and value bytes appended per partition and hour."""
    narrow = records.select(*RECORD_KEY, "timestamp",
                            F.coalesce(F.octet_length("value"), F.lit(0)).alias("nbytes"))
    return (narrow.dropDuplicates(RECORD_KEY)
            .withColumn("hour_start", floor_timestamp(F.col("timestamp"), 3600))
            .groupBy("topic", "partition", "hour_start")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("nbytes").cast("long").alias("value_bytes")))


def partition_bounds(records: DataFrame) -> DataFrame:
    """Smallest offset and end offset (largest + 1) per partition with records."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))


# Equivalent SQL (DuckDB) for record queries whose meaning needs no text
# decoding, over tables registered as views under their own names.
_ALL_RECORDS_SQL = """(SELECT * FROM log_records UNION ALL SELECT * FROM text_records)"""

DEDUPE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", min(key) AS key, min(value) AS value,
       min("timestamp") AS "timestamp", min(timestamp_type) AS timestamp_type, count(*) AS copies
FROM {_ALL_RECORDS_SQL} GROUP BY 1, 2, 3
"""

RECORD_QUALITY_SUMMARY_SQL = f"""
WITH d AS (SELECT topic, "partition", "offset", count(*) AS n, min(value) AS value, min(key) AS key,
                  bool_or(key IS NULL) AS nk
           FROM {_ALL_RECORDS_SQL} GROUP BY 1, 2, 3)
SELECT topic, "partition", count(*) AS records, sum(n) - count(*) AS extra_copies,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE nk) AS null_keys
FROM d GROUP BY 1, 2
"""

PARTITION_THROUGHPUT_SQL = f"""
WITH d AS (SELECT topic, "partition", "offset", min("timestamp") AS ts,
                  coalesce(min(octet_length(value)), 0) AS nbytes
           FROM {_ALL_RECORDS_SQL} GROUP BY 1, 2, 3)
SELECT topic, "partition", to_timestamp((epoch_us(ts) - epoch_us(ts) % 3600000000) / 1000000) AS hour_start,
       count(*) AS records, sum(nbytes)::BIGINT AS value_bytes
FROM d GROUP BY 1, 2, 3
"""

MISSING_OFFSET_RANGES_SQL = f"""
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM {_ALL_RECORDS_SQL}),
     n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM d)
SELECT topic, "partition", "offset" + 1 AS from_offset, nxt AS until_offset, nxt - "offset" - 1 AS size
FROM n WHERE nxt > "offset" + 1
"""

OFFSET_RANGES_SQL = f"""
WITH d AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM {_ALL_RECORDS_SQL} GROUP BY 1, 2, 3),
     a AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS arrival FROM d)
SELECT to_timestamp((epoch_us(arrival) - epoch_us(arrival) % 5000000) / 1000000) AS batch_start,
       topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS record_count
FROM a GROUP BY 1, 2, 3
"""
