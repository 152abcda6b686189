"""The offset ledger: one row per (topic, partition) holding the next offset to read.

Keyed merges are joins on (topic, partition).  The ledger has one row per
partition, so Spark broadcasts it when its measured size is below the
broadcast threshold and shuffles otherwise; no hint forces either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.records import partition_bounds
from tidemark.sources.tables import PARTITION_KEY, RECORD_KEY


class OffsetMismatch(RuntimeError):
    """A compare-and-set found a ledger offset other than the expected one."""

    def __init__(self, misses):
        self.partitions = [(m["topic"], m["partition"]) for m in misses]
        named = ", ".join(f"{m['topic']}:{m['partition']} expected {m['from_offset']}" for m in misses)
        super().__init__(f"offset compare-and-set failed for {named}; no offset moved")


def read_offsets(ledger: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """Ledger rows of one topic, compared exactly."""
    return ledger.where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset")


def partition_counts(partitions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Partitions per topic declared at the source and stored in the ledger."""
    src = partitions.groupBy("topic").agg(F.count_distinct("partition").alias("source_partitions"))
    led = ledger.groupBy("topic").agg(F.count_distinct("partition").alias("ledger_partitions"))
    return src.join(led, "topic", "full").select(
        "topic", F.coalesce("source_partitions", F.lit(0)).cast("long").alias("source_partitions"),
        F.coalesce("ledger_partitions", F.lit(0)).cast("long").alias("ledger_partitions"))


def resume_offsets(partitions: DataFrame, ledger: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """Stored offset for known partitions, 0 for new ones; ledger-only rows are kept.

    Partitions are matched by number, so a gap in the ledger never shifts
    another partition's offset.
    """
    declared = partitions.where(F.col("topic") == topic).select(*PARTITION_KEY).distinct()
    stored = read_offsets(ledger, topic)
    return declared.join(stored, PARTITION_KEY, "full").select(
        *PARTITION_KEY, F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
        F.col("offset").isNull().alias("is_new"))


def additive_upsert(target: DataFrame, delta: DataFrame, key: str = "log_time",
                    value: str = "log_count") -> DataFrame:
    """Insert new keys and add to stored values; applying a delta twice adds it twice."""
    t = target.select(key, F.col(value).alias("_t"))
    d = delta.select(key, F.col(value).alias("_d"))
    return t.join(d, key, "full").select(
        key, (F.coalesce("_t", F.lit(0)) + F.coalesce("_d", F.lit(0))).cast("long").alias(value))


def insert_if_absent(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Add rows for partitions the ledger lacks; stored offsets are never replaced."""
    fresh = new_rows.select("topic", "partition", "offset").join(
        ledger.select(*PARTITION_KEY), PARTITION_KEY, "left_anti")
    return ledger.select("topic", "partition", "offset").unionByName(fresh)


def cas_misses(ledger: DataFrame, ranges: DataFrame) -> DataFrame:
    """Ranges whose from_offset does not equal the stored offset of their partition."""
    matched = ranges.alias("r").join(
        ledger.alias("l"),
        (F.col("r.topic") == F.col("l.topic")) & (F.col("r.partition") == F.col("l.partition"))
        & (F.col("r.from_offset") == F.col("l.offset")), "left_anti")
    return matched.select("topic", "partition", "from_offset", "until_offset")


def apply_ranges(ledger: DataFrame, ranges: DataFrame) -> DataFrame:
    """Ledger with each ranged partition moved to its until_offset."""
    moves = ranges.select(*PARTITION_KEY, "until_offset")
    return ledger.join(moves, PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce("until_offset", "offset").cast("long").alias("offset"))


def advance_offsets(ledger: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compare-and-set every range's partition from from_offset to until_offset.

    All moves apply together or none: if any range finds no ledger row at its
    from_offset, raise ``OffsetMismatch`` naming those partitions.  The ranges, at
    most one row per partition, are read once and serve the check and the moves.
    """
    columns = [*PARTITION_KEY, "from_offset", "until_offset"]
    once = ledger.sparkSession.createDataFrame([tuple(r) for r in ranges.select(*columns).collect()],
                                               "topic string, partition int, from_offset long, until_offset long")
    misses = [m.asDict() for m in cas_misses(ledger, once).collect()]
    if misses:
        raise OffsetMismatch(sorted(misses, key=lambda m: (m["topic"], m["partition"])))
    return apply_ranges(ledger, once)


def unread_ranges(ledger: DataFrame, records: DataFrame, topic: str) -> DataFrame:
    """Per ledger partition of ``topic``: smallest and largest + 1 offset at or above the stored one."""
    stored = read_offsets(ledger, topic)
    return (records.where(F.col("topic") == topic).select(*RECORD_KEY)
            .join(stored.withColumnRenamed("offset", "_stored"), PARTITION_KEY)
            .where(F.col("offset") >= F.col("_stored"))
            .groupBy(*PARTITION_KEY)
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")))


def detect_offset_gaps(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Ledger partitions whose stored offset lies below the first record still present."""
    bounds = partition_bounds(records)
    return (ledger.join(bounds, PARTITION_KEY)
            .where(F.col("offset") < F.col("first_offset"))
            .select(*PARTITION_KEY, F.col("offset").alias("stored_offset"), "first_offset",
                    (F.col("first_offset") - F.col("offset")).alias("lost")))


def orphan_ledger_rows(ledger: DataFrame, partitions: DataFrame) -> DataFrame:
    """Ledger rows whose (topic, partition) the source no longer declares."""
    return ledger.join(partitions.select(*PARTITION_KEY), PARTITION_KEY, "left_anti") \
        .select("topic", "partition", "offset")


def ledger_backlog(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Per ledger row: the partition's end offset and how many records are unread."""
    keys = records.select(*RECORD_KEY).dropDuplicates(RECORD_KEY)
    bounds = keys.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))
    pending = (keys.join(ledger.select(*PARTITION_KEY, F.col("offset").alias("_stored")), PARTITION_KEY)
               .where(F.col("offset") >= F.col("_stored"))
               .groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("pending")))
    return (ledger.select("topic", "partition", "offset")
            .join(bounds, PARTITION_KEY, "left").join(pending, PARTITION_KEY, "left")
            .select("topic", "partition", "offset", "end_offset",
                    F.coalesce("pending", F.lit(0)).cast("long").alias("pending")))


def offsets_for_time(records: DataFrame, partitions: DataFrame, topic: str = "svc-logs",
                     at=None) -> DataFrame:
    """First offset per declared partition appended at or after ``at`` (null if none).

    ``at`` is a datetime; one without a time zone is read as UTC.
    """
    if at is None:
        raise ValueError("a point in time is required")
    import datetime as dt
    if isinstance(at, dt.datetime) and at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    micros = (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    first = (records.where((F.col("topic") == topic) & (F.unix_micros("timestamp") >= F.lit(micros)))
             .groupBy(*PARTITION_KEY).agg(F.min("offset").alias("offset")))
    declared = partitions.where(F.col("topic") == topic).select(*PARTITION_KEY).distinct()
    return declared.join(first, PARTITION_KEY, "left").select("topic", "partition", "offset")


# Equivalent SQL (DuckDB) for the ledger queries with their default parameters,
# over tables registered as views under their own names.
READ_OFFSETS_SQL = """
SELECT topic, "partition", "offset" FROM kafka_offset WHERE topic = 'svc-logs'
"""

PARTITION_COUNTS_SQL = """
WITH s AS (SELECT topic, count(DISTINCT "partition") AS n FROM topic_partitions GROUP BY topic),
     l AS (SELECT topic, count(DISTINCT "partition") AS n FROM kafka_offset GROUP BY topic)
SELECT coalesce(s.topic, l.topic) AS topic, coalesce(s.n, 0) AS source_partitions,
       coalesce(l.n, 0) AS ledger_partitions
FROM s FULL JOIN l ON s.topic = l.topic
"""

RESUME_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition" FROM topic_partitions WHERE topic = 'svc-logs'),
     l AS (SELECT topic, "partition", "offset" FROM kafka_offset WHERE topic = 'svc-logs')
SELECT coalesce(d.topic, l.topic) AS topic, coalesce(d."partition", l."partition") AS "partition",
       coalesce(l."offset", 0) AS "offset", l."offset" IS NULL AS is_new
FROM d FULL JOIN l ON d.topic = l.topic AND d."partition" = l."partition"
"""

ORPHAN_LEDGER_ROWS_SQL = """
SELECT k.topic, k."partition", k."offset" FROM kafka_offset k
WHERE NOT EXISTS (SELECT 1 FROM topic_partitions p WHERE p.topic = k.topic AND p."partition" = k."partition")
"""

INSERT_IF_ABSENT_SQL = """
WITH r AS (SELECT topic, "partition", "offset" FROM log_records
           UNION ALL SELECT topic, "partition", "offset" FROM text_records),
     f AS (SELECT topic, "partition", min("offset") AS "offset" FROM r GROUP BY 1, 2)
SELECT topic, "partition", "offset" FROM kafka_offset
UNION ALL
SELECT f.topic, f."partition", f."offset" FROM f
WHERE NOT EXISTS (SELECT 1 FROM kafka_offset k WHERE k.topic = f.topic AND k."partition" = f."partition")
"""

DETECT_OFFSET_GAPS_SQL = """
WITH r AS (SELECT topic, "partition", "offset" FROM log_records
           UNION ALL SELECT topic, "partition", "offset" FROM text_records),
     f AS (SELECT topic, "partition", min("offset") AS first_offset FROM r GROUP BY 1, 2)
SELECT k.topic, k."partition", k."offset" AS stored_offset, f.first_offset,
       f.first_offset - k."offset" AS lost
FROM kafka_offset k JOIN f ON k.topic = f.topic AND k."partition" = f."partition"
WHERE k."offset" < f.first_offset
"""

LEDGER_BACKLOG_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM
             (SELECT topic, "partition", "offset" FROM log_records
              UNION ALL SELECT topic, "partition", "offset" FROM text_records)),
     e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY 1, 2)
SELECT k.topic, k."partition", k."offset", e.end_offset,
       (SELECT count(*) FROM r WHERE r.topic = k.topic AND r."partition" = k."partition"
                                 AND r."offset" >= k."offset") AS pending
FROM kafka_offset k LEFT JOIN e ON k.topic = e.topic AND k."partition" = e."partition"
"""

OFFSETS_FOR_TIME_SQL = """
WITH r AS (SELECT topic, "partition", "offset", "timestamp" FROM log_records
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM text_records),
     f AS (SELECT topic, "partition", min("offset") AS "offset" FROM r
           WHERE topic = 'svc-logs' AND "timestamp" >= TIMESTAMPTZ '2026-03-07 12:00:00+00' GROUP BY 1, 2),
     d AS (SELECT DISTINCT topic, "partition" FROM topic_partitions WHERE topic = 'svc-logs')
SELECT d.topic, d."partition", f."offset"
FROM d LEFT JOIN f ON d.topic = f.topic AND d."partition" = f."partition"
"""
