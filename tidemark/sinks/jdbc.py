"""The transactional commit against a SQL database (MySQL dialect).

Per batch the executors write the counts in parallel to a staging table with
``DataFrame.write.jdbc``; then one short transaction on the driver merges the
staging table into the result table (adding to stored counts), registers new
ledger rows if asked, and moves every ranged partition with a compare-and-set
update that must touch exactly one row.  Any miss rolls the transaction back
and raises, so results and offsets change together or not at all.  Only one
ledger row per partition and a handful of statements pass through the driver.

``connect`` is any DB-API 2.0 connection factory (autocommit off).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidemark.operators.ledger import OffsetMismatch


def _q(name: str) -> str:
    return f"`{name}`"


def merge_statement(results: str, staging: str, key: str = "log_time", value: str = "log_count") -> str:
    """Add staged counts into the result table: insert new keys, add to stored ones."""
    return (f"INSERT INTO {_q(results)} ({_q(key)}, {_q(value)}) "
            f"SELECT {_q(key)}, {_q(value)} FROM {_q(staging)} "
            f"ON DUPLICATE KEY UPDATE {_q(value)} = {_q(results)}.{_q(value)} + VALUES({_q(value)})")


def insert_if_absent_statement(ledger: str) -> str:
    """Add a ledger row unless the (topic, partition) already has one."""
    return (f"INSERT IGNORE INTO {_q(ledger)} ({_q('topic')}, {_q('partition')}, {_q('offset')}) "
            "VALUES (%s, %s, %s)")


def advance_statement(ledger: str) -> str:
    """Compare-and-set one partition's offset from its expected value to the new one."""
    return (f"UPDATE {_q(ledger)} SET {_q('offset')} = %s "
            f"WHERE {_q('topic')} = %s AND {_q('partition')} = %s AND {_q('offset')} = %s")


def count_statement(staging: str) -> str:
    return f"SELECT COUNT(*) FROM {_q(staging)}"


def drop_statement(staging: str) -> str:
    return f"DROP TABLE IF EXISTS {_q(staging)}"


def commit_in_transaction(connect: Callable, staging: str, staged_rows: int, ranges: Sequence[tuple],
                          results: str = "error_log", ledger: str = "kafka_offset",
                          new_rows: Sequence[tuple] = (), key: str = "log_time",
                          value: str = "log_count") -> None:
    """Merge ``staging`` and move offsets in one transaction; roll back and raise on any miss.

    ``ranges`` holds (topic, partition, from_offset, until_offset); every
    update must match exactly one row.  ``staged_rows`` guards against a
    retried task having inserted its rows twice.
    """
    conn = connect()
    try:
        cur = conn.cursor()
        cur.execute(count_statement(staging))
        found = cur.fetchone()[0]
        if found != staged_rows:
            raise RuntimeError(f"staging table {staging} holds {found} rows, expected {staged_rows}")
        for row in new_rows:
            cur.execute(insert_if_absent_statement(ledger), tuple(row))
        cur.execute(merge_statement(results, staging, key, value))
        misses = []
        for topic, partition, start, until in ranges:
            cur.execute(advance_statement(ledger), (until, topic, partition, start))
            if cur.rowcount != 1:
                misses.append({"topic": topic, "partition": partition, "from_offset": start,
                               "until_offset": until})
        if misses:
            raise OffsetMismatch(misses)
        conn.commit()
    except BaseException:
        conn.rollback()
        raise
    finally:
        try:
            cur = conn.cursor()
            cur.execute(drop_statement(staging))
            conn.commit()
        finally:
            conn.close()


def jdbc_stager(url: str, properties: dict) -> Callable[[DataFrame, str], None]:
    """Stage a DataFrame as a new table with a parallel JDBC write from the executors."""
    def stage(df: DataFrame, table: str) -> None:
        df.write.jdbc(url, table, mode="errorifexists", properties=properties)
    return stage


def jdbc_error_counts_batch(read_ledger: Callable[[], DataFrame], stage: Callable[[DataFrame, str], None],
                            connect: Callable, topic: str = "svc-logs", results: str = "error_log",
                            ledger: str = "kafka_offset"):
    """A ``foreachBatch`` function keeping ERROR counts exactly once in a database.

    Per batch: read the ledger (``read_ledger``, for example
    ``tidemark.sources.jdbc.read_ledger``), drop records below the stored
    offsets, stage the per-minute counts (``stage``, for example
    ``jdbc_stager``) and commit them with the offset moves in one transaction.
    """
    from pyspark.sql import functions as F

    from tidemark.operators.logs import count_error_minutes, error_minute_or_null
    from tidemark.operators.records import of_topics

    keys = ["topic", "partition"]

    def process(batch: DataFrame, batch_id: int) -> None:
        stored = (read_ledger().where(F.col("topic") == topic)
                  .select(*keys, F.col("offset").alias("_stored")))
        fresh = (error_minute_or_null(of_topics(batch, topic)).join(stored, keys)
                 .where(F.col("offset") >= F.col("_stored"))
                 .dropDuplicates(["topic", "partition", "offset"])).persist()
        counts = None
        try:
            ends = fresh.groupBy(*keys).agg(F.min("_stored").alias("lo"),
                                           (F.max("offset") + 1).alias("hi")).collect()
            if not ends:
                return
            ranges = [(r.topic, r.partition, r.lo, r.hi) for r in ends]
            counts = count_error_minutes(fresh.drop("_stored")).persist()
            staged_rows = counts.count()
            staging = f"{results}_stage_{uuid.uuid4().hex[:16]}"
            stage(counts, staging)
            commit_in_transaction(connect, staging, staged_rows, ranges, results, ledger)
        finally:
            fresh.unpersist()
            if counts is not None:
                counts.unpersist()
    return process


def register_partitions_jdbc(connect: Callable, partitions: DataFrame, topic: str,
                             ledger: str = "kafka_offset") -> int:
    """Insert declared partitions of ``topic`` into a database ledger at offset 0 unless present.

    One transaction of insert-if-absent statements, one per declared partition
    (a few rows: partitions, never records); stored offsets never change.
    Returns the number of declared partitions offered.
    """
    from pyspark.sql import functions as F

    declared = sorted(tuple(r) for r in partitions.where(F.col("topic") == topic)
                      .select("topic", "partition").distinct().collect())
    conn = connect()
    try:
        cur = conn.cursor()
        for t, p in declared:
            cur.execute(insert_if_absent_statement(ledger), (t, p, 0))
        conn.commit()
    except BaseException:
        conn.rollback()
        raise
    finally:
        conn.close()
    return len(declared)
