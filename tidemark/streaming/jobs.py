"""End-to-end streaming jobs over raw-record streams.

Word counts:

* ``stream_word_count``: per-batch counts, no read progress kept.
* ``checkpointed_word_count``: the same, resuming from a Structured Streaming
  checkpoint (at least once: a batch interrupted before its checkpoint is
  emitted again).
* ``committed_word_count``: the same, resuming from a consumer group's commit
  table, appended after each batch's output (at least once).

ERROR counts per minute, exactly once:

* ``exactly_once_error_counts``: results and ledger offsets change in one
  commit per batch; records that were read before are ignored, so a replayed batch
  changes nothing, and records that arrive late are counted.
* ``bootstrapped_error_counts``: the same, registering declared partitions the
  ledger lacks before starting.
* ``cumulative_word_counts``: running word totals kept the same way.

Each micro-batch is processed with the batch operators of
``tidemark.operators``: a micro-batch is just a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.commits import committed_positions
from tidemark.operators.logs import count_error_minutes, error_minute_or_null
from tidemark.operators.records import (
    batched_records, distinct_records, of_topics, partition_bounds,
)
from tidemark.operators.sequence import DEFAULT_BLOCK_SIZE
from tidemark.operators.text import batch_word_count, word_count
from tidemark.sinks.console import console_sink
from tidemark.sinks.committed import CommittedCounts, absent_offsets
from tidemark.sinks.transactional import commit_batch
from tidemark.sources.files import SharedFolder
from tidemark.sources.tables import PARTITION_KEY, RECORD_KEY
from tidemark.streaming.progress import ReadProgress, resumed, unread
from tidemark.streaming.runner import per_batch


class LostInput(RuntimeError):
    """A ledger offset lies below the first record the source still has."""

    @classmethod
    def of(cls, lost: list) -> LostInput:
        names = ", ".join(f"{t}:{p} stored {o} first {f}" for (t, p), o, f in lost)
        return cls(f"input lost before it was read: {names}")


class EmptyLedger(RuntimeError):
    """The ledger has no row for the topic, so nothing is assigned."""


def _fresh_checkpoint(work_dir: str, name: str) -> str:
    return os.path.join(work_dir, f"{name}-checkpoint-{uuid.uuid4().hex[:12]}")


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


# ---------------------------------------------------------------- word counts
WORD_COUNTS = "batch_start timestamp, word string, word_count long"


def _write_batch(rows: DataFrame, output: str, run: str, batch_id: int) -> DataFrame:
    """Write a batch's rows and return them as a table, so that nobody computes them again."""
    # A folder per batch: a batch that runs again replaces its own rows.
    path = f"{output}/run={run}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_word_counts(spark: SparkSession, output: str, all_runs: bool = False) -> DataFrame:
    """``batch_start, word, word_count`` of a word-count job's output.

    An arrival interval that the stream cut in two has rows in two micro-batches of a
    run; they are added up here.  A job that starts afresh begins a new run and reads
    everything again, so the newest run counts.  Runs of ``committed_word_count`` go on
    where the last commit was: read ``all_runs`` of them; rows that a crash repeated
    then stand there twice.
    """
    rows = spark.read.parquet(output)
    if not all_runs:
        rows = rows.where(F.col("run") == max(n[4:] for n in SharedFolder(spark, output).names() if n.startswith("run=")))
    return (rows.groupBy("run", "batch_start", "word").agg(F.sum("word_count").cast("long").alias("word_count"))
            .select("batch_start", "word", "word_count"))


def _word_count_stream(stream: DataFrame, output: str | None, checkpoint: str, interval_seconds: float,
                       available_now: bool, after_output=None, console: bool = False,
                       block_size: int = DEFAULT_BLOCK_SIZE):
    """Write each micro-batch's words per arrival interval, then call ``after_output(records, before)``.

    The rows do not depend on how the stream was cut: positions and arrival times
    pass from batch to batch in the checkpoint.  Intervals need records in the order of
    offsets; others stop the job with ``OutOfOrder``.
    """
    spark = stream.sparkSession
    progress = ReadProgress(spark, checkpoint)
    run = progress.run()
    if output:  # a stream without records has an empty result, not a missing one
        _write_batch(spark.createDataFrame([], WORD_COUNTS), output, run, -1)

    def process(batch: DataFrame, batch_id: int) -> None:
        before = progress.before(batch_id)
        progress.check_order(batch, before, batch_id)
        records = resumed(batch, before)
        rows = word_count(records, interval_seconds, block_size=block_size)
        if output:
            rows = _write_batch(rows, output, run, batch_id)
        if console:
            console_sink(rows, batch_id)
        if after_output:
            after_output(records, before)
        progress.save(batch_id, records, before)

    return per_batch(stream, process, checkpoint, interval_seconds, available_now)


def stream_word_count(stream: DataFrame, output: str, work_dir: str, topic: str = "chat-text",
                      interval_seconds: float = 2.0, available_now: bool = False, console: bool = False):
    """Word counts per arrival interval of every partition of ``topic``; no progress kept.

    Each start uses a new checkpoint folder, so a restart reads the topic from
    its earliest record again.
    """
    return _word_count_stream(of_topics(stream, topic), output, _fresh_checkpoint(work_dir, "stream-word-count"),
                              interval_seconds, available_now, console=console)


def checkpointed_word_count(stream: DataFrame, output: str, checkpoint: str, topic: str = "chat-text",
                            interval_seconds: float = 5.0, available_now: bool = False,
                            console: bool = False):
    """Word counts per arrival interval, resuming from ``checkpoint`` if it exists.

    Progress is recorded after each batch's output.  A crash in between writes that
    batch again, over its own rows; none is lost.  Without its checkpoint the job starts
    afresh and counts every record again, in a new run of the output.
    """
    return _word_count_stream(of_topics(stream, topic), output, checkpoint, interval_seconds, available_now, console=console)


def group_start_offsets(commits: DataFrame, records: DataFrame, topic: str, group: str) -> DataFrame:
    """Start per partition of ``topic``: the group's position, else the earliest record."""
    pos = committed_positions(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    bounds = partition_bounds(records.where(F.col("topic") == topic))
    return (bounds.join(pos.select(*PARTITION_KEY, "position"), PARTITION_KEY, "full")
            .select(*PARTITION_KEY,
                    F.coalesce("position", "first_offset").alias("start_offset")))


def committed_word_count(stream: DataFrame, starts: DataFrame, output: str | None, commit_table: str,
                         work_dir: str, topic: str = "chat-text", group: str = "wordcount-live",
                         interval_seconds: float = 2.0, available_now: bool = False,
                         block_size: int = DEFAULT_BLOCK_SIZE):
    """Word counts resuming from a group's commits; commits appended after each output.

    ``starts`` holds (topic, partition, start_offset) read from the commit
    table before starting (``group_start_offsets``); records below a start are
    skipped.  After a batch's rows are written, one commit row per batch and
    partition (from_offset, until_offset, commit time) is appended to
    ``commit_table``.  A crash between the two repeats the batch on restart;
    nothing is skipped.  No checkpoint-based progress is kept.
    """
    # Read the positions once, before starting (one row per partition): the
    # job appends to the commit table, which must not move them mid-run.
    fixed = stream.sparkSession.createDataFrame(
        [tuple(r) for r in starts.select(*PARTITION_KEY, "start_offset").collect()],
        "topic string, partition int, start_offset long")
    src = (of_topics(stream, topic)
           .join(fixed, PARTITION_KEY)
           .where(F.col("offset") >= F.col("start_offset")).drop("start_offset"))

    def commit(records: DataFrame, before: DataFrame) -> None:
        ranges = (unread(batched_records(records, interval_seconds, block_size=block_size), before)
                  .groupBy("batch_start", "topic", "partition")
                  .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")))
        _append(ranges.select(F.lit(group).alias("group_id"), "topic", "partition", "from_offset", "until_offset",
                              F.current_timestamp().alias("committed_at")), commit_table)

    return _word_count_stream(src, output, _fresh_checkpoint(work_dir, "committed-word-count"),
                              interval_seconds, available_now, commit, block_size=block_size)


# ------------------------------------------------------------- exactly once
def lost_input(offsets: dict, bounds: DataFrame, topic: str) -> list:
    """``(partition, stored offset, first retained offset)`` where the stored one lies below."""
    firsts = {(r.topic, r.partition): r.first_offset
              for r in bounds.where(F.col("topic") == topic).select(*PARTITION_KEY, "first_offset").collect()}
    return sorted((k, o, firsts[k]) for k, o in offsets.items() if k in firsts and o < firsts[k])


def check_ledger(store: CommittedCounts, topic: str, bounds: DataFrame | None, on_lost: str = "fail",
                 require_rows: bool = True) -> None:
    """Fail before reading when the topic has no ledger row or input was lost.

    ``bounds`` holds each partition's first retained offset (``first_offset``).
    With ``on_lost="skip"`` a lost partition's offset is moved up to its first
    retained offset (committed on its own) instead of failing.
    """
    version = store.version()
    offsets = store.positions(version, topic)
    if require_rows and not offsets:
        raise EmptyLedger(f"the offset ledger has no row for topic {topic!r}")
    if bounds is None or not offsets:
        return
    lost = lost_input(offsets, bounds, topic)
    if not lost:
        return
    if on_lost == "fail":
        raise LostInput.of(lost)
    store.commit(version, positions=store.positions(version) | {k: first for k, _, first in lost})


def _texts(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset", "value")


def ledger_batch(store: CommittedCounts, topic: str, narrow_fn, delta_fn):
    """A ``foreachBatch`` function committing per-batch deltas exactly once.

    Per batch: read the positions, keep the records that no earlier batch read, then
    commit their counts and the new positions together.  New are records at or above
    their partition's position, and late ones below it whose offset was absent when it
    passed; all others are copies.  A batch without new records commits nothing.
    ``narrow_fn`` projects the raw records to the key and the columns the delta
    needs, per row, before copies are removed; ``delta_fn`` turns the distinct
    narrow rows into the counts to add.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        version = store.version()
        positions = store.positions(version, topic)
        ledger = store.ledger(version).withColumnRenamed("offset", "_stored")
        rows = narrow_fn(of_topics(batch, topic)).join(ledger, PARTITION_KEY).dropDuplicates(RECORD_KEY).persist()
        try:
            ahead, passed = rows.where(F.col("offset") >= F.col("_stored")), rows.where(F.col("offset") < F.col("_stored"))
            seen = rows.groupBy(*PARTITION_KEY).agg((F.max(F.when(F.col("offset") >= F.col("_stored"), F.col("offset"))) + 1).alias("until"),
                                                    F.count_if(F.col("offset") < F.col("_stored")).alias("passed")).collect()
            ranges = [(r.topic, r.partition, positions[r.topic, r.partition], r.until) for r in seen if r.until]
            late = store.new_among(passed, version) if any(r.passed for r in seen) else None
            if late is not None and late.isEmpty():
                late = None
            if ranges or late is not None:
                new = ahead if late is None else ahead.unionByName(late)
                commit_batch(store, version, delta_fn(new.drop("_stored")), ranges, absent_offsets(ahead, ledger.withColumnRenamed("_stored", "offset")),
                             late if late is None else late.select(*RECORD_KEY))
        finally:
            rows.unpersist()
        store.fold()
    return process


def exactly_once_error_counts(stream: DataFrame, store: CommittedCounts, work_dir: str,
                              topic: str = "svc-logs", bounds: DataFrame | None = None,
                              checkpoint: str | None = None, interval_seconds: float = 5.0,
                              available_now: bool = False):
    """Cumulative ERROR lines per minute into the store's result table, exactly once.

    Reads only partitions with a ledger row, each from its stored offset.
    Fails before reading when the topic has no ledger row, or when ``bounds``
    (first retained offset per partition) shows lost input.
    """
    check_ledger(store, topic, bounds, "fail")
    fn = ledger_batch(store, topic, error_minute_or_null, count_error_minutes)
    return per_batch(of_topics(stream, topic), fn,
                     checkpoint or _fresh_checkpoint(work_dir, "exactly-once"),
                     interval_seconds, available_now)


def database_error_counts(stream: DataFrame, read_ledger, stage, connect, checkpoint: str, topic: str = "svc-logs",
                          bounds: DataFrame | None = None, interval_seconds: float = 5.0, available_now: bool = False):
    """``exactly_once_error_counts`` with the ledger and the counts in a SQL database.

    ``read_ledger``, ``stage`` and ``connect`` are those of
    ``tidemark.sinks.jdbc.jdbc_error_counts_batch``.  Fails before reading when the
    ledger has no row for the topic or input was lost.
    """
    from tidemark.sinks.jdbc import jdbc_error_counts_batch
    offsets = {(r.topic, r.partition): r.offset for r in read_ledger().where(F.col("topic") == topic).collect()}
    if not offsets:
        raise EmptyLedger(f"the offset ledger has no row for topic {topic!r}")
    if bounds is not None and (lost := lost_input(offsets, bounds, topic)):
        raise LostInput.of(lost)
    return per_batch(of_topics(stream, topic), jdbc_error_counts_batch(read_ledger, stage, connect, topic), checkpoint,
                     interval_seconds, available_now)


def register_partitions(store: CommittedCounts, partitions: DataFrame, topic: str, bounds: DataFrame | None = None) -> int:
    """Add declared partitions of ``topic`` missing from the ledger, at their first record.

    That is offset 0, or the first offset in ``bounds`` if older records were removed.
    """
    version = store.version()
    positions = store.positions(version)
    declared = partitions.where(F.col("topic") == topic).select(*PARTITION_KEY).distinct()
    if bounds is not None:
        declared = declared.join(bounds.select(*PARTITION_KEY, "first_offset"), PARTITION_KEY, "left")
    new = {(r.topic, r.partition): (r.first_offset or 0) if bounds is not None else 0
           for r in declared.collect() if (r.topic, r.partition) not in positions}
    return store.commit(version, positions=positions | new) if new else version


def bootstrapped_error_counts(stream: DataFrame, store: CommittedCounts, partitions: DataFrame,
                              work_dir: str, topic: str = "svc-logs", bounds: DataFrame | None = None,
                              checkpoint: str | None = None, interval_seconds: float = 5.0,
                              available_now: bool = False):
    """``exactly_once_error_counts`` that first registers new partitions at their first record.

    Input lost since an earlier registration stops the job; a new partition begins
    with what its source still retains.
    """
    check_ledger(store, topic, bounds, "fail", require_rows=False)
    register_partitions(store, partitions, topic, bounds)
    return exactly_once_error_counts(stream, store, work_dir, topic, bounds, checkpoint, interval_seconds, available_now)


def cumulative_word_counts(stream: DataFrame, store: CommittedCounts, work_dir: str,
                           topic: str = "chat-text", bounds: DataFrame | None = None,
                           checkpoint: str | None = None, interval_seconds: float = 2.0,
                           available_now: bool = False):
    """Running word totals kept exactly once with the text topic's ledger offsets.

    A partition whose input was lost is read from its first retained record.
    """
    check_ledger(store, topic, bounds, "skip")
    fn = ledger_batch(store, topic, _texts, batch_word_count)
    return per_batch(of_topics(stream, topic), fn,
                     checkpoint or _fresh_checkpoint(work_dir, "cumulative-words"),
                     interval_seconds, available_now)


# ---------------------------------------------------------------- read log
def record_read_log(stream: DataFrame, output: str, checkpoint: str, run: int,
                    interval_seconds: float = 5.0, available_now: bool = False):
    """Append the distinct records each micro-batch reads, labelled with ``run``.

    Progress is kept in ``checkpoint``: started again on the same folder, the
    stream continues after the last completed batch, so across runs every
    record is listed once; a new folder starts from the beginning.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        (distinct_records(batch).select("topic", "partition", "offset",
                                        F.lit(run).cast("int").alias("run"))
         .write.mode("append").parquet(output))
    return per_batch(stream, process, checkpoint, interval_seconds, available_now)


# ------------------------------------------------------------------- kafka
def ledger_kafka_stream(spark, store: CommittedCounts, bootstrap: str, topic: str,
                        max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka stream of exactly the ledger's partitions of ``topic``, from their stored offsets.

    With Kafka a filter cannot seek, so the start positions go into the
    source options (``assign`` and ``startingOffsets``); the per-batch ledger
    check still drops anything below the stored offsets.
    """
    from tidemark.sources.kafka import assign_options, kafka_stream
    positions = [(t, p, o) for (t, p), o in sorted(store.positions(topic=topic).items())]
    if not positions:
        raise EmptyLedger(f"the offset ledger has no row for topic {topic!r}")
    return kafka_stream(spark, assign_options(bootstrap, positions, max_offsets_per_trigger))


def group_kafka_stream(spark, commits: DataFrame, partitions: DataFrame, bootstrap: str, topic: str, group: str,
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka stream of the declared partitions of ``topic`` from a group's committed positions.

    A partition the group has not committed yet starts at its earliest record, so a
    restart reads no committed record again.
    """
    from tidemark.sources.kafka import EARLIEST, assign_options, kafka_stream
    mine = committed_positions(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    starts = (partitions.where(F.col("topic") == topic).select(*PARTITION_KEY).distinct()
              .join(mine.select(*PARTITION_KEY, "position"), PARTITION_KEY, "left")
              .select(*PARTITION_KEY, F.coalesce("position", F.lit(EARLIEST))))
    return kafka_stream(spark, assign_options(bootstrap, sorted(tuple(r) for r in starts.collect()), max_offsets_per_trigger))
