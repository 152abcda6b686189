"""Ready-to-run queries over a folder of tables, one function per query.

Each function takes a session and the folder holding the tables
(``<name>.parquet``) and returns a DataFrame, using the parameter defaults a
deployment starts with.  Jobs that write (backfills, streams, exactly-once
commits) write below the shared folder (``spark.checkpoint.dir``) into a new
folder per call and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import commits as C
from tidemark.operators import errors as E
from tidemark.operators import ledger as L
from tidemark.operators import logs as G
from tidemark.operators import records as R
from tidemark.operators import text as X
from tidemark.operators.sketches import frequent_words_approx as _frequent_words
from tidemark.plans import audit, backfill, repair
from tidemark.plans.catch_up import rate_limited_catch_up as _catch_up
from tidemark.session import new_run_uri
from tidemark.sinks.committed import CommittedCounts
from tidemark.sinks.transactional import seed_store, transactional_sink as _commit_one_batch
from tidemark.sources.tables import (
    COMMIT_SCHEMA, LOG_TABLE, PARTITION_KEY, RAW_RECORD_SCHEMA, RECORD_KEY, TEXT_TABLE, read_records,
    read_table, stream_folder, stream_records,
)
from tidemark.sources.topics import assign_partitions as assign, subscribe_topics as subscribe
from tidemark.streaming import archive, jobs
from tidemark.streaming.runner import per_batch as _per_batch, run_to_end

LOG_TOPIC = "svc-logs"
TEXT_TOPIC = "chat-text"
REPLAY_FROM = dt.datetime(2026, 3, 7, 12, 0, 0, tzinfo=dt.timezone.utc)
STOP_AT = dt.datetime(2026, 3, 9, 0, 0, 0, tzinfo=dt.timezone.utc)


def _logs(spark, base):
    return read_records(spark, base, (LOG_TABLE,))


def _texts(spark, base):
    return read_records(spark, base, (TEXT_TABLE,))


def _all(spark, base):
    return read_records(spark, base)


def _new_output(spark: SparkSession, path: str, schema) -> str:
    """An empty table for a stream to append to: a stream without records leaves it empty, not missing."""
    spark.createDataFrame([], schema).write.parquet(path)
    return path


# ------------------------------------------------------------------ records
def decode_records(spark, base):
    """Key and value of every distinct record decoded as UTF-8, bad bytes replaced."""
    return R.decode_records(_all(spark, base))


def dedupe_records(spark, base):
    """One row per record (topic, partition, offset) with the number of delivered copies."""
    return R.dedupe_records(_all(spark, base))


def record_quality_summary(spark, base):
    """Per partition: records, extra copies, null, empty and invalid-UTF-8 values, null keys."""
    return R.record_quality_summary(_all(spark, base))


def offset_ranges(spark, base):
    """Offset range each 5-second arrival batch read per partition, with its record count."""
    return R.offset_ranges(_all(spark, base), 5.0)


def missing_offset_ranges(spark, base):
    """Runs of absent offsets between each partition's first and last record."""
    return R.missing_offset_ranges(_all(spark, base))


def partition_throughput(spark, base):
    """Records and value bytes appended per partition and hour."""
    return R.partition_throughput(_all(spark, base))


def _landed(spark, stream, name):
    """Land a stream's records as they come, then return each record once."""
    work = new_run_uri(spark, name)
    out = _new_output(spark, f"{work}/records", RAW_RECORD_SCHEMA)
    run_to_end(_per_batch(stream, lambda batch, _: batch.write.mode("append").parquet(out), f"{work}/checkpoint",
                          available_now=True))
    return spark.read.parquet(out).dropDuplicates(RECORD_KEY).select(*RAW_RECORD_SCHEMA.fieldNames())


def subscribe_topics(spark, base, topics=("svc-logs", "edge-logs")):
    """Stream every partition of the named topics into a table; return the distinct records."""
    return _landed(spark, subscribe(stream_records(spark, base), list(topics)), "subscribe")


def assign_partitions(spark, base):
    """Stream the partitions stored in the ledger, each from its stored offset; return the records."""
    return _landed(spark, assign(stream_records(spark, base), read_table(spark, base, "kafka_offset")), "assign")


# --------------------------------------------------------------------- logs
def extract_log_fields(spark, base):
    """Time text and level of each log record whose whole line matches the layout."""
    return G.extract_log_fields(_logs(spark, base))


def parse_log_time(spark, base):
    """The first 19 characters of each log line parsed as a zone-less time, else null."""
    return G.parse_log_time(_logs(spark, base))


def parse_logs(spark, base):
    """(time, level) of every log record that parses; other lines are dropped."""
    return G.parse_logs(_logs(spark, base))


def filter_level(spark, base, level="ERROR"):
    """Parsed log rows whose level is exactly ERROR."""
    return G.filter_level(G.parse_logs(_logs(spark, base)), level)


def minute_bucket(spark, base):
    """Each parsed log time floored to its minute, zone-less."""
    return G.minute_bucket(G.parse_logs(_logs(spark, base)))


def errors_per_minute(spark, base):
    """ERROR lines per 5-second arrival batch and event-time minute of svc-logs."""
    return G.errors_per_minute(_logs(spark, base), LOG_TOPIC, 5.0)


def reopened_minutes(spark, base):
    """Minutes of svc-logs whose ERROR lines arrived in more than one 5-second batch."""
    return G.reopened_minutes(_logs(spark, base), LOG_TOPIC, 5.0)


def error_counts_backfill(spark, base):
    """ERROR lines per minute over every retained svc-logs record, written to a new table."""
    target = f"{new_run_uri(spark, 'error-counts')}/error_log"
    return backfill.backfill_error_counts(_logs(spark, base), target, LOG_TOPIC)


def error_counts_by_key_window(spark, base):
    """ERROR lines of svc-logs per sending host and hour-long window."""
    return G.error_counts_by_key_window(_logs(spark, base), LOG_TOPIC, 60)


def error_counts_by_topic_hour(spark, base):
    """ERROR lines per log topic and event-time hour."""
    return G.error_counts_by_topic_hour(_logs(spark, base))


def level_counts_per_minute(spark, base):
    """Parsed svc-logs lines per minute and level."""
    return G.level_counts_per_minute(_logs(spark, base), LOG_TOPIC)


def errors_per_minute_by_key(spark, base):
    """ERROR lines per sending host and minute of svc-logs."""
    return G.errors_per_minute_by_key(_logs(spark, base), LOG_TOPIC)


def top_error_keys(spark, base):
    """The 10 hosts with the most ERROR lines in svc-logs."""
    return G.top_error_keys(_logs(spark, base), LOG_TOPIC, 10)


def errors_per_window(spark, base):
    """ERROR lines of svc-logs per hour-long window aligned to midnight."""
    return G.errors_per_window(_logs(spark, base), LOG_TOPIC, 60)


def error_counts_dense(spark, base):
    """ERROR lines per minute of svc-logs with zero rows for quiet minutes."""
    return G.error_counts_dense(_logs(spark, base), LOG_TOPIC)


def late_record_stats(spark, base):
    """Per partition of svc-logs: parsed lines, lines more than 60 s late, worst lag."""
    return G.late_record_stats(_logs(spark, base), LOG_TOPIC, 60.0)


def event_lag_percentiles(spark, base):
    """Approximate p50, p95 and p99 arrival lag per log topic, with exact counts."""
    return G.event_lag_percentiles(_logs(spark, base))


def malformed_log_lines(spark, base):
    """svc-logs records the parser drops, with the reason, written to a quarantine table."""
    target = f"{new_run_uri(spark, 'quarantine')}/malformed_log_lines"
    return backfill.quarantine_malformed(_logs(spark, base), target, LOG_TOPIC)


def distinct_error_hosts_approx(spark, base):
    """Distinct hosts sending ERROR lines per minute of svc-logs."""
    return G.distinct_error_hosts(_logs(spark, base), LOG_TOPIC)


def error_spike_detection(spark, base):
    """Minutes of svc-logs whose ERROR count is far above the hour before them."""
    return G.error_spike_detection(_logs(spark, base), read_table(spark, base, "error_log"), LOG_TOPIC)


def error_incidents(spark, base):
    """ERROR lines of svc-logs per host, joined into incidents that ten quiet minutes separate."""
    return E.error_incidents(_logs(spark, base), LOG_TOPIC, 10)


def error_patterns(spark, base):
    """ERROR messages of svc-logs with numbers and ids taken out: how often, when, on how many hosts."""
    return E.error_patterns(_logs(spark, base), LOG_TOPIC)


def log_archive(spark, base):
    """Stream both log topics into a dated archive and a quarantine table; the archive."""
    work = new_run_uri(spark, "log-archive")
    run_to_end(archive.archive_logs(stream_records(spark, base, (LOG_TABLE,)), f"{work}/archive", f"{work}/quarantine",
                                    f"{work}/checkpoint", available_now=True))
    return archive.read_archive(spark, f"{work}/archive")


def audit_error_counts(spark, base):
    """Minutes where the stored error_log count differs from a recount of svc-logs."""
    return audit.audit_error_counts(read_table(spark, base, "error_log"), _logs(spark, base), LOG_TOPIC)


def error_counts_for_ranges(spark, base):
    """ERROR lines per minute over the offset ranges group ops-tail committed."""
    return audit.error_counts_for_ranges(_logs(spark, base), read_table(spark, base, "group_commits"), "ops-tail")


# --------------------------------------------------------------------- text
def tokenize(spark, base):
    """One row per token of every text record, with its position."""
    return X.tokenize(_texts(spark, base))


def word_count(spark, base):
    """Word counts per 2-second arrival batch of the text records."""
    return X.word_count(_texts(spark, base), 2.0)


def word_count_by_key(spark, base):
    """Word counts of chat-text per 2-second batch and sending user."""
    return X.word_count_by_key(_texts(spark, base), 2.0, TEXT_TOPIC)


def word_count_backfill(spark, base):
    """Word totals over every chat-text record, written to a new table."""
    target = f"{new_run_uri(spark, 'word-counts')}/word_counts"
    return backfill.backfill_word_counts(_texts(spark, base), target, TEXT_TOPIC)


def top_words(spark, base):
    """The 20 most frequent words of chat-text."""
    return X.top_words(_texts(spark, base), TEXT_TOPIC, 20)


def trending_words(spark, base):
    """Per day, the 20 words of chat-text whose share rose most against the day before."""
    return X.trending_words(_texts(spark, base), TEXT_TOPIC, 20)


def distinct_words_approx(spark, base):
    """Approximate distinct words per hour of arrival in chat-text."""
    return X.distinct_words_approx(_texts(spark, base), TEXT_TOPIC)


def frequent_words_approx(spark, base):
    """Words above 0.1% of all chat-text tokens, counts within 0.02% of all tokens."""
    return _frequent_words(_texts(spark, base), TEXT_TOPIC, 0.001, 0.0002)


# ------------------------------------------------------------------- ledger
def read_offsets(spark, base):
    """Ledger rows of svc-logs."""
    return L.read_offsets(read_table(spark, base, "kafka_offset"), LOG_TOPIC)


def partition_counts(spark, base):
    """Partitions per topic declared at the source and stored in the ledger."""
    return L.partition_counts(read_table(spark, base, "topic_partitions"), read_table(spark, base, "kafka_offset"))


def resume_offsets(spark, base):
    """Resume offset per svc-logs partition: stored offset, or 0 for new partitions."""
    return L.resume_offsets(read_table(spark, base, "topic_partitions"),
                            read_table(spark, base, "kafka_offset"), LOG_TOPIC)


def additive_upsert(spark, base):
    """The stored error_log with a recount of svc-logs added to it."""
    delta = G.error_counts_backfill(_logs(spark, base), LOG_TOPIC)
    return L.additive_upsert(read_table(spark, base, "error_log"), delta)


def insert_if_absent(spark, base):
    """The ledger plus each unknown partition at its first present offset."""
    firsts = R.partition_bounds(_all(spark, base)).select(
        *PARTITION_KEY, F.col("first_offset").alias("offset"))
    return L.insert_if_absent(read_table(spark, base, "kafka_offset"), firsts)


def advance_offsets(spark, base, topic=LOG_TOPIC):
    """The svc-logs ledger moved over its unread records by compare-and-set, all or nothing."""
    ledger = read_table(spark, base, "kafka_offset")
    ranges = L.unread_ranges(ledger, _all(spark, base), topic)
    return L.read_offsets(L.advance_offsets(ledger, ranges), topic)


def detect_offset_gaps(spark, base):
    """Ledger partitions whose stored offset lies below the first record still present."""
    return L.detect_offset_gaps(read_table(spark, base, "kafka_offset"), _all(spark, base))


def orphan_ledger_rows(spark, base):
    """Ledger rows of partitions the source no longer declares."""
    return L.orphan_ledger_rows(read_table(spark, base, "kafka_offset"), read_table(spark, base, "topic_partitions"))


def ledger_backlog(spark, base):
    """Per ledger row: the partition's end offset and unread records."""
    return L.ledger_backlog(read_table(spark, base, "kafka_offset"), _all(spark, base))


def offsets_for_time(spark, base):
    """First offset appended at or after 2026-03-07 12:00 UTC per svc-logs partition."""
    return L.offsets_for_time(_all(spark, base), read_table(spark, base, "topic_partitions"), LOG_TOPIC, REPLAY_FROM)


# ------------------------------------------------------------------ commits
def committed_positions(spark, base):
    """Where each consumer group resumes per partition, from its newest commit."""
    return C.committed_positions(read_table(spark, base, "group_commits"))


def consumer_group_lag(spark, base):
    """Per group position: end offset, lag and pending records."""
    return C.consumer_group_lag(read_table(spark, base, "group_commits"), _all(spark, base))


def redelivered_offsets(spark, base):
    """Per group and partition: offsets committed at all and more than once."""
    return C.redelivered_offsets(read_table(spark, base, "group_commits"))


def commit_gaps(spark, base):
    """Offset runs each group skipped between its first and last committed offset."""
    return C.commit_gaps(read_table(spark, base, "group_commits"), _all(spark, base))


def start_position(spark, base):
    """Start offset per chat-text partition for group wordcount-live, else the earliest."""
    return C.start_position(read_table(spark, base, "topic_partitions"), _all(spark, base),
                            read_table(spark, base, "group_commits"), TEXT_TOPIC, "wordcount-live", "earliest")


# ------------------------------------------------------- exactly-once store
def _seeded_store(spark, base, name, results=None):
    """New committed counts that begin with the ledger table and a result table (default: error_log)."""
    store = CommittedCounts(spark, new_run_uri(spark, name))
    seed_store(store, read_table(spark, base, "kafka_offset"), read_table(spark, base, "error_log") if results is None else results)
    return store


def transactional_sink(spark, base):
    """Commit all unread svc-logs records in one transaction; the ledger after it."""
    store = _seeded_store(spark, base, "transactional-sink")
    return _commit_one_batch(store, _logs(spark, base), LOG_TOPIC)


def rate_limited_catch_up(spark, base, max_offsets=1000):
    """Catch up svc-logs in committed rounds of 1000 offsets per partition."""
    store = _seeded_store(spark, base, "catch-up")
    return _catch_up(store, _logs(spark, base), LOG_TOPIC, max_offsets)


def exactly_once_error_counts(spark, base):
    """Stream svc-logs into the result table exactly once; the final table."""
    store = _seeded_store(spark, base, "exactly-once")
    bounds = R.partition_bounds(read_records(spark, base, (LOG_TABLE,)))
    run_to_end(jobs.exactly_once_error_counts(stream_records(spark, base, (LOG_TABLE,)), store, store.root,
                                              LOG_TOPIC, bounds, available_now=True))
    return store.totals()


def bootstrapped_error_counts(spark, base):
    """The exactly-once stream after registering new partitions at their first record."""
    store = _seeded_store(spark, base, "bootstrapped")
    bounds = R.partition_bounds(read_records(spark, base, (LOG_TABLE,)))
    run_to_end(jobs.bootstrapped_error_counts(stream_records(spark, base, (LOG_TABLE,)), store,
                                              read_table(spark, base, "topic_partitions"), store.root,
                                              LOG_TOPIC, bounds, available_now=True))
    return store.totals()


def cumulative_word_counts(spark, base):
    """Stream chat-text into running word totals exactly once; the final totals."""
    empty = spark.createDataFrame([], "word string, word_count long")
    store = _seeded_store(spark, base, "cumulative-words", empty)
    bounds = R.partition_bounds(_texts(spark, base))
    run_to_end(jobs.cumulative_word_counts(stream_records(spark, base, (TEXT_TABLE,)), store, store.root,
                                           TEXT_TOPIC, bounds, available_now=True))
    return store.totals()


def repair_error_log(spark, base):
    """The stored error_log with its recountable minutes corrected from svc-logs."""
    return repair.repair_error_counts(_seeded_store(spark, base, "repair"), _logs(spark, base), LOG_TOPIC)


def switch_group_to_ledger(spark, base):
    """Word totals of what group wordcount-live has read of chat-text, with the ledger set to go on there."""
    empty = spark.createDataFrame([], "word string, word_count long")
    store = _seeded_store(spark, base, "switch-group", empty)
    return repair.switch_group_to_ledger(store, _texts(spark, base), read_table(spark, base, "group_commits"),
                                         read_table(spark, base, "topic_partitions"), TEXT_TOPIC, "wordcount-live")


# --------------------------------------------------------------- streaming
def stream_word_count(spark, base):
    """Stream chat-text word counts per 2-second batch with no progress kept."""
    work = new_run_uri(spark, "stream-word-count")
    run_to_end(jobs.stream_word_count(stream_records(spark, base, (TEXT_TABLE,)), f"{work}/word_counts", work,
                                      TEXT_TOPIC, 2.0, available_now=True))
    return jobs.read_word_counts(spark, f"{work}/word_counts")


def checkpointed_word_count(spark, base):
    """Stream chat-text word counts per 5-second batch with a checkpoint."""
    work = new_run_uri(spark, "checkpointed-word-count")
    run_to_end(jobs.checkpointed_word_count(stream_records(spark, base, (TEXT_TABLE,)), f"{work}/word_counts",
                                            f"{work}/checkpoint", TEXT_TOPIC, 5.0, available_now=True))
    return jobs.read_word_counts(spark, f"{work}/word_counts")


def _run_committed(spark, base, group):
    work = new_run_uri(spark, f"committed-{group}")
    out, commit_table = f"{work}/word_counts", f"{work}/group_commits"
    read_table(spark, base, "group_commits").write.parquet(commit_table)
    starts = jobs.group_start_offsets(spark.read.parquet(commit_table), _texts(spark, base), TEXT_TOPIC, group)
    run_to_end(jobs.committed_word_count(stream_records(spark, base, (TEXT_TABLE,)), starts, out, commit_table,
                                         work, TEXT_TOPIC, group, 2.0, available_now=True))
    return out, commit_table


def committed_word_count(spark, base):
    """Stream chat-text word counts from group wordcount-live's commits, committing after output."""
    return jobs.read_word_counts(spark, _run_committed(spark, base, "wordcount-live")[0], all_runs=True)


def commit_after_output(spark, base, group="replay-audit"):
    """The commit rows a fresh group appends while streaming chat-text word counts."""
    commit_table = _run_committed(spark, base, group)[1]
    before = read_table(spark, base, "group_commits").select(*COMMIT_SCHEMA.fieldNames())
    after = spark.read.parquet(commit_table).select(*COMMIT_SCHEMA.fieldNames())
    return (after.exceptAll(before).where(F.col("group_id") == group)
            .select("group_id", "topic", "partition", "from_offset", "until_offset"))


def commit_resume(spark, base, group="wordcount-live", interval_seconds=2.0, stop_at=STOP_AT):
    """Stop a group's word count at a time and restart it at its commits; what each run read per partition.

    The table is static, so its records land in two parts: those of batches before
    ``stop_at`` before the first run, the others before the second.
    """
    work = new_run_uri(spark, "commit-resume")
    landing, commits = _new_output(spark, f"{work}/landing", RAW_RECORD_SCHEMA), f"{work}/group_commits"
    # One commit table; a folder for each run tells who committed what.
    read_table(spark, base, "group_commits").select(*COMMIT_SCHEMA.fieldNames()).write.parquet(f"{commits}/run=0")
    records = R.of_topics(_texts(spark, base), TEXT_TOPIC)
    early = R.batched_records(records, interval_seconds).select(*RECORD_KEY, (F.col("batch_start") < F.lit(stop_at)).alias("_early"))
    timed = records.join(early, RECORD_KEY)
    for run, part in ((1, F.col("_early")), (2, ~F.col("_early"))):
        timed.where(part).select(*RAW_RECORD_SCHEMA.fieldNames()).write.mode("append").parquet(landing)
        starts = jobs.group_start_offsets(spark.read.parquet(commits), records, TEXT_TOPIC, group)
        run_to_end(jobs.committed_word_count(stream_folder(spark, landing), starts, f"{work}/word_counts", f"{commits}/run={run}",
                                             work, TEXT_TOPIC, group, interval_seconds, available_now=True))
    read = (spark.read.parquet(commits).where("run > 0").groupBy("run", *PARTITION_KEY)
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")))
    return (R.distinct_records(records).join(read, PARTITION_KEY)
            .where((F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset")))
            .groupBy("run", *PARTITION_KEY, "from_offset", "until_offset").agg(F.count(F.lit(1)).alias("record_count")))


def checkpoint_resume(spark, base, interval_seconds=5.0, k=1):
    """Stop a checkpointed stream after its first k arrival batches, restart it, list which run read what.

    The tables are static, so their records land in two parts: those of the first k
    batches before the first run, the others before the second.
    """
    work = new_run_uri(spark, "checkpoint-resume")
    landing, checkpoint = _new_output(spark, f"{work}/landing", RAW_RECORD_SCHEMA), f"{work}/checkpoint"
    out = _new_output(spark, f"{work}/read_log", "topic string, partition int, offset long, run int")
    records = _all(spark, base)
    batches = R.batched_records(records, interval_seconds).select(*RECORD_KEY, F.unix_micros("batch_start").alias("_start"))
    starts = [r[0] for r in batches.select("_start").distinct().orderBy("_start").limit(k).collect()]
    timed = records.join(batches, RECORD_KEY)
    early = F.col("_start") <= F.lit(starts[-1] if starts else None).cast("long")
    for run, part in ((1, timed.where(early)), (2, timed.where(~early))):
        part.select(*RAW_RECORD_SCHEMA.fieldNames()).write.mode("append").parquet(landing)
        run_to_end(jobs.record_read_log(stream_folder(spark, landing), out, checkpoint, run, interval_seconds, available_now=True))
    return spark.read.parquet(out)


def per_batch(spark, base, interval_seconds=5.0):
    """Per micro-batch of both record tables: the offset range read per partition."""
    work = new_run_uri(spark, "per-batch")
    out = _new_output(spark, f"{work}/ranges", "topic string, partition int, from_offset long, until_offset long, batch_id long")

    def ranges(batch, batch_id):
        (R.batch_offset_ranges(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(out))

    run_to_end(_per_batch(stream_records(spark, base), ranges, f"{work}/checkpoint", interval_seconds, available_now=True))
    return spark.read.parquet(out)


def console_sink(spark, base):
    """Print each micro-batch's word counts of the text topic; return the printed rows."""
    work = new_run_uri(spark, "console")
    run_to_end(jobs.stream_word_count(stream_records(spark, base, (TEXT_TABLE,)), f"{work}/printed", work, TEXT_TOPIC, 2.0,
                                      available_now=True, console=True))
    return jobs.read_word_counts(spark, f"{work}/printed")
