"""Jobs on a shared folder that only Spark's own file access reaches, and streams cut at arbitrary rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.landing import land
from tidemark.operators import logs, text
from tidemark.plans import catalog
from tidemark.sinks.committed import ConcurrentCommit, CommittedCounts
from tidemark.sources.files import SharedFolder
from tidemark.sources.tables import read_records, stream_folder
from tidemark.streaming import jobs
from tidemark.streaming.runner import run_to_end

JOBS = ["subscribe_topics", "assign_partitions", "stream_word_count", "checkpointed_word_count", "committed_word_count",
        "commit_after_output", "per_batch", "exactly_once_error_counts", "bootstrapped_error_counts", "cumulative_word_counts",
        "transactional_sink", "rate_limited_catch_up", "checkpoint_resume", "error_counts_backfill"]


@pytest.fixture
def linked(spark, monkeypatch):
    """Point the shared folder to a path that Python's file functions cannot open."""
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.shared.link./data", f"file://{target}")
    monkeypatch.setattr("tidemark.session.shared_dir", lambda spark: "viewfs://shared/data")
    return "viewfs://shared/data"


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", JOBS)
def test_jobs_give_the_same_rows_on_a_linked_folder(spark, small, name, request):
    plain = rows_of(getattr(catalog, name)(spark, small))
    request.getfixturevalue("linked")
    assert rows_of(getattr(catalog, name)(spark, small)) == plain and plain
    assert not os.path.exists("viewfs:")


def test_a_writer_that_stops_before_publishing_changes_nothing(spark, linked, monkeypatch):
    store = CommittedCounts(spark, f"{linked}/store")
    one = spark.createDataFrame([("a", 1)], "k string, n long")
    version = store.commit(0, one)

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr("tidemark.sources.files.os.link", stop)
    with pytest.raises(KeyboardInterrupt):
        store.commit(version, one)
    monkeypatch.undo()
    again = CommittedCounts(spark, f"{linked}/store")
    assert again.version() == version and again.totals().first()["n"] == 1
    again.commit(version, one)
    assert again.totals().first()["n"] == 2
    monkeypatch.setattr(store, "version", lambda: version)
    with pytest.raises(ConcurrentCommit):
        store.commit(version, one)


def test_one_of_two_publishers_wins(spark, linked):
    folder = SharedFolder(spark, f"{linked}/files")
    folder.publish("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", "second")
    assert folder.read("1.json") == "first" and folder.names() == ["1.json"]


@pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.37, 0.9]])
def test_word_counts_do_not_depend_on_where_the_stream_is_cut(spark, small, cuts):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_records(spark, small, ("text_records",)).collect()  # in landing order, copies after their record
    edges = [0, *(int(c * len(records)) for c in cuts), len(records)]
    schema = read_records(spark, small).schema
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        # Copies of the last rows before the cut land after it.
        land(spark.createDataFrame(records[max(0, a - 3):b], schema), f"{work}/landing", i)
    run_to_end(jobs.checkpointed_word_count(stream_folder(spark, f"{work}/landing", 1), f"{work}/out", f"{work}/ck",
                                            interval_seconds=5.0, available_now=True))
    want = text.word_count(read_records(spark, small, ("text_records",)), 5.0, "chat-text")
    assert rows_of(jobs.read_word_counts(spark, f"{work}/out").select("batch_start", "word", "word_count")) == rows_of(
        want.select("batch_start", "word", "word_count"))

    commits = f"{work}/commits"
    catalog._new_output(spark, commits, "group_id string, topic string, partition int, from_offset long, until_offset long, committed_at timestamp")
    starts = jobs.group_start_offsets(spark.read.parquet(commits), read_records(spark, small, ("text_records",)), "chat-text", "g")
    run_to_end(jobs.committed_word_count(stream_folder(spark, f"{work}/landing", 1), starts, f"{work}/words", commits, work,
                                         "chat-text", "g", 5.0, available_now=True))
    held = {(r.topic, r.partition, r.offset) for r in read_records(spark, small, ("text_records",)).select("topic", "partition", "offset").collect()}
    done = {}
    for r in spark.read.parquet(commits).orderBy("partition", "from_offset").collect():
        last = done.get(r.partition, r.from_offset)
        assert r.from_offset >= last and not any((r.topic, r.partition, o) in held for o in range(last, r.from_offset))
        done[r.partition] = r.until_offset


def test_every_record_is_read_by_one_run(spark, small):
    rows = catalog.checkpoint_resume(spark, small, 5.0, 3).collect()
    ranges = catalog.R.batched_records(read_records(spark, small), 5.0).select("topic", "partition", "offset", "batch_start")
    ranges = ranges.withColumn("start", F.unix_micros("batch_start")).collect()
    early = sorted({r.start for r in ranges})[:3]
    assert sorted((r.topic, r.partition, r.offset, r.run) for r in rows) == sorted(
        (r.topic, r.partition, r.offset, 1 if r.start in early else 2) for r in ranges)


def test_minutes_beyond_32_bits_are_counted(spark):
    start = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    row = spark.range(1).select(logs.minutes_after(start, F.lit(2_147_483_647 + 61)).cast("string").alias("t"),
                                logs.minutes_after(start, F.lit(1441)).cast("string").alias("u")).first()
    assert row.u == "0001-01-02 00:01:00" and row.t.startswith("4084-")


def test_a_group_starts_kafka_at_its_positions(spark, monkeypatch):
    import datetime as dt
    import json
    seen = {}
    monkeypatch.setattr("tidemark.sources.kafka.kafka_stream", lambda spark, options: seen.update(options))
    at = dt.datetime(2026, 1, 1)
    commits = spark.createDataFrame([("g", "t", 0, 0, 5, at), ("other", "t", 1, 0, 9, at)],
                                    "group_id string, topic string, partition int, from_offset long, until_offset long, committed_at timestamp")
    parts = spark.createDataFrame([("t", 0), ("t", 1), ("u", 0)], "topic string, partition int")
    jobs.group_kafka_stream(spark, commits, parts, "broker:9092", "t", "g")
    assert json.loads(seen["startingOffsets"]) == {"t": {"0": 5, "1": -2}}
