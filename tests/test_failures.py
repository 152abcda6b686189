"""Crashes at the points where delivery guarantees differ."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.landing import land
from tidemark.operators.records import partition_bounds
from tidemark.sinks.committed import CommittedCounts
from tidemark.sinks.transactional import seed_store
from tidemark.sources.tables import read_records, read_table, stream_folder
from tidemark.streaming import jobs
from tidemark.streaming.runner import per_batch, run_to_end


class Crash(RuntimeError):
    pass


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _halves(records):
    cut = records.agg(F.percentile_approx("offset", 0.5)).collect()[0][0]
    return records.where(F.col("offset") < cut), records.where(F.col("offset") >= cut)


def test_crash_before_checkpoint_re_emits(spark, small):
    work = _scratch()
    landing, out, ck = (os.path.join(work, n) for n in ("landing", "out", "ck"))
    first, second = _halves(read_records(spark, small, ("text_records",)))
    land(first, landing, 0)
    land(second, landing, 1)
    state = {"failed": False}

    def emit(batch, batch_id):
        batch.select("topic", "partition", "offset", F.lit(batch_id).alias("batch_id")) \
            .write.mode("append").parquet(out)
        if batch_id == 1 and not state["failed"]:
            state["failed"] = True
            raise Crash("after output, before the checkpoint")

    with pytest.raises(Exception):
        run_to_end(per_batch(stream_folder(spark, landing, 1), emit, ck, available_now=True))
    run_to_end(per_batch(stream_folder(spark, landing, 1), emit, ck, available_now=True))
    got = spark.read.parquet(out)
    key = ["topic", "partition", "offset"]
    keys = got.select(*key).distinct().count()
    assert keys == read_records(spark, small, ("text_records",)).select(*key).distinct().count()
    # Batch 1 was emitted twice, nothing was lost.
    assert got.where("batch_id = 1").count() == 2 * second.count()


def test_crash_before_group_commit_repeats_batch(spark, small, monkeypatch):
    work = _scratch()
    texts = read_records(spark, small, ("text_records",))
    landing, out, commits = (os.path.join(work, n) for n in ("landing", "out", "commits"))
    spark.createDataFrame([], "group_id string, topic string, partition int, from_offset long, "
                              "until_offset long, committed_at timestamp").write.parquet(commits)
    first, second = _halves(texts)
    land(first, landing, 0)
    original = jobs._append
    state = {"failed": False}

    def flaky(df, path):
        if path == commits and not state["failed"]:
            state["failed"] = True
            raise Crash("after output, before the commit")
        original(df, path)

    monkeypatch.setattr(jobs, "_append", flaky)

    def run():
        starts = jobs.group_start_offsets(spark.read.parquet(commits), texts, "chat-text", "g")
        return run_to_end(jobs.committed_word_count(stream_folder(spark, landing), starts, out, commits, work,
                                                    "chat-text", "g", 2.0, available_now=True))

    with pytest.raises(Exception):
        run()
    land(second, landing, 1)
    run()
    got = spark.read.parquet(out)
    totals = {r.word: r.n for r in got.groupBy("word").agg(F.sum("word_count").alias("n")).collect()}
    want = bf.word_totals(bf.load(small, "text_records"), "chat-text")
    assert set(totals) == set(want)
    assert all(totals[w] >= n for w, n in want.items())
    assert any(totals[w] > n for w, n in want.items())


def test_crash_before_store_commit_is_exact_after_restart(spark, small, monkeypatch):
    work = _scratch()
    logs = read_records(spark, small, ("log_records",))
    store = CommittedCounts(spark, os.path.join(work, "store"))
    seed_store(store, read_table(spark, small, "kafka_offset"), read_table(spark, small, "error_log"))
    landing, ck = os.path.join(work, "landing"), os.path.join(work, "ck")
    first, second = _halves(logs)
    land(first, landing, 0)
    land(second, landing, 1)
    original = CommittedCounts.commit
    state = {"calls": 0}

    def flaky(self, *args, **kwargs):
        state["calls"] += 1
        if state["calls"] == 2:
            raise Crash("inside the transaction")
        return original(self, *args, **kwargs)

    monkeypatch.setattr(CommittedCounts, "commit", flaky)
    bounds = partition_bounds(logs)
    with pytest.raises(Exception):
        run_to_end(jobs.exactly_once_error_counts(stream_folder(spark, landing, 1), store, work, "svc-logs",
                                                  bounds, ck, available_now=True))
    after_first = store.version()
    run_to_end(jobs.exactly_once_error_counts(stream_folder(spark, landing, 1), store, work, "svc-logs",
                                              bounds, ck, available_now=True))
    assert store.version() == after_first + 1
    rows = [r for r in bf.load(small, "log_records") if r["topic"] == "svc-logs"]
    ledger = {(r["topic"], r["partition"]): r["offset"] for r in bf.load(small, "kafka_offset")}
    want = {r["log_time"]: r["log_count"] for r in bf.load(small, "error_log")}
    for r, t, lv in bf.parsed(rows):
        k = (r["topic"], r["partition"])
        if k in ledger and r["offset"] >= ledger[k] and lv == "ERROR":
            want[bf.minute(t)] = want.get(bf.minute(t), 0) + 1
    assert {r.log_time: r.log_count for r in store.totals().collect()} == want
