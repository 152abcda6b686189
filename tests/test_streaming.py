"""Streaming jobs: exactly-once counts, checkpoint resume and group commits."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.landing import land
from tidemark.operators.records import partition_bounds
from tidemark.operators.sequence import with_batch_start
from tidemark.sinks.committed import ConcurrentCommit, CommittedCounts
from tidemark.sinks.transactional import commit_batch, seed_store
from tidemark.sources.tables import RAW_RECORD_SCHEMA, read_records, read_table, stream_folder
from tidemark.streaming import jobs
from tidemark.streaming.runner import run_to_end


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split(spark, records, parts, interval=60.0):
    """Cut records into ``parts`` groups of whole arrival intervals, in arrival order."""
    keyed = with_batch_start(records.select("topic", "partition", "offset", "timestamp"), interval)
    starts = sorted(r.batch_start for r in keyed.select("batch_start").distinct().collect())
    cuts = [starts[i * len(starts) // parts] for i in range(parts)] + [None]
    joined = records.join(keyed.select("topic", "partition", "offset", "batch_start"),
                          ["topic", "partition", "offset"])
    out = []
    for lo, hi in zip(cuts, cuts[1:]):
        cond = F.col("batch_start") >= F.lit(lo)
        if hi is not None:
            cond = cond & (F.col("batch_start") < F.lit(hi))
        out.append(joined.where(cond).drop("batch_start"))
    return out


def _expected_counts(base, topic="svc-logs"):
    rows = [r for r in bf.load(base, "log_records") if r["topic"] == topic]
    ledger = {(r["topic"], r["partition"]): r["offset"] for r in bf.load(base, "kafka_offset")}
    want = Counter({r["log_time"]: r["log_count"] for r in bf.load(base, "error_log")})
    ends = {}
    for r, t, lv in bf.parsed(rows):
        k = (r["topic"], r["partition"])
        if k in ledger and r["offset"] >= ledger[k] and lv == "ERROR":
            want[bf.minute(t)] += 1
    for r in bf.distinct(rows):
        k = (r["topic"], r["partition"])
        if k in ledger and r["offset"] >= ledger[k]:
            ends[k] = max(ends.get(k, 0), r["offset"] + 1)
    return dict(want), {k: ends.get(k, o) for k, o in ledger.items() if k[0] == topic}


def _store(spark, base, root):
    store = CommittedCounts(spark, root)
    seed_store(store, read_table(spark, base, "kafka_offset"), read_table(spark, base, "error_log"))
    return store


def _run_exactly_once(spark, store, landing, work, bounds, checkpoint=None):
    return run_to_end(jobs.exactly_once_error_counts(
        stream_folder(spark, landing, 1), store, work, "svc-logs", bounds, checkpoint, available_now=True))


def test_exactly_once_over_batches_restarts_and_replays(spark, small):
    work = _scratch()
    records = read_records(spark, small, ("log_records",))
    store = _store(spark, small, os.path.join(work, "store"))
    landing = os.path.join(work, "landing")
    pieces = _split(spark, records, 4)
    bounds = partition_bounds(records)
    for i, piece in enumerate(pieces[:2]):
        land(piece, landing, i)
    ck = os.path.join(work, "ck")
    _run_exactly_once(spark, store, landing, work, bounds, ck)
    for i, piece in enumerate(pieces[2:], start=2):
        land(piece, landing, i)
    _run_exactly_once(spark, store, landing, work, bounds, ck)
    want, offsets = _expected_counts(small)
    got = {r.log_time: r.log_count for r in store.totals().collect()}
    assert got == want
    ledger = {(r.topic, r.partition): r.offset for r in store.ledger().where("topic = 'svc-logs'").collect()}
    assert ledger == offsets
    # A new checkpoint replays every file: nothing changes.
    _run_exactly_once(spark, store, landing, work, bounds, os.path.join(work, "ck2"))
    assert {r.log_time: r.log_count for r in store.totals().collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_one_batch_equals_many(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    records = read_records(spark, base, ("log_records",))
    want, offsets = _expected_counts(base)
    for parts in (1, 5):
        work = _scratch()
        store = _store(spark, base, os.path.join(work, "store"))
        landing = os.path.join(work, "landing")
        for i, piece in enumerate(_split(spark, records, parts) if parts > 1 else [records]):
            land(piece, landing, i)
        _run_exactly_once(spark, store, landing, work, partition_bounds(records))
        assert {r.log_time: r.log_count for r in store.totals().collect()} == want
        got = {(r.topic, r.partition): r.offset for r in store.ledger().where("topic = 'svc-logs'").collect()}
        assert got == offsets


def test_racing_writers(spark, small):
    store = _store(spark, small, os.path.join(_scratch(), "store"))
    v = store.version()
    counts = spark.createDataFrame([], "log_time timestamp_ntz, log_count long")
    ledger = store.ledger().where("topic = 'svc-logs'").collect()
    row = ledger[0]
    ranges = spark.createDataFrame([(row.topic, row.partition, row.offset, row.offset + 1)],
                                   "topic string, partition int, from_offset long, until_offset long")
    commit_batch(store, v, counts, ranges)
    with pytest.raises(ConcurrentCommit):
        commit_batch(store, v, counts, ranges)
    assert store.version() == v + 1


def test_lost_input_and_empty_ledger(spark, small):
    work = _scratch()
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    records = read_records(spark, small, ("log_records",))
    store = CommittedCounts(spark, os.path.join(work, "store"))
    lost = spark.createDataFrame([("svc-logs", 0, -5)], "topic string, partition int, offset long")
    seed_store(store, lost, read_table(spark, small, "error_log"))
    with pytest.raises(jobs.LostInput):
        jobs.exactly_once_error_counts(stream_folder(spark, landing, 1), store, work, "svc-logs",
                                       partition_bounds(records))
    assert store.version() == 1
    empty = CommittedCounts(spark, os.path.join(work, "empty"))
    seed_store(empty, lost.limit(0), read_table(spark, small, "error_log"))
    with pytest.raises(jobs.EmptyLedger):
        jobs.exactly_once_error_counts(stream_folder(spark, landing, 1), empty, work, "svc-logs")


def test_bootstrap_registers_partitions(spark, small):
    work = _scratch()
    records = read_records(spark, small, ("log_records",))
    store = CommittedCounts(spark, os.path.join(work, "store"))
    seed_store(store, spark.createDataFrame([], "topic string, partition int, offset long"),
               spark.createDataFrame([], "log_time timestamp_ntz, log_count long"))
    landing = os.path.join(work, "landing")
    land(records, landing, 0)
    parts = read_table(spark, small, "topic_partitions")
    run_to_end(jobs.bootstrapped_error_counts(stream_folder(spark, landing, 1), store, parts, work, "svc-logs",
                                              partition_bounds(records), available_now=True))
    rows = [r for r in bf.load(small, "log_records") if r["topic"] == "svc-logs"]
    assert {r.log_time: r.log_count for r in store.totals().collect()} == bf.error_counts(rows, "svc-logs")
    declared = {r["partition"] for r in bf.load(small, "topic_partitions") if r["topic"] == "svc-logs"}
    assert {r.partition for r in store.ledger().collect()} == declared


def test_malformed_only_batch_advances_offsets(spark):
    work = _scratch()
    store = CommittedCounts(spark, os.path.join(work, "store"))
    seed_store(store, spark.createDataFrame([("t", 0, 0)], "topic string, partition int, offset long"),
               spark.createDataFrame([], "log_time timestamp_ntz, log_count long"))
    # Made-up log lines, none of which parses.
    bad = spark.createDataFrame([(None, b"garbage", "t", 0, i, None, 0) for i in range(3)],
                                "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp, timestamp_type int")
    landing = os.path.join(work, "landing")
    land(bad.withColumn("timestamp", F.current_timestamp()), landing, 0)
    run_to_end(jobs.exactly_once_error_counts(stream_folder(spark, landing, 1), store, work, "t",
                                              available_now=True))
    assert [tuple(r) for r in store.ledger().collect()] == [("t", 0, 3)]
    assert store.totals().count() == 0


def test_checkpointed_word_count_resumes(spark, small):
    work = _scratch()
    records = read_records(spark, small, ("text_records",))
    pieces = _split(spark, records, 3, interval=5.0)
    landing, out, ck = (os.path.join(work, n) for n in ("landing", "out", "ck"))
    land(pieces[0], landing, 0)
    run_to_end(jobs.checkpointed_word_count(stream_folder(spark, landing), out, ck, available_now=True))
    first = spark.read.parquet(out).count()
    land(pieces[1], landing, 1)
    land(pieces[2], landing, 2)
    run_to_end(jobs.checkpointed_word_count(stream_folder(spark, landing), out, ck, available_now=True))
    got = spark.read.parquet(out)
    assert got.count() > first
    totals = {r.word: r.n for r in got.groupBy("word").agg(F.sum("word_count").alias("n")).collect()}
    assert totals == bf.word_totals(bf.load(small, "text_records"), "chat-text")


def test_committed_word_count_resumes_from_commits(spark, small):
    work = _scratch()
    records = read_records(spark, small, ("text_records",))
    pieces = _split(spark, records, 2, interval=2.0)
    landing, out, commits = (os.path.join(work, n) for n in ("landing", "out", "commits"))
    spark.createDataFrame([], "group_id string, topic string, partition int, from_offset long, "
                              "until_offset long, committed_at timestamp").write.parquet(commits)

    def run():
        starts = jobs.group_start_offsets(spark.read.parquet(commits), records, "chat-text", "g")
        run_to_end(jobs.committed_word_count(stream_folder(spark, landing), starts, out, commits, work,
                                             "chat-text", "g", 2.0, available_now=True))

    land(pieces[0], landing, 0)
    run()
    land(pieces[1], landing, 1)
    run()
    got = spark.read.parquet(out)
    totals = {r.word: r.n for r in got.groupBy("word").agg(F.sum("word_count").alias("n")).collect()}
    assert totals == bf.word_totals(bf.load(small, "text_records"), "chat-text")
    c = spark.read.parquet(commits).orderBy("topic", "partition", "from_offset").collect()
    chain = {}
    for r in c:
        prev = chain.get((r.topic, r.partition))
        assert prev is None or r.from_offset >= prev
        chain[(r.topic, r.partition)] = r.until_offset


def test_commits_stay_small_and_are_folded(spark):
    st = CommittedCounts(spark, os.path.join(_scratch(), "store"))
    seed_store(st, spark.createDataFrame([("t", 0, 0)], "topic string, partition int, offset long"),
               spark.createDataFrame([], "log_time timestamp_ntz, log_count long"))
    t0 = dt.datetime(2026, 3, 8, 2, 30)
    one = spark.createDataFrame([(t0, 1)], "log_time timestamp_ntz, log_count long")
    sizes = set()
    for i in range(5):
        number = commit_batch(st, st.version(), one, [("t", 0, i, i + 1)])
        sizes.add(os.path.getsize(f"{st.root}/commits/{number:020d}.json"))
    assert len(sizes) == 1
    st.fold(after=6)
    assert st.version() == 6
    st.fold(after=5)
    assert st.version() == 7 and st.fold(after=1) is None and st.version() == 7
    commit_batch(st, st.version(), one, [("t", 0, 5, 6)])
    assert [tuple(r) for r in st.totals().collect()] == [(t0, 6)]
    assert [tuple(r) for r in st.totals(4).collect()] == [(t0, 3)]
    assert st.positions() == {("t", 0): 6}


def test_rate_limited_catch_up(spark, small):
    from tidemark.plans.catch_up import rate_limited_catch_up
    store = _store(spark, small, os.path.join(_scratch(), "store"))
    m = 97
    got = {(r.topic, r.partition): (r.offset, r.rounds)
           for r in rate_limited_catch_up(store, read_records(spark, small, ("log_records",)), "svc-logs", m).collect()}
    want_counts, _ = _expected_counts(small)
    assert {r.log_time: r.log_count for r in store.totals().collect()} == want_counts
    rows = [r for r in bf.load(small, "log_records") if r["topic"] == "svc-logs"]
    largest = {}
    for r in rows:
        k = (r["topic"], r["partition"])
        largest[k] = max(largest.get(k, -1), r["offset"])
    for r in bf.load(small, "kafka_offset"):
        k = (r["topic"], r["partition"])
        if r["topic"] != "svc-logs":
            continue
        if k in largest and largest[k] >= r["offset"]:
            assert got[k] == (largest[k] + 1, -(-(largest[k] + 1 - r["offset"]) // m))
        else:
            assert got[k] == (r["offset"], 0)


def test_catch_up_rounds_are_commits_without_jobs_of_their_own(spark):
    from tidemark.plans.catch_up import rate_limited_catch_up
    t0 = dt.datetime(2026, 3, 8, 2, 0)
    # Made-up log lines: an ERROR every minute.
    rows = [(b"h", f"{t0 + dt.timedelta(minutes=i)} ERROR x".encode(), "t", 0, i, t0, 0) for i in range(60)]
    records, jobs_run = spark.createDataFrame(rows, RAW_RECORD_SCHEMA), []
    for m in (30, 2):
        store = CommittedCounts(spark, os.path.join(_scratch(), "store"))
        seed_store(store, spark.createDataFrame([("t", 0, 10)], "topic string, partition int, offset long"),
                   spark.createDataFrame([], "log_time timestamp_ntz, log_count long"))
        spark.sparkContext.setJobGroup(store.root, "catch-up")
        end = rate_limited_catch_up(store, records.where("offset >= 10"), "t", m)
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(store.root)))
        spark.sparkContext.setJobGroup("other", "other")
        assert [tuple(r) for r in end.collect()] == [("t", 0, 60, -(-50 // m))]
        # After the first round: its counts and its position, nothing more.
        assert store.positions(2) == {("t", 0): 10 + m}
        assert sorted(r.log_time for r in store.totals(2).collect()) == [t0 + dt.timedelta(minutes=i) for i in range(10, 10 + m)]
        assert store.totals().count() == 50
    assert jobs_run[0] == jobs_run[1] > 0


def test_losing_writer_leaves_no_staged_data(spark, small):
    st = _store(spark, small, os.path.join(_scratch(), "store"))
    v = st.version()
    counts = spark.createDataFrame([], "log_time timestamp_ntz, log_count long")
    row = st.ledger().where("topic = 'svc-logs'").collect()[0]
    ranges = [(row.topic, row.partition, row.offset, row.offset + 1)]
    commit_batch(st, v, counts, ranges)
    before = set(os.listdir(os.path.join(st.root, "counts")))
    # The second writer read version v too; make its version check pass so it
    # reaches the publish step and loses the race there.
    st_version = st.version
    st.version = lambda: v
    try:
        with pytest.raises(ConcurrentCommit):
            commit_batch(st, v, counts, ranges)
    finally:
        st.version = st_version
    assert set(os.listdir(os.path.join(st.root, "counts"))) == before


def test_continuous_trigger_picks_up_new_files(spark, small):
    work = _scratch()
    records = read_records(spark, small, ("log_records",))
    store = _store(spark, small, os.path.join(work, "store"))
    landing = os.path.join(work, "landing")
    pieces = _split(spark, records, 3)
    land(pieces[0], landing, 0)
    query = jobs.exactly_once_error_counts(stream_folder(spark, landing, 1), store, work, "svc-logs",
                                           partition_bounds(records), os.path.join(work, "ck"),
                                           interval_seconds=1.0)
    try:
        query.processAllAvailable()
        for i, piece in enumerate(pieces[1:], start=1):
            land(piece, landing, i)
            query.processAllAvailable()
    finally:
        query.stop()
    want, offsets = _expected_counts(small)
    assert {r.log_time: r.log_count for r in store.totals().collect()} == want
    ledger = store.ledger().where("topic = 'svc-logs'").collect()
    assert {(r.topic, r.partition): r.offset for r in ledger} == offsets


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cumulative_words_and_bootstrap_with_ledger(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    work = _scratch()
    texts = read_records(spark, base, ("text_records",))
    ledger = {(r["topic"], r["partition"]): r["offset"] for r in bf.load(base, "kafka_offset")}
    text_rows = bf.load(base, "text_records")
    firsts = {}
    for r in text_rows:
        k = (r["topic"], r["partition"])
        firsts[k] = min(firsts.get(k, r["offset"]), r["offset"])
    want = Counter()
    for r in bf.distinct(text_rows):
        k = (r["topic"], r["partition"])
        if r["topic"] == "chat-text" and k in ledger and r["offset"] >= max(ledger[k], firsts[k]):
            want.update(bf.tokens(bf.decode(r["value"])))
    store = CommittedCounts(spark, os.path.join(work, "words"))
    seed_store(store, read_table(spark, base, "kafka_offset"),
               spark.createDataFrame([], "word string, word_count long"))
    landing = os.path.join(work, "texts")
    for i, piece in enumerate(_split(spark, texts, 3, interval=5.0)):
        land(piece, landing, i)
    run_to_end(jobs.cumulative_word_counts(stream_folder(spark, landing, 1), store, work, "chat-text",
                                           partition_bounds(texts), available_now=True))
    assert {r.word: r.word_count for r in store.totals().collect()} == dict(want)

    logs_df = read_records(spark, base, ("log_records",))
    boot = dict(ledger)
    for r in bf.load(base, "topic_partitions"):
        if r["topic"] == "svc-logs":
            boot.setdefault((r["topic"], r["partition"]), 0)
    store = _store(spark, base, os.path.join(work, "errors"))
    landing = os.path.join(work, "logs")
    land(logs_df, landing, 0)
    run_to_end(jobs.bootstrapped_error_counts(stream_folder(spark, landing, 1), store,
                                              read_table(spark, base, "topic_partitions"), work, "svc-logs",
                                              partition_bounds(logs_df), available_now=True))
    want = Counter({r["log_time"]: r["log_count"] for r in bf.load(base, "error_log")})
    for r, t, lv in bf.parsed([r for r in bf.load(base, "log_records") if r["topic"] == "svc-logs"]):
        k = (r["topic"], r["partition"])
        if k in boot and r["offset"] >= boot[k] and lv == "ERROR":
            want[bf.minute(t)] += 1
    assert {r.log_time: r.log_count for r in store.totals().collect()} == dict(want)


def test_catalog_streams_equal_static_queries(spark, small):
    from pyspark.sql import functions as F

    from tidemark.operators import records as R
    from tidemark.operators import text
    from tidemark.plans import catalog

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    texts = read_records(spark, small, ("text_records",))
    assert rows(catalog.stream_word_count(spark, small)) == rows(text.word_count(texts, 2.0))
    assert rows(catalog.checkpointed_word_count(spark, small)) == rows(text.word_count(texts, 5.0))
    starts = jobs.group_start_offsets(read_table(spark, small, "group_commits"), texts, "chat-text", "wordcount-live")
    kept = (texts.join(starts, ["topic", "partition"])
            .where(F.col("offset") >= F.col("start_offset")).drop("start_offset"))
    assert rows(catalog.committed_word_count(spark, small)) == rows(text.word_count(kept, 2.0))
    ranges = R.offset_ranges(texts, 2.0).select(F.lit("replay-audit").alias("group_id"), "topic", "partition",
                                                "from_offset", "until_offset")
    assert rows(catalog.commit_after_output(spark, small)) == rows(ranges)
