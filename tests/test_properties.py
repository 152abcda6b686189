"""Property tests: block-split scans equal a direct scan for any input and block size."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import bruteforce as bf
from tidemark.operators import records as R
from tidemark.sources.tables import RAW_RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 6, 12, 0, 0)

# Made-up record keys: (partition, offset, seconds after T0, copies).
record = st.tuples(st.integers(0, 2), st.integers(0, 60), st.integers(0, 40), st.integers(1, 3))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40), st.integers(1, 9), st.sampled_from([1.0, 2.0, 5.0]))
def test_block_scans_match_direct_scan(spark, recs, block, interval):
    seen = {}
    for p, o, sec, n in recs:
        seen.setdefault((p, o), (sec, n))
    rows = []
    for (p, o), (sec, n) in seen.items():
        rows += [(None, b"x", "t", p, o, T0 + dt.timedelta(seconds=sec), 0)] * n
    df = spark.createDataFrame(rows, RAW_RECORD_SCHEMA)
    dicts = [dict(zip(RAW_RECORD_SCHEMA.fieldNames(), r)) for r in rows]
    starts = bf.batch_starts(dicts, interval)
    want = {}
    for (t, p, o), b in starts.items():
        lo, hi, c = want.get((b, t, p), (o, o, 0))
        want[(b, t, p)] = (min(lo, o), max(hi, o), c + 1)
    got = {(r.batch_start, r.topic, r.partition): (r.from_offset, r.until_offset - 1, r.record_count)
           for r in R.offset_ranges(df, interval, block).collect()}
    assert got == want
    assert sorted(tuple(r) for r in R.missing_offset_ranges(df, block).collect()) == bf.holes(dicts)


# Made-up batches: (minute index, count) deltas and whether the writer is stale.
batch = st.tuples(st.lists(st.tuples(st.integers(0, 5), st.integers(1, 9)), max_size=4), st.booleans())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.lists(batch, min_size=1, max_size=14))
def test_store_commits_sum_and_reject_stale_writers(spark, batches):
    import tempfile

    import pytest

    from tidemark.operators.ledger import OffsetMismatch
    from tidemark.sinks.committed import ConcurrentCommit, CommittedCounts
    from tidemark.sinks.transactional import commit_batch, seed_store

    st_ = CommittedCounts(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    seed_store(st_, spark.createDataFrame([("t", 0, 0)], "topic string, partition int, offset long"),
               spark.createDataFrame([(T0, 5)], "log_time timestamp_ntz, log_count long"))
    want = {T0: 5}
    offset = 0
    for deltas, stale in batches:
        rows = {}
        for m, c in deltas:
            t = T0 + dt.timedelta(minutes=m)
            rows[t] = rows.get(t, 0) + c
        counts = spark.createDataFrame(list(rows.items()), "log_time timestamp_ntz, log_count long")
        stale = stale and st_.version() >= 2
        base = st_.version() - 1 if stale else st_.version()
        if stale:
            before = st_.version()
            # A writer holding an older version is rejected by the offset check
            # or by the version check; either way nothing changes.
            with pytest.raises((ConcurrentCommit, OffsetMismatch)):
                commit_batch(st_, base, counts, [("t", 0, offset, offset + 1)])
            assert st_.version() == before
            continue
        commit_batch(st_, base, counts, [("t", 0, offset, offset + 1)])
        offset += 1
        if offset % 3 == 0:
            st_.fold(after=3)
        for t, c in rows.items():
            want[t] = want.get(t, 0) + c
    assert {r.log_time: r.log_count for r in st_.totals().collect()} == want
    assert st_.positions() == {("t", 0): offset}
