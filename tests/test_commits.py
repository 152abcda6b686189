"""Consumer-group commit log queries against direct computations."""

import datetime as dt
from collections import Counter

from tests import bruteforce as bf
from tidemark.operators import commits as C
from tidemark.plans.audit import error_counts_for_ranges
from tidemark.sources.tables import read_records, read_table


def _positions(rows):
    best = {}
    for r in rows:
        if r["committed_at"] is None:
            continue
        k = (r["group_id"], r["topic"], r["partition"])
        cand = (r["committed_at"], r["until_offset"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: (u, t) for k, (t, u) in best.items()}


def test_positions_lag_and_repeats(spark, small):
    commits = bf.load(small, "group_commits")
    df = read_table(spark, small, "group_commits")
    pos = _positions(commits)
    got = {(r.group_id, r.topic, r.partition): (r.position, r.committed_at)
           for r in C.committed_positions(df).collect()}
    assert got == pos
    rows = bf.load(small, "log_records") + bf.load(small, "text_records")
    keys = {(r["topic"], r["partition"], r["offset"]) for r in rows}
    ends = {}
    for t, p, o in keys:
        ends[(t, p)] = max(ends.get((t, p), 0), o + 1)
    lag = {(r.group_id, r.topic, r.partition): (r.end_offset, r.lag, r.pending)
           for r in C.consumer_group_lag(df, read_records(spark, small)).collect()}
    for (g, t, p), (position, _) in pos.items():
        end = ends.get((t, p), 0)
        pending = sum(1 for tt, pp, o in keys if (tt, pp) == (t, p) and o >= position)
        assert lag[(g, t, p)] == (end, end - position, pending)
    distinct = {tuple(sorted(r.items())) for r in commits if r["until_offset"] > r["from_offset"]}
    depth = {}
    for c in distinct:
        c = dict(c)
        k = (c["group_id"], c["topic"], c["partition"])
        d = depth.setdefault(k, Counter())
        for o in range(c["from_offset"], c["until_offset"]):
            d[o] += 1
    for block in (3, 1 << 16):
        got = {(r.group_id, r.topic, r.partition): (r.covered, r.redelivered)
               for r in C.redelivered_offsets(df, block).collect()}
        assert got == {k: (len(d), sum(1 for v in d.values() if v >= 2)) for k, d in depth.items()}


def test_error_counts_for_ranges(spark, small):
    commits = [r for r in bf.load(small, "group_commits") if r["group_id"] == "ops-tail"]
    covered = set()
    for c in commits:
        for o in range(c["from_offset"], c["until_offset"]):
            covered.add((c["topic"], c["partition"], o))
    rows = bf.load(small, "log_records")
    want = Counter(bf.minute(t) for r, t, lv in bf.parsed(rows)
                   if lv == "ERROR" and (r["topic"], r["partition"], r["offset"]) in covered)
    for block in (7, 1 << 16):
        got = {r.log_time: r.log_count for r in error_counts_for_ranges(
            read_records(spark, small, ("log_records",)), read_table(spark, small, "group_commits"),
            "ops-tail", block).collect()}
        assert got == dict(want)


def test_start_position_policies(spark, small):
    parts = read_table(spark, small, "topic_partitions")
    recs = read_records(spark, small)
    commits = read_table(spark, small, "group_commits")
    pos = {(t, p): u for (g, t, p), (u, _) in _positions(bf.load(small, "group_commits")).items()
           if g == "wordcount-live"}
    rows = bf.load(small, "log_records") + bf.load(small, "text_records")
    lo, hi = {}, {}
    for r in rows:
        k = (r["topic"], r["partition"])
        lo[k] = min(lo.get(k, r["offset"]), r["offset"])
        hi[k] = max(hi.get(k, r["offset"]), r["offset"] + 1)
    declared = [(r["topic"], r["partition"]) for r in bf.load(small, "topic_partitions") if r["topic"] == "chat-text"]
    for policy, fb in (("earliest", lo), ("latest", hi)):
        got = {(r.topic, r.partition): (r.start_offset, r.from_stored)
               for r in C.start_position(parts, recs, commits, "chat-text", "wordcount-live", policy).collect()}
        assert got == {k: (pos[k], True) if k in pos else (fb.get(k, 0), False) for k in declared}
    if any(k not in pos for k in declared):
        try:
            C.start_position(parts, recs, commits, "chat-text", "wordcount-live", "none")
        except C.MissingPosition:
            pass
        else:
            raise AssertionError("policy none must fail without a stored position")


def test_rewind_moves_position_back(spark):
    t1, t2 = dt.datetime(2026, 1, 1, 0, 0, 1), dt.datetime(2026, 1, 1, 0, 0, 2)
    df = spark.createDataFrame([("g", "t", 0, 0, 10, t1), ("g", "t", 0, 10, 4, t2), ("g", "t", 0, 4, 20, None)],
                               "group_id string, topic string, partition int, from_offset long, "
                               "until_offset long, committed_at timestamp")
    assert [(r.position, r.committed_at) for r in C.committed_positions(df).collect()] == [(4, t2)]
    assert [(r.covered, r.redelivered) for r in C.redelivered_offsets(df).collect()] == [(20, 6)]


def test_commit_gaps(spark, small):
    commits = bf.load(small, "group_commits")
    cover = {}
    for c in commits:
        if c["until_offset"] > c["from_offset"]:
            s = cover.setdefault((c["group_id"], c["topic"], c["partition"]), set())
            s.update(range(c["from_offset"], c["until_offset"]))
    rows = bf.load(small, "log_records") + bf.load(small, "text_records")
    keys = {(r["topic"], r["partition"], r["offset"]) for r in rows}
    want = []
    for (g, t, p), offs in cover.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                n = sum(1 for o in range(a + 1, b) if (t, p, o) in keys)
                want.append((g, t, p, a + 1, b, b - a - 1, n))
    for block in (5, 1 << 16):
        got = sorted(tuple(r) for r in C.commit_gaps(read_table(spark, small, "group_commits"),
                                                     read_records(spark, small), block).collect())
        assert got == sorted(want)
