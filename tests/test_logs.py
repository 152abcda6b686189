"""Log operators against a plain-Python reading of the same records."""

from collections import Counter

import pytest

from tests import bruteforce as bf
from tidemark.operators import logs
from tidemark.sources.tables import read_records


def _records(spark, base):
    return read_records(spark, base, ("log_records",))


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_parse_logs_matches_bruteforce(spark, base):
    rows = bf.load(base, "log_records")
    want = sorted((r["topic"], r["partition"], r["offset"], t, lv) for r, t, lv in bf.parsed(rows))
    got = sorted(tuple(r) for r in logs.parse_logs(_records(spark, base)).collect())
    assert got == want


def test_error_counts_backfill(spark, base):
    rows = bf.load(base, "log_records")
    for topic in ("svc-logs", "edge-logs"):
        want = bf.error_counts(rows, topic)
        got = {r.log_time: r.log_count for r in logs.error_counts_backfill(_records(spark, base), topic).collect()}
        assert got == want


def test_errors_per_minute_sums_to_backfill(spark, base):
    rows = bf.load(base, "log_records")
    starts = bf.batch_starts([r for r in rows if r["topic"] == "svc-logs"], 5.0)
    want = Counter()
    for r, t, lv in bf.parsed([r for r in rows if r["topic"] == "svc-logs"]):
        if lv == "ERROR":
            want[(starts[(r["topic"], r["partition"], r["offset"])], bf.minute(t))] += 1
    got = {(r.batch_start, r.log_time): r.log_count
           for r in logs.errors_per_minute(_records(spark, base), "svc-logs", 5.0, block_size=16).collect()}
    assert got == dict(want)


def test_malformed_and_parsed_partition_the_records(spark, base):
    rows = [r for r in bf.load(base, "log_records") if r["topic"] == "svc-logs"]
    recs = _records(spark, base)
    bad = {(r.topic, r.partition, r.offset): r.reason for r in logs.malformed_log_lines(recs, "svc-logs").collect()}
    good = {(r["topic"], r["partition"], r["offset"]) for r, _, _ in bf.parsed(rows)}
    keys = {(r["topic"], r["partition"], r["offset"]) for r in rows}
    assert not (good & set(bad))
    assert good | set(bad) == keys
    for r in bf.distinct(rows):
        k = (r["topic"], r["partition"], r["offset"])
        if k in bad:
            v = bf.decode(r["value"])
            expected = "null_value" if v is None else ("no_match" if bf.fields(v)[1] is None else "bad_time")
            assert bad[k] == expected


def test_level_counts_and_windows(spark, base):
    rows = [r for r in bf.load(base, "log_records") if r["topic"] == "svc-logs"]
    p = bf.parsed(rows)
    want = Counter((bf.minute(t), lv) for _, t, lv in p)
    got = {(r.log_time, r.level): r.log_count for r in logs.level_counts_per_minute(_records(spark, base)).collect()}
    assert got == dict(want)
    hourly = Counter(t.replace(minute=0, second=0) for _, t, lv in p if lv == "ERROR")
    got = {r.window_start: r.log_count for r in logs.errors_per_window(_records(spark, base), "svc-logs", 60).collect()}
    assert got == dict(hourly)


def test_errors_by_key_and_top_keys(spark, base):
    rows = [r for r in bf.load(base, "log_records") if r["topic"] == "svc-logs"]
    want = Counter((bf.decode(r["key"]), bf.minute(t)) for r, t, lv in bf.parsed(rows) if lv == "ERROR")
    got = {(r.host, r.log_time): r.log_count for r in logs.errors_per_minute_by_key(_records(spark, base)).collect()}
    assert got == dict(want)
    per_host = Counter()
    for (h, _), n in want.items():
        if h is not None:
            per_host[h] += n
    ranked = sorted(per_host.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    top = logs.top_error_keys(_records(spark, base)).orderBy("rank").collect()
    got = [(r.rank, r.host, r.error_count) for r in top]
    assert got == [(i + 1, h, n) for i, (h, n) in enumerate(ranked)]


def test_distinct_hosts_and_dense(spark, base):
    rows = [r for r in bf.load(base, "log_records") if r["topic"] == "svc-logs"]
    hosts = {}
    for r, t, lv in bf.parsed(rows):
        if lv == "ERROR":
            s = hosts.setdefault(bf.minute(t), set())
            if r["key"] is not None:
                s.add(bf.decode(r["key"]))
    got = {r.log_time: r.hosts for r in logs.distinct_error_hosts(_records(spark, base)).collect()}
    assert got == {m: float(len(s)) for m, s in hosts.items()}
    dense = logs.error_counts_dense(_records(spark, base)).collect()
    counts = bf.error_counts(rows, "svc-logs")
    lo, hi = min(counts), max(counts)
    assert len(dense) == int((hi - lo).total_seconds() // 60) + 1
    assert {r.log_time: r.log_count for r in dense if r.log_count} == counts


def test_lag_stats(spark, base):
    rows = [r for r in bf.load(base, "log_records") if r["topic"] == "svc-logs"]
    lags = {}
    for r, t, lv in bf.parsed(rows):
        lags.setdefault((r["topic"], r["partition"]), []).append((r["timestamp"] - t).total_seconds())
    got = {(r.topic, r.partition): r for r in logs.late_record_stats(_records(spark, base)).collect()}
    assert set(got) == set(lags)
    for k, ls in lags.items():
        assert got[k].parsed == len(ls)
        assert got[k].late == sum(1 for x in ls if x > 60)
        assert got[k].max_lag_seconds == pytest.approx(max(ls), abs=1e-6)
    pct = {r.topic: r for r in logs.event_lag_percentiles(_records(spark, base)).collect()}
    ls = sorted(x for v in lags.values() for x in v)
    n = len(ls)
    assert pct["svc-logs"].n == n
    for q, v in ((0.5, pct["svc-logs"].p50_seconds), (0.99, pct["svc-logs"].p99_seconds)):
        target = max(1, -(-int(q * n * 1000) // 1000))
        ranks = [i + 1 for i, x in enumerate(ls) if abs(x - v) < 1e-6]
        assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_counts_do_not_depend_on_session_zone(spark, small):
    recs = _records(spark, small)
    base = sorted(tuple(r) for r in logs.errors_per_minute(recs, "svc-logs", 5.0).collect())
    dense = sorted(tuple(r) for r in logs.error_counts_dense(recs).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(tuple(r) for r in logs.errors_per_minute(recs, "svc-logs", 5.0).collect())
        other_dense = sorted(tuple(r) for r in logs.error_counts_dense(recs).collect())
        lags = sorted(tuple(r) for r in logs.late_record_stats(recs).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base
    assert other_dense == dense
    assert lags == sorted(tuple(r) for r in logs.late_record_stats(recs).collect())


def test_fields_and_times_per_record(spark, base):
    rows = bf.distinct(bf.load(base, "log_records"))
    fields = {(r.topic, r.partition, r.offset): (r.time_text, r.level)
              for r in logs.extract_log_fields(_records(spark, base)).collect()}
    times = {(r.topic, r.partition, r.offset): r.time for r in logs.parse_log_time(_records(spark, base)).collect()}
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        v = bf.decode(r["value"])
        assert fields[k] == bf.fields(v), v
        assert times[k] == bf.parse_time(v), v


def test_error_counts_by_topic_hour(spark, base):
    rows = bf.load(base, "log_records")
    want = Counter((r["topic"], t.replace(minute=0, second=0)) for r, t, lv in bf.parsed(rows) if lv == "ERROR")
    hourly = logs.error_counts_by_topic_hour(_records(spark, base)).collect()
    got = {(r.topic, r.hour_start): r.log_count for r in hourly}
    assert got == dict(want)


def test_baseline_spikes_against_direct_rolling_mean(spark):
    import datetime as dt
    import math
    import random

    rnd = random.Random(7)
    start = dt.datetime(2026, 3, 7, 22, 0)
    # Made-up per-minute counts over a midnight, with spikes before and just after it.
    counts = {start + dt.timedelta(minutes=i): rnd.randint(0, 4) for i in range(240) if rnd.random() < 0.8}
    counts[dt.datetime(2026, 3, 8, 0, 1)] = 60
    counts[dt.datetime(2026, 3, 7, 23, 30)] = 45
    df = spark.createDataFrame(list(counts.items()), "log_time timestamp_ntz, log_count long")
    got = {r.log_time: r.log_count for r in logs.baseline_spikes(df, 60, 3.0, 5).collect()}
    want = {}
    for t, c in counts.items():
        prev = [counts.get(t - dt.timedelta(minutes=k), 0) for k in range(1, 61)]
        mean = sum(prev) / 60
        var = max(sum(x * x for x in prev) / 60 - mean * mean, 0.0)
        if c > mean + 3 * math.sqrt(var) and c >= 5:
            want[t] = c
    assert got == want
    assert dt.datetime(2026, 3, 8, 0, 1) in got


def test_error_counts_by_key_window(spark, base):
    rows = [r for r in bf.load(base, "log_records") if r["topic"] == "svc-logs"]
    want = Counter((bf.decode(r["key"]), t.replace(minute=(t.minute // 30) * 30, second=0))
                   for r, t, lv in bf.parsed(rows) if lv == "ERROR")
    got = logs.error_counts_by_key_window(_records(spark, base), "svc-logs", 30).collect()
    assert {(r.host, r.window_start): r.log_count for r in got} == dict(want)


def test_batch_errors_per_minute(spark, base):
    from tidemark.operators.records import distinct_records
    rows = bf.load(base, "log_records")
    batch = distinct_records(_records(spark, base).where("topic = 'svc-logs'"), "key", "value", "timestamp")
    got = {r.log_time: r.log_count for r in logs.batch_errors_per_minute(batch).collect()}
    assert got == bf.error_counts(rows, "svc-logs")


def test_error_spike_detection_series(spark, small):
    from tidemark.sources.tables import read_table
    stored = {r["log_time"]: r["log_count"] for r in bf.load(small, "error_log")}
    recount = bf.error_counts(bf.load(small, "log_records"), "svc-logs")
    series = {m: max(stored.get(m, 0), recount.get(m, 0)) for m in set(stored) | set(recount)}
    direct = logs.baseline_spikes(spark.createDataFrame(list(series.items()), "log_time timestamp_ntz, log_count long"))
    got = logs.error_spike_detection(_records(spark, small), read_table(spark, small, "error_log"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in direct.collect())


def test_reopened_minutes(spark, base):
    rows = [r for r in bf.load(base, "log_records") if r["topic"] == "svc-logs"]
    starts = bf.batch_starts(rows, 5.0)
    per = {}
    for r, t, lv in bf.parsed(rows):
        if lv == "ERROR":
            b = starts[(r["topic"], r["partition"], r["offset"])]
            per.setdefault(bf.minute(t), Counter())[b] += 1
    want = {}
    for m, c in per.items():
        if len(c) > 1:
            first = min(c)
            want[m] = (first, max(c), len(c), sum(c.values()), sum(c.values()) - c[first])
    got = {r.log_time: (r.first_batch, r.last_batch, r.batches, r.log_count, r.late_count)
           for r in logs.reopened_minutes(_records(spark, base), "svc-logs", 5.0, block_size=32).collect()}
    assert got == want


def test_dense_minutes_after_the_year_9999(spark):
    from tidemark.operators.logs import dense_minutes
    counts = spark.sql("select timestamp_ntz'9999-12-31 23:59:00' + make_dt_interval(0, 0, m * 2) as log_time, 3L as log_count from values (0), (1) as t(m)")
    rows = dense_minutes(counts).selectExpr("cast(log_time as string)", "log_count").collect()
    assert sorted(tuple(r) for r in rows) == [("+10000-01-01 00:00:00", 0), ("+10000-01-01 00:01:00", 3), ("9999-12-31 23:59:00", 3)]
    early = spark.sql("select timestamp_ntz'1969-12-30 23:58:00' as log_time, 1L as log_count union all select timestamp_ntz'1970-01-01 00:01:00', 2L")
    assert dense_minutes(early).count() == 1444
