"""Incidents, message patterns and the archive of log lines, against a plain-Python reading."""

import re
import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest

from tests import bruteforce as bf
from tests.landing import land
from tidemark.operators.errors import error_incidents, error_patterns
from tidemark.sources.tables import read_records, stream_folder
from tidemark.streaming import archive
from tidemark.streaming.runner import run_to_end


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _errors(base):
    rows = [r for r in bf.load(base, "log_records") if r["topic"] == "svc-logs"]
    return [(r, t) for r, t, level in bf.parsed(rows) if level == "ERROR"]


def test_incidents(spark, base):
    times = defaultdict(list)
    for r, t in _errors(base):
        if r["key"] is not None:
            times[bf.decode(r["key"])].append(t)
    want = []
    for host, ts in times.items():
        for t in sorted(ts):
            if want and want[-1][0] == host and t - want[-1][2] <= timedelta(minutes=10):
                want[-1][2:] = [t, want[-1][3] + 1]
            else:
                want.append([host, t, t, 1])
    got = error_incidents(read_records(spark, base, ("log_records",))).collect()
    assert sorted(map(list, got)) == sorted(want)


def test_an_incident_goes_on_over_midnight(spark):
    times = ["2026-03-06 23:55:00", "2026-03-07 00:05:00", "2026-03-07 00:15:01"]
    rows = [(b"h", f"{t} ERROR x".encode(), "svc-logs", 0, i) for i, t in enumerate(times)]
    got = error_incidents(spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")).collect()
    assert sorted((str(r.started), str(r.ended), r.error_count) for r in got) == [(times[0], times[1], 2), (times[2], times[2], 1)]


def test_patterns(spark, base):
    found = defaultdict(list)
    for r, t in _errors(base):
        message = bf.decode(r["value"])[25:]
        plain = re.sub("[A-Za-z0-9]+", lambda m: "#" if re.search("[0-9]", m[0]) else m[0], message)
        found[plain].append((t, bf.decode(r["key"])))
    want = {p: (len(x), len({h for _, h in x} - {None}), min(t for t, _ in x), max(t for t, _ in x))
            for p, x in found.items()}
    got = {r.pattern: tuple(r)[1:] for r in error_patterns(read_records(spark, base, ("log_records",))).collect()}
    assert got == want


def test_archive_and_quarantine_hold_each_record_once(spark, base):
    records = read_records(spark, base, ("log_records",))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, paths = f"{work}/landing", [f"{work}/{x}" for x in ("archive", "quarantine", "checkpoint")]
    middle = 20
    for i, part in enumerate((records.where(f"offset <= {middle}"), records.where(f"offset >= {middle}"))):
        land(part, landing, i)  # the records at the cut come twice
        run_to_end(archive.archive_logs(stream_folder(spark, landing), *paths, available_now=True))
    got = archive.read_archive(spark, paths[0]).collect()
    rows = bf.load(base, "log_records")
    want = {(r["topic"], r["partition"], r["offset"], bf.decode(r["key"]), t, level, bf.decode(r["value"])[20 + len(level):], t.date())
            for r, t, level in bf.parsed(rows)}
    assert set(map(tuple, got)) == want and len(got) == len(want)
    rest = archive.read_archive(spark, paths[1], archive.QUARANTINE).collect()
    assert len(rest) == len(bf.distinct(rows)) - len(want)


def test_archive_of_an_empty_stream_is_empty(spark, small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(read_records(spark, small, ("log_records",)).limit(0), f"{work}/landing", 0)
    run_to_end(archive.archive_logs(stream_folder(spark, f"{work}/landing"), f"{work}/a", f"{work}/q", f"{work}/c", available_now=True))
    assert archive.read_archive(spark, f"{work}/a").count() == 0
