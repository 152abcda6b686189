"""Plain-Python statements of what the queries return, for comparison.

Row by row and single-threaded, written from the query definitions rather than
from the Spark code: decoding with replacement, a whole-line match, a lenient
calendar and arrival as the running maximum of append times.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

LINE_END = "\n\r\x85\u2028\u2029"
LINE = re.compile(rf"([^{LINE_END}]{{19}})[ \t\n\x0b\f\r]([A-Z]+)[^{LINE_END}]*")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")
EPOCH = dt.datetime(1970, 1, 1)


def load(base, name):
    rows = pq.read_table(f"{base}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def fields(value):
    if value is None:
        return None, None
    m = LINE.fullmatch(value)
    if not m:
        return None, None
    return m.group(1), m.group(2)


def parse_time(value):
    if value is None or len(value) < 19:
        return None
    m = TIME.fullmatch(value[:19])
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    if y == 0 or not 1 <= mo <= 12 or not 1 <= d <= 31 or mi > 59 or s > 59:
        return None
    if h > 24 or (h == 24 and (mi or s)):
        return None
    d = min(d, calendar.monthrange(y, mo)[1])
    return dt.datetime(y, mo, d) + dt.timedelta(hours=h, minutes=mi, seconds=s)


def parsed(rows):
    """(record, time, level) for lines that match and whose time parses."""
    out = []
    for r in distinct(rows):
        v = decode(r["value"])
        _, level = fields(v)
        t = parse_time(v)
        if level is not None and t is not None:
            out.append((r, t, level))
    return out


def minute(t):
    return t.replace(second=0, microsecond=0)


def error_counts(rows, topic):
    c = Counter(minute(t) for r, t, lv in parsed([x for x in rows if x["topic"] == topic]) if lv == "ERROR")
    return dict(c)


def tokens(v):
    if v is None:
        return []
    if v == "":
        return [""]
    parts = v.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def word_totals(rows, topic=None):
    c = Counter()
    for r in distinct(rows):
        if topic is None or r["topic"] == topic:
            c.update(tokens(decode(r["value"])))
    return dict(c)


def batch_starts(rows, interval_seconds):
    """Record key -> batch start (naive UTC) by running-max arrival."""
    step = int(interval_seconds * 1_000_000)
    by_part = defaultdict(list)
    for r in distinct(rows):
        by_part[(r["topic"], r["partition"])].append(r)
    out = {}
    for part, rs in by_part.items():
        rs.sort(key=lambda r: r["offset"])
        hi = None
        for r in rs:
            hi = r["timestamp"] if hi is None or r["timestamp"] > hi else hi
            us = (hi - EPOCH) // dt.timedelta(microseconds=1)
            out[(r["topic"], r["partition"], r["offset"])] = EPOCH + dt.timedelta(microseconds=us - us % step)
    return out


def holes(rows):
    by_part = defaultdict(set)
    for r in rows:
        by_part[(r["topic"], r["partition"])].add(r["offset"])
    out = []
    for (t, p), offs in by_part.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                out.append((t, p, a + 1, b, b - a - 1))
    return sorted(out)
