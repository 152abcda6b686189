"""Random strings through the tokenizer and the log-line parser, against plain Python.

All inputs here, including the corrupted byte strings, are made up for the test.
"""

import random

from pyspark.sql import functions as F

from tests import bruteforce as bf
from tidemark.functions import log_level, log_time_text, parse_log_time, tokens

TEXT_ALPHABET = ["a", "B", " ", " ", "  ", "\t", "\n", "\u00e9", "e\u0301", "\u00a0", "\u200b", ",", "\U0001f600", ""]
LINE_PARTS = ["2024-01-31 23:59:59", "2023-02-29 24:00:00", "0000-01-01 00:00:00", "2024-13-01 10:00:00",
              "2024-01-01 10:00:60", "2024-1-01 10:00:00", "2024-02-30 12:30:00", "2026-03-08 02:30:15"]
SEPARATORS = [" ", "\t", "\x0b", "\f", "\r", "\n", "  ", "", "\u00a0", "T"]
LEVELS = ["ERROR", "ERRORS", "ERROR:", "Error", "error", "INFO", "W", "", "\u00c9RROR"]
RESTS = ["", " disk full", " x\n", " x\r\n", "\u2028y", " at\n y", "\u0085", " ok \u00e9", "x"]


def _texts(n, rnd):
    return ["".join(rnd.choice(TEXT_ALPHABET) for _ in range(rnd.randint(0, 8))) for _ in range(n)]


def _lines(n, rnd):
    out = []
    for _ in range(n):
        head = rnd.choice(LINE_PARTS)
        if rnd.random() < 0.2:
            i = rnd.randrange(len(head))
            head = head[:i] + rnd.choice("0123456789 -:x") + head[i + 1:]
        out.append(head + rnd.choice(SEPARATORS) + rnd.choice(LEVELS) + rnd.choice(RESTS))
    return out


def test_tokens_match_python(spark):
    values = _texts(3000, random.Random(11))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", tokens(F.col("v")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == bf.tokens(v), repr(v)


def test_log_lines_match_python(spark):
    values = _lines(4000, random.Random(5))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", F.nullif(log_level(F.col("v")), F.lit("")).alias("level"),
                     log_time_text(F.col("v")).alias("text"), parse_log_time(F.col("v")).alias("time")).collect()
    for r in rows:
        v = values[r.i]
        text, level = bf.fields(v)
        assert (r.text, r.level) == (text, level), repr(v)
        assert r.time == bf.parse_time(v), repr(v)


def test_utf8_repair_matches_python(spark):
    from tidemark.functions import decode_utf8
    rnd = random.Random(3)
    pieces = [b"a", b" ", b"\xc3\xa9", b"\xe2\x82\xac", b"\xf0\x9f\x98\x80", b"\xff", b"\xc3", b"\xe2\x82",
              b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80", b"\x80", b"\xef\xbb\xbf"]
    values = [b"".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 6))) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, b binary")
    got = {r.i: r.s for r in df.select("i", decode_utf8(F.col("b")).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == v.decode("utf-8", "replace"), v
