"""Text operators against a plain-Python tokenizer over the same records."""

from collections import Counter

import pytest

from tests import bruteforce as bf
from tidemark.operators import text
from tidemark.operators.sketches import frequent_words_approx
from tidemark.sources.tables import read_records


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _texts(spark, base):
    return read_records(spark, base, ("text_records",))


def test_word_count_backfill(spark, base):
    rows = bf.load(base, "text_records")
    got = {r.word: r.word_count for r in text.word_count_backfill(_texts(spark, base)).collect()}
    assert got == bf.word_totals(rows, "chat-text")


def test_tokenize_positions(spark, base):
    rows = bf.load(base, "text_records")
    want = sorted((r["topic"], r["partition"], r["offset"], i, tok)
                  for r in bf.distinct(rows) for i, tok in enumerate(bf.tokens(bf.decode(r["value"]))))
    got = sorted(tuple(r) for r in text.tokenize(_texts(spark, base)).collect())
    assert got == want


def test_word_count_per_batch(spark, base):
    rows = bf.load(base, "text_records")
    starts = bf.batch_starts(rows, 2.0)
    want = Counter()
    for r in bf.distinct(rows):
        for tok in bf.tokens(bf.decode(r["value"])):
            want[(starts[(r["topic"], r["partition"], r["offset"])], tok)] += 1
    got = {(r.batch_start, r.word): r.word_count
           for r in text.word_count(_texts(spark, base), 2.0, block_size=8).collect()}
    assert got == dict(want)


def test_top_words(spark, base):
    totals = bf.word_totals(bf.load(base, "text_records"), "chat-text")
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r.rank, r.word, r.word_count) for r in text.top_words(_texts(spark, base)).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]


def test_frequent_words_bounds(spark, base):
    totals = bf.word_totals(bf.load(base, "text_records"), "chat-text")
    n = sum(totals.values())
    s, e = 0.001, 0.0002
    got = {r.word: r.est_count for r in frequent_words_approx(_texts(spark, base), "chat-text", s, e).collect()}
    for w, c in totals.items():
        if c >= s * n:
            assert w in got
    for w, est in got.items():
        assert totals[w] >= (s - e) * n
        assert totals[w] - e * n <= est <= totals[w] + e * n


def test_frequent_words_tight_summary(spark, base):
    # A summary far smaller than the vocabulary still keeps the bounds.
    totals = bf.word_totals(bf.load(base, "text_records"), "chat-text")
    n = sum(totals.values())
    s, e = 0.02, 0.01
    got = {r.word: r.est_count for r in frequent_words_approx(_texts(spark, base), "chat-text", s, e).collect()}
    assert {w for w, c in totals.items() if c >= s * n} <= set(got)
    for w, est in got.items():
        assert totals[w] - e * n <= est <= totals[w]


def test_distinct_words_per_hour(spark, base):
    rows = bf.load(base, "text_records")
    hours = {}
    for r in bf.distinct(rows):
        toks = bf.tokens(bf.decode(r["value"]))
        if toks:
            hours.setdefault(r["timestamp"].replace(minute=0, second=0, microsecond=0), set()).update(toks)
    got = {r.hour_start: r.distinct_words for r in text.distinct_words_approx(_texts(spark, base)).collect()}
    assert set(got) == set(hours)
    for h, ws in hours.items():
        assert abs(got[h] - len(ws)) <= 0.05 * len(ws)


def test_word_count_by_key(spark, base):
    rows = bf.load(base, "text_records")
    starts = bf.batch_starts(rows, 2.0)
    want = Counter()
    for r in bf.distinct(rows):
        for tok in bf.tokens(bf.decode(r["value"])):
            want[(starts[(r["topic"], r["partition"], r["offset"])], bf.decode(r["key"]), tok)] += 1
    got = {(r.batch_start, r.user, r.word): r.word_count
           for r in text.word_count_by_key(_texts(spark, base), 2.0, block_size=16).collect()}
    assert got == dict(want)
