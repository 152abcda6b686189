import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.helpers import documents
from tidemark.llm import phrases
from tidemark.llm.phrases import collocations


def plain_collocations(rows, longest, min_count, top):
    """The same result by counting every run in memory."""
    runs, n = defaultdict(Counter), Counter()
    for r in rows:
        lang = r["lang"] if r["lang"] is not None else "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                runs[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, count in runs.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:i + m] for p, a in found.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 80 * count[p[i:i + m]]}
        scores = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                scores.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.fixture
def rows(spark):
    chance = random.Random(4)
    words = ["a", "b", "New", "york", "city", "été", "x\x01", "\x00", "of", "the", "São", "ẞ", "long" * 90]
    texts = ["".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(chance.randrange(90))) for _ in range(150)]
    texts += [None, "", " ", "...", *["new york city hall"] * 40, "the same " * 3000]
    return documents(spark, texts, lang=[chance.choice(["en", "fr", None, ""]) for _ in texts])


@pytest.mark.parametrize("coded, part, group", [(2**15, 4_000_000, 10**6), (4, 300, 50), (0, 4_000_000, 100)])
def test_counts_and_scores_are_exact(rows, monkeypatch, coded, part, group):
    # Few coded words, small parts and small groups cut the suffixes in many places.
    monkeypatch.setattr(phrases, "CODED_WORDS", coded)
    monkeypatch.setattr(phrases, "PART_BYTES", part)
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(phrases, "HASHED_RUNS", group // 7)
    found = {tuple(r) for r in collocations(rows, min_count=5, top=40).collect()}
    assert found == plain_collocations(rows.collect(), 4, 5, 40) and len(found) > 100


def test_shorter_runs_and_no_rows(rows):
    assert {tuple(r) for r in collocations(rows, longest=2, min_count=9).collect()} == plain_collocations(rows.collect(), 2, 9, 2000)
    assert collocations(rows.limit(0)).collect() == []
