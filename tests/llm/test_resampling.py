import hashlib
import re
from math import floor, log
from zlib import crc32

from pyspark.sql import functions as F

from tests.llm.helpers import documents
from tidemark.llm import resampling
from tidemark.llm.resampling import draw_documents, importance_ranks


def features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [crc32(b" ".join(words[i:i + m])) % 10_000 for m in range(1, longest + 1) for i in range(len(words) - m + 1)]


def plain_ranks(docs, target, longest, percent):
    own, wanted = [0] * 10_000, [0] * 10_000
    for counts, rows in ((own, docs), (wanted, target)):
        for r in rows:
            for b in features(r["text"], longest)[1]:
                counts[b] += 1
    gain = [floor(1000 * log((t + 1) * (sum(own) + 10_000) / ((s + 1) * (sum(wanted) + 10_000)))) for s, t in zip(own, wanted)]
    out, ranked = [], []
    for r in docs:
        n_words, found = features(r["text"], longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{r['doc_id']}".encode()).hexdigest()[:8], 16)
        out.append([r["doc_id"], len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), None])
        ranked += [out[-1]] if n_words >= 20 else []
    ranked.sort(key=lambda r: (-r[3], r[0]))
    for i, r in enumerate(ranked[:percent * len(ranked) // 100], 1):
        r[4] = i
    return sorted(map(tuple, out), key=str)


def texts():
    words = ["Red", "blue", "GREEN", "été", "x9", "don't", "--", "city", "river"]
    return [None, "", "short text", *(" ".join(words[(i * j + j // 3) % len(words)] for j in range(5 + i % 40)) for i in range(400))]


def test_ranks_are_exact(spark, monkeypatch):
    docs, target = documents(spark, texts()).repartition(7), documents(spark, ["green river", "a green city by the river", None])
    for longest, percent, runs in ((1, 10, 128), (2, 50, 5), (1, 100, 3), (1, 0, 4)):
        monkeypatch.setattr(resampling, "RUNS", runs)
        found = sorted((tuple(r) for r in importance_ranks(docs, target, percent, longest=longest).collect()), key=str)
        assert found == plain_ranks(docs.collect(), target.collect(), longest, percent)


def test_repeated_rows_and_missing_ids_get_ranks_of_their_own(spark):
    docs = documents(spark, ["one text of twenty words " * 5] * 60, doc_id=[7] * 40 + [None] * 20)
    ranks = [r["rank"] for r in importance_ranks(docs, docs, percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 31)) and ranks.count(None) == 30


def test_drawn_documents_resemble_the_target(spark):
    plain, wanted = "some words about nothing at all " * 5, "green rivers and blue cities in the sun " * 5
    docs = documents(spark, [plain, wanted] * 300).withColumn("rank", F.lit("kept"))
    drawn = draw_documents(docs, documents(spark, [wanted]), percent=20).collect()
    assert len(drawn) == 120 and sum(r["text"] == wanted for r in drawn) > 100 and drawn[0]["rank"] == "kept"


def test_no_rows(spark):
    none = documents(spark, [])
    assert importance_ranks(none, none).collect() == []
