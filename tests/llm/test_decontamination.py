import random

import numpy as np

from tests.llm.helpers import documents
from tidemark.llm import decontamination
from tidemark.llm.decontamination import SAMPLES_PER_WALK, allowed_edits, benchmark_leaks, best_alignment, drop_leaks, prepare, sampled


def edit(rng, words, n):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 1)
    return words


def plain_distance(a, b):
    """Word edits between a and the nearest part of b."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_alignment_equals_plain_edit_distance():
    rng = random.Random(0)
    for _ in range(60):
        a, b = ([rng.randrange(6) for _ in range(rng.randint(1, n))] for n in (12, 25))
        assert best_alignment(np.array(a), np.array(b))[0] == plain_distance(a, b)


def test_edited_items_are_found_and_others_are_not(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"v{i}" for i in range(800)]
    items = [rng.choices(vocabulary, k=rng.randint(8, 70)) for _ in range(60)]
    texts, expected = [None, "", "v1"], set()
    for i in range(300):
        words = rng.choices(vocabulary, k=rng.randint(0, 400))
        if i % 2:
            k = rng.randrange(len(items))
            planted = edit(rng, items[k], rng.randint(0, 2 * allowed_edits(len(items[k]), 0.15)))
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in planted]
        texts.append(" ".join(words))
        plain = texts[-1].lower().replace(",", "").split()
        expected |= {(i + 3, k) for k, item in enumerate(items) if plain_distance(item, plain) <= allowed_edits(len(item), 0.15)}
    benchmark = spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (900, None), (901, "v1 v2")], "item_id long, text string")
    monkeypatch.setattr(decontamination, "CHARACTERS_PER_PASS", 5000)
    docs = documents(spark, texts)
    rows = benchmark_leaks(docs, benchmark).collect()
    found = {(r["doc_id"], r["item_id"]) for r in rows}
    assert found <= expected and len(found) >= 0.97 * len(expected) and len(rows) == len(found)
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in found}
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert drop_leaks(docs.limit(0), benchmark).count() == 0


def test_long_items_reach_the_recall_beside_many_short_ones():
    rng = random.Random(5)
    texts = [" ".join(f"v{rng.randrange(5000)}" for _ in range(n)) for n in [20] * 400 + [400] * 5]
    short, long = prepare(list(range(405)), texts, 0.15, 0.99)
    assert len(short.ids) == 400 and long.ids == list(range(400, 405))
    tried = np.arange(200) % 5
    edited = np.zeros((200, 400), np.uint64)
    for row, i in zip(edited, tried):
        words = long.words[i].copy()
        words[rng.sample(range(400), 60)] = [rng.randrange(1, 2**63) for _ in range(60)]
        row[:] = words
    walks = range(long.samples.shape[1] // SAMPLES_PER_WALK)
    assert (sampled(edited, long.sizes[tried], walks) == long.samples[tried]).any(axis=1).mean() >= 0.95


def test_a_very_long_item_is_found_beside_short_ones(spark):
    rng = random.Random(4)
    text = lambda n: [f"v{rng.randrange(5000)}" for _ in range(n)]
    long, short = text(3000), text(20)
    texts = [text(500) + edit(rng, long, 30) + text(500), text(50) + short + text(50), text(4000)]
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short)), (2, " ".join(short))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents(spark, map(" ".join, texts)), benchmark).collect()}
    assert found == {(0, 1), (1, 2)}


def test_short_items_are_found_with_the_edits_allowed(spark):
    rng = random.Random(9)
    vocabulary = [f"v{i}" for i in range(60)]
    items = [rng.choices(vocabulary, k=n) for n in range(1, 8) for _ in range(8)]
    texts = [rng.choices(vocabulary, k=rng.randint(0, 60)) for _ in range(60)]
    texts += [["x", *edit(rng, item, len(item) // 7), "x"] for item in items for _ in range(3)]
    expected = {(i, k): d for i, text in enumerate(texts) for k, item in enumerate(items) if (d := plain_distance(item, text)) <= int(0.15 * len(item))}
    docs = documents(spark, map(" ".join, texts))
    benchmark = spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (900, "?!"), (901, "")], "item_id long, text string")
    rows = benchmark_leaks(docs, benchmark).collect()
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in rows}
    assert len(rows) == len(found) and found.items() <= expected.items() and len(found) >= 0.99 * len(expected)
    assert {len(items[k]) for (_, k), edits in found.items() if edits} == {7}
    dropped = {d for d, k in found if len(items[k]) >= 4}
    assert {r["doc_id"] for r in drop_leaks(docs, benchmark).collect()} == set(range(len(texts))) - dropped
