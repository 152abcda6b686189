import random
from collections import defaultdict

import pytest

from tests.llm.helpers import documents
from tidemark.llm.passage_graph import drop_repeated_passages
from tidemark.llm.suffix_dedup import repeated_passages


def corpus(seed):
    """Made-up texts with planted passages, copies, near copies and loops, in no order of their ids."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(4000)}"
    text = lambda n: [word() for _ in range(n)]
    planted = [text(n) for n in (49, 50, 51, 60, 75, 130, 400)]
    texts = [None, "", "one", " ".join(["loop"] * 300), " ".join(["loop"] * 120), " ".join(["a", "b"] * 100)]
    for _ in range(40):
        own = text(rng.randint(0, 200))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(own))
            own[at:at] = rng.choice(planted)
        texts.append(rng.choice([" ", "\n", "  \t"]).join(own))
    for i in (10, 11, 12):
        near = texts[i].split()
        near[len(near) // 2:len(near) // 2 + 1] = ["changed"]
        texts += [texts[i], " ".join(near)]
    ids = rng.sample(range(500), len(texts))
    return texts, ids


def removed_by_brute_force(texts, ids, size=50):
    words = [(t or "").split() for t in texts]
    first = {}
    for d, w in zip(ids, words):
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            first[key] = min(first.get(key, d), d)
    out = {}
    for d, w in zip(ids, words):
        gone = set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i:i + size])] < d:
                gone.update(range(i, i + size))
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_removed_passages_equal_brute_force(spark, seed):
    texts, ids = corpus(seed)
    rows = drop_repeated_passages(documents(spark, texts, doc_id=ids)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == removed_by_brute_force(texts, ids)
    assert len(rows) == len(texts)


@pytest.fixture
def many_tasks(spark):
    """Deal even small tables over many tasks."""
    settings = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_passage_in_every_text_is_found_across_tasks(spark, many_tasks):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = text(60)
    texts = [f"{text(40)} {passage} {text(40)}" for _ in range(150)] + [text(140) for _ in range(20)]
    rows = repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in rows} == {i: [(40, 100)] for i in range(150)}
    removed = {r["doc_id"]: r["n_removed"] for r in drop_repeated_passages(documents(spark, texts)).collect()}
    assert removed == {i: 60 if 0 < i < 150 else 0 for i in range(170)}


def test_pairs_of_texts_are_found_across_tasks(spark, many_tasks):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = [text(50) for _ in range(60)]
    texts = [f"{text(30)} {shared[i % 60]} {text(30)}" for i in range(120)]
    rows = repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in rows} == {i: [(30, 80)] for i in range(120)}


@pytest.mark.parametrize("seed", range(3))
def test_shared_passages_are_found_and_others_are_not(spark, seed):
    texts, ids = corpus(seed)
    words = {d: (t or "").split() for d, t in zip(ids, texts)}
    holders = defaultdict(set)
    for d, w in words.items():
        for i in range(len(w) - 49):
            holders[tuple(w[i:i + 50])].add(d)
    expected = {}
    for d, w in words.items():
        covered = {j for i in range(len(w) - 49) if len(holders[tuple(w[i:i + 50])]) > 1 for j in range(i, i + 50)}
        if covered:
            expected[d] = covered
    rows = repeated_passages(documents(spark, texts, doc_id=ids)).collect()
    found = {r["doc_id"]: {j for s in r["spans"] for j in range(s["start"], s["end"])} for r in rows}
    assert found == expected
    assert all(r["n_repeated"] == len(found[r["doc_id"]]) and r["other_doc_id"] != r["doc_id"] for r in rows)


def test_a_passage_is_found_whose_parts_are_frequent_in_other_texts(spark):
    rng = random.Random(10)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    texts = []
    for _ in range(40):
        left, middle, right = text(12), text(37), text(12)
        texts += [f"{text(5)} {left} {middle} {right} {text(5)}" for _ in range(2)]
        texts += [f"{text(5)} {part} {text(5)}" for part in (f"{left} {middle}", f"{middle} {right}") for _ in range(20)]
    rows = repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in rows} == {i + k: [(5, 66)] for i in range(0, len(texts), 42) for k in (0, 1)}


def test_rows_without_ids_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = documents(spark, [text, text, text, None], doc_id=[4, 4, None, 5])
    assert {r["n_removed"] for r in drop_repeated_passages(docs).collect()} == {0}
    assert repeated_passages(docs).count() == 0
    assert drop_repeated_passages(docs.limit(0)).count() == 0
    assert repeated_passages(docs.limit(0)).count() == 0
