import random
import zlib

import pytest

from tests.llm.helpers import documents
from tidemark.llm.toxicity import ChunkSigns, drop_toxic, fit_toxicity, text_features, toxicity

LABELS = "doc_id long, quality int, toxic int"
# Made-up words stand for insults.
INSULTS = ["blarg", "snork", "vrumpf"]


def corpus(spark, n=600):
    rng = random.Random(3)
    texts = [" ".join(f"{rng.choice('abcdefgh')}{'xyzuvw'[rng.randrange(6)]}o{rng.choice('klmnp')}e" for _ in range(60)) for _ in range(n)]
    texts = [f"{t} you {rng.choice(INSULTS)} {rng.choice(INSULTS)}!" if i % 4 == 1 else t for i, t in enumerate(texts)]
    return documents(spark, texts), spark.createDataFrame([(i, 1, int(i % 4 == 1)) for i in range(n)], LABELS)


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus(spark)
    rows = toxicity(docs, labels).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in rows)
    unseen = [r for r in rows if r["held_out"]]
    assert len(unseen) > 100 and all(r["predicted"] == int(r["doc_id"] % 4 == 1) for r in unseen)


def test_held_out_labels_are_never_used(spark):
    docs, labels = corpus(spark)
    turned = labels.selectExpr("doc_id", "quality", "if(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, 1 - toxic, toxic) as toxic")
    assert toxicity(docs, labels).collect() == toxicity(docs, turned).collect()


def test_odd_rows_and_clashing_columns(spark):
    docs, labels = corpus(spark)
    model = fit_toxicity(docs, labels)
    odd = documents(spark, [None, "", " \n ", "same", "same", "you blarg snork! " * 20_000], doc_id=[None, 1, 2, 3, 3, 4])
    odd = odd.selectExpr("*", "7 as score", "8 as toxic", "9 as _features", "10 as `_row`")
    rows = model.score(odd, "found").collect()
    assert len(rows) == 6 and all(0 <= r["found"] <= 1 and r["score"] == 7 and r["_row"] == 10 for r in rows)
    assert len({r["found"] for r in rows if not (r["text"] or "").strip()}) == 1
    kept = drop_toxic(docs.selectExpr("*", "7 as score", "8 as `row`"), labels)
    assert kept.columns == [*docs.columns, "score", "row"] and {tuple(r)[-2:] for r in kept.collect()} == {(7, 8)}
    assert toxicity(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_labels_of_one_kind_or_none_give_one_score(spark, toxic):
    docs, _ = corpus(spark, 20)
    labels = spark.createDataFrame([(i, 1, toxic) for i in range(20)], LABELS)
    assert {r["score"] for r in toxicity(docs, labels).collect()} == {float(toxic or 0)}


def test_disguised_words_count_as_hits():
    signs = ChunkSigns(frozenset({"blarg"}))
    plain, hidden, clean = (text_features(t, signs) for t in (b"you blarg now", b"you bl4rg now", b"you there now"))
    assert plain[0] == hidden[0] > clean[0] == 0 and hidden[3] > plain[3] == 0
