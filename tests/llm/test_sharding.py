import random

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import documents
from tidemark.llm.sharding import jump_hash, shard_documents, shard_of


def published_jump_hash(key, shards):
    key, shard, ahead = key % 2**64, -1, 0
    while ahead < shards:
        shard, key = ahead, (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (float(2**31) / float((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 24, 33, 1500])
def test_shards_are_those_of_the_published_function(spark, shards):
    chance = random.Random(1)
    keys = [0, 1, -1, 2**63 - 1, -2**63, *(chance.randrange(-2**63, 2**63) for _ in range(300))]
    found = spark.createDataFrame([(k,) for k in keys], "key long").select("key", jump_hash(F.col("key"), shards)).collect()
    assert [v for _, v in found] == [published_jump_hash(k, shards) for k, _ in found]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(shard_of(24, "id").alias("old"), shard_of(25, "id").alias("new"))
    moved = rows.filter("old != new")
    assert [r["new"] for r in moved.select("new").distinct().collect()] == [24]
    assert 20_000 / 25 * 0.8 < moved.count() < 20_000 / 25 * 1.2
    sizes = [r["count"] for r in rows.groupBy("old").count().collect()]
    assert len(sizes) == 24 and max(sizes) < 1.2 * min(sizes)


def test_rows_come_back_whole_with_gapless_slots(spark):
    texts = [None, "", "a", "a", "é" * 5000, *(f"text {i}" for i in range(200))]
    # A third of the rows lacks an id; two columns have names that the operator uses.
    docs = documents(spark, texts, doc_id=[None if i % 3 == 0 else i for i in range(len(texts))]).withColumns({"file": F.lit("x"), "slot": F.lit("old")})
    rows = shard_documents(docs.repartition(5), 6).collect()
    assert sorted((str(r["doc_id"]), str(r["text"]), r["file"]) for r in rows) == sorted((str(r["doc_id"]), str(r["text"]), "x") for r in docs.collect())
    for shard in {r["shard"] for r in rows}:
        mine = [r["slot"] for r in rows if r["shard"] == shard]
        assert sorted(mine) == list(range(len(mine)))
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
    assert shard_documents(docs.limit(0), 6).collect() == []
