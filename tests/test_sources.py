"""Source option builders and the file-stream readers."""

import json
import os

from pyspark.sql import functions as F

from tidemark.sources.kafka import assign_options, subscribe_options
from tidemark.sources.tables import RAW_RECORD_SCHEMA, read_records, stream_records
from tidemark.sources.topics import assign_partitions, subscribe_topics
from tidemark.streaming.runner import per_batch, run_to_end


def test_kafka_options():
    opts = assign_options("b:9092", [("svc-logs", 1, 20), ("svc-logs", 0, 10), ("edge-logs", 3, 0)], 500)
    assert json.loads(opts["assign"]) == {"svc-logs": [0, 1], "edge-logs": [3]}
    assert json.loads(opts["startingOffsets"]) == {"svc-logs": {"1": 20, "0": 10}, "edge-logs": {"3": 0}}
    assert opts["failOnDataLoss"] == "true" and opts["maxOffsetsPerTrigger"] == "500"
    sub = subscribe_options("b:9092", ["a", "b"])
    assert sub["subscribe"] == "a,b" and sub["startingOffsets"] == "earliest"


def test_stream_equals_table(spark, small):
    ck = os.path.join(spark.conf.get("spark.checkpoint.dir"), "stream-equals-table")
    got = []

    def keep(batch, batch_id):
        picked = subscribe_topics(batch, ["svc-logs", "nope"]).select("topic", "partition", "offset")
        got.extend(tuple(r) for r in picked.collect())

    run_to_end(per_batch(stream_records(spark, small), keep, ck, available_now=True))
    want = {tuple(r) for r in subscribe_topics(read_records(spark, small), "svc-logs")
            .select("topic", "partition", "offset").collect()}
    assert set(got) == want
    assert stream_records(spark, small).schema == RAW_RECORD_SCHEMA


def test_assign_partitions(spark, small):
    recs = read_records(spark, small)
    assignment = spark.createDataFrame([("svc-logs", 0, 10**9), ("svc-logs", 1, 0)],
                                       "topic string, partition int, offset long")
    got = assign_partitions(recs, assignment)
    assert got.columns == RAW_RECORD_SCHEMA.fieldNames()
    want = recs.where((F.col("topic") == "svc-logs") & (F.col("partition") == 1)).count()
    assert got.count() == want


def test_ledger_kafka_stream_assigns_stored_offsets(spark, monkeypatch):
    import tempfile

    from tidemark.sinks.committed import CommittedCounts
    from tidemark.sinks.transactional import seed_store
    from tidemark.sources import kafka
    from tidemark.streaming import jobs

    store = CommittedCounts(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ledger = spark.createDataFrame([("svc-logs", 1, 40), ("svc-logs", 0, 7), ("edge-logs", 0, 3)],
                                   "topic string, partition int, offset long")
    seed_store(store, ledger, spark.createDataFrame([], "log_time timestamp_ntz, log_count long"))
    seen = {}
    monkeypatch.setattr(kafka, "kafka_stream", lambda s, opts: seen.update(opts) or "stream")
    assert jobs.ledger_kafka_stream(spark, store, "b:9092", "svc-logs", 1000) == "stream"
    assert json.loads(seen["assign"]) == {"svc-logs": [0, 1]}
    assert json.loads(seen["startingOffsets"]) == {"svc-logs": {"0": 7, "1": 40}}
    assert seen["maxOffsetsPerTrigger"] == "1000"
