"""What a batch must know of those before it: read positions and arrival times per partition."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.commits import covered_records
from tidemark.operators.sequence import offset_holes
from tidemark.sources.files import SharedFolder
from tidemark.sources.tables import PARTITION_KEY, RAW_RECORD_SCHEMA, RECORD_KEY

STATE = "topic string, partition int, first_offset long, next_offset long, latest long"
ABSENT = "topic string, partition int, from_offset long, until_offset long, batch_id long"
KEPT_STATES = 10


class OutOfOrder(RuntimeError):
    """A record arrived after later ones of its partition had been counted."""


class ReadProgress:
    """First and next offset and latest append time of each partition, stored by batch id.

    It lies inside the stream's checkpoint, so both are kept or lost together.  A batch
    that runs again starts from the same state as the first time.  One row per
    partition passes through the driver; absent offsets are a table.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark, self._files = spark, SharedFolder(spark, f"{checkpoint}/progress")
        self._absent = f"{checkpoint}/absent"
        SharedFolder(spark, self._absent)
        self._published: list[str] = []

    def run(self) -> str:
        """A name for all output under this checkpoint; later checkpoints have greater names."""
        if "run.json" not in self._files.names():
            self._files.publish("run.json", f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        return self._files.read("run.json")

    def before(self, batch_id: int) -> DataFrame:
        """``STATE`` after the last batch before ``batch_id``."""
        done = [int(n[:-5]) for n in self._files.names() if n[:-5].isdigit() and int(n[:-5]) < batch_id]
        rows = json.loads(self._files.read(f"{max(done)}.json")) if done else []
        return self._spark.createDataFrame([tuple(r) for r in rows], STATE)

    def check_order(self, batch: DataFrame, before: DataFrame, batch_id: int) -> None:
        """Raise ``OutOfOrder`` if a record below the read positions is not a copy of one that was read.

        Batches follow the order of offsets, so such a record has no place in them; to
        leave it out would lose it.
        """
        if before.isEmpty():
            return
        passed = batch.select(*RECORD_KEY).join(before, PARTITION_KEY).where(F.col("offset") < F.col("next_offset"))
        absent = self._spark.read.schema(ABSENT).parquet(self._absent).where(F.col("batch_id") < batch_id)
        new = (passed.where(F.col("offset") < F.col("first_offset")).select(*RECORD_KEY)
               .union(covered_records(passed.select(*RECORD_KEY), absent)))
        if found := new.first():
            raise OutOfOrder(f"{found.topic}:{found.partition} offset {found.offset} arrived after later records were counted; "
                             "land files in the order of offsets, or read them in one batch")

    def save(self, batch_id: int, records: DataFrame, before: DataFrame) -> None:
        """Store the state after ``batch_id``, given its records as ``resumed`` returns them."""
        records = records.select(*RECORD_KEY, "timestamp").persist()
        try:
            offset_holes(records.select(*RECORD_KEY).dropDuplicates(RECORD_KEY)).drop("size").write.mode("overwrite").parquet(
                f"{self._absent}/batch_id={batch_id}")
            firsts = {(r.topic, r.partition): r.first_offset for r in before.collect()}
            rows = [(r.topic, r.partition, firsts.get((r.topic, r.partition), r.low), r.high + 1, r.latest) for r in records.groupBy(*PARTITION_KEY).agg(
                F.min("offset").alias("low"), F.max("offset").alias("high"), F.max(F.unix_micros("timestamp")).alias("latest")).collect()]
        finally:
            records.unpersist()
        try:
            self._files.publish(f"{batch_id}.json", json.dumps(rows))
        except FileExistsError:
            return  # the batch ran before, from the same state over the same records
        self._published.append(f"{batch_id}.json")
        if len(self._published) > KEPT_STATES:
            self._files.delete(self._published.pop(0))


def unread(rows: DataFrame, before: DataFrame) -> DataFrame:
    """``rows`` at or above their partition's next offset: late copies of read records go."""
    return (rows.join(before.select(*PARTITION_KEY, "next_offset"), PARTITION_KEY, "left")
            .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset"))


def resumed(batch: DataFrame, before: DataFrame) -> DataFrame:
    """The unread records of a micro-batch, with the last arrival before them.

    Arrival intervals follow the latest append time so far.  One record without key
    and value, at the last offset read, carries it over from the earlier batches.
    """
    last = before.select(*(c.alias(n) if c is not None else F.lit(None).cast(RAW_RECORD_SCHEMA[n].dataType).alias(n) for n, c in {
        "key": None, "value": None, "topic": F.col("topic"), "partition": F.col("partition"), "offset": F.col("next_offset") - 1,
        "timestamp": F.timestamp_micros("latest"), "timestamp_type": None}.items()))
    return unread(batch, before).select(*RAW_RECORD_SCHEMA.fieldNames()).unionByName(last)
