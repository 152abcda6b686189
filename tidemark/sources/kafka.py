"""Option sets for Spark's Kafka source.

Production deployments read topics with ``spark.readStream.format("kafka")``.
These helpers render the options for subscribing to topics, assigning
partitions at explicit offsets and rate limiting, from ledger rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The offset that stands for a partition's first retained record.
EARLIEST = -2


def subscribe_options(bootstrap: str, topics: list[str], starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> dict[str, str]:
    """Options that read every partition of ``topics`` from ``starting``.

    ``min_partitions`` splits large topic partitions into more Spark tasks,
    so a hot partition does not become one long task.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def assign_options(bootstrap: str, positions: list[tuple[str, int, int]],
                   max_offsets_per_trigger: int | None = None,
                   min_partitions: int | None = None) -> dict[str, str]:
    """Options that read only the given partitions, each from its offset inclusive.

    ``positions`` holds one (topic, partition, offset) per partition, as read
    from the offset ledger: one row per partition, never per record.
    """
    assign: dict[str, list[int]] = {}
    starting: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        assign.setdefault(topic, []).append(int(partition))
        starting.setdefault(topic, {})[str(int(partition))] = int(offset)
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "assign": json.dumps({t: sorted(p) for t, p in assign.items()}),
        "startingOffsets": json.dumps(starting),
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Raw records from Kafka with the library's record columns."""
    reader = spark.readStream.format("kafka")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        F.col("timestampType").alias("timestamp_type"))
