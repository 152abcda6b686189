"""Topic subscription and partition assignment over record streams or tables.

With Kafka these are source options (``subscribe``, ``assign`` and
``startingOffsets``, see ``tidemark.sources.kafka``).  Over record tables or
file streams they are a topic filter and a join to the assignment, which has
one row per partition and is broadcast by Spark's size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import PARTITION_KEY, RAW_RECORD_SCHEMA


def subscribe_topics(records: DataFrame, topics) -> DataFrame:
    """Every record of every partition of the named topics (exact names).

    Partitions that appear later are included: nothing lists partitions ahead.
    """
    if isinstance(topics, str):
        topics = [topics]
    return records.where(F.col("topic").isin(list(topics)))


def assign_partitions(records: DataFrame, assignment: DataFrame) -> DataFrame:
    """Records of the assigned partitions only, each from its start offset inclusive.

    ``assignment`` holds (topic, partition, offset) rows, for example the
    offset ledger; ``start_offset`` may be used instead of ``offset``.
    """
    start = "start_offset" if "start_offset" in assignment.columns else "offset"
    starts = assignment.select(*PARTITION_KEY, F.col(start).alias("_start"))
    return (records.join(starts, PARTITION_KEY)
            .where(F.col("offset") >= F.col("_start"))
            .select(*RAW_RECORD_SCHEMA.fieldNames()))
