"""The offset ledger and result table in a SQL database, read with Spark's JDBC source.

A deployment that keeps the ledger in a database reads it like this; the topic
predicate of ``read_offsets`` is pushed into the database query.  Declare
``topic`` as VARCHAR so the pushed-down comparison is a plain string compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_ledger(spark: SparkSession, url: str, table: str = "kafka_offset",
                properties: dict | None = None, topic: str | None = None) -> DataFrame:
    """Ledger rows (topic, partition, offset), optionally of one topic only."""
    df = spark.read.jdbc(url, table, properties=properties or {}).select(
        "topic", F.col("partition").cast("int"), F.col("offset").cast("long"))
    return df.where(F.col("topic") == topic) if topic is not None else df
