"""Catch up the exactly-once error counts in bounded rounds.

A large backlog committed in one batch can exceed what a batch may take.  Each
round takes at most ``max_offsets`` offsets per partition, from the stored
offset, and commits counts and offsets in one store version, like one
micro-batch of the streaming job with a rate limit.

A long backlog has thousands of rounds.  One Spark job counts them all, each by itself,
so that a round costs no job of its own, only its commit.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import minute_floor
from tidemark.operators.ledger import read_offsets
from tidemark.operators.logs import ERROR, parse_lines
from tidemark.operators.records import of_topics, partition_bounds
from tidemark.sinks.committed import CommittedCounts, absent_offsets
from tidemark.sinks.transactional import commit_batch
from tidemark.sources.tables import PARTITION_KEY, RECORD_KEY
from tidemark.streaming.jobs import check_ledger


def rate_limited_catch_up(store: CommittedCounts, records: DataFrame, topic: str = "svc-logs",
                          max_offsets: int = 1000) -> DataFrame:
    """Run bounded rounds until every ledger partition of ``topic`` reaches its end.

    Returns the topic's ledger rows after convergence with ``rounds``: how many
    rounds read the partition.  The result table ends equal to reading the
    whole backlog at once.
    """
    if max_offsets <= 0:
        raise ValueError("max_offsets must be positive")
    spark = records.sparkSession
    src = of_topics(records, topic)
    ends = partition_bounds(src)
    check_ledger(store, topic, ends, "fail")
    end_of = {(r.topic, r.partition): r.end_offset for r in ends.collect()}
    version = store.version()
    position = store.positions(version, topic)
    backlog = [(t, p, off, end_of[t, p]) for (t, p), off in sorted(position.items()) if end_of.get((t, p), off) > off]
    # One row per partition. Its size is unknown to Spark, which would else send the records to it.
    bounds = F.broadcast(spark.createDataFrame(backlog, "topic string, partition int, _from long, _end long"))
    unread = (src.join(bounds, PARTITION_KEY)
              .where((F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_end")))
              .withColumn("part", F.expr(f"(`offset` - _from) div {int(max_offsets)} + 1")))
    rounds: dict[tuple[str, int], int] = {}
    if backlog:
        counts = store.stage(parse_lines(unread, "part", level=ERROR)
                             .select(*RECORD_KEY, minute_floor(F.col("time")).alias("log_time"), "part")
                             .dropDuplicates(RECORD_KEY)
                             .groupBy("log_time", "part").agg(F.count(F.lit(1)).alias("log_count"))
                             .select("log_time", "log_count", "part"))
        # What is absent now is known before the first round passes it.
        starts = spark.createDataFrame([r[:3] for r in backlog], "topic string, partition int, offset long")
        absent = absent_offsets(unread.select(*RECORD_KEY).dropDuplicates(RECORD_KEY), starts)
    number = 0
    while plan := [(t, p, position[t, p], min(position[t, p] + max_offsets, end)) for t, p, _, end in backlog if position[t, p] < end]:
        number += 1
        version = commit_batch(store, version, replace(counts, part=number), plan, absent if number == 1 else None)
        for t, p, _, until in plan:
            position[t, p] = until
            rounds[t, p] = number
    if rounds:
        store.fold(1)  # the final result table, whole
    final = read_offsets(store.ledger(version), topic)
    counted = spark.createDataFrame([(t, p, n) for (t, p), n in rounds.items()],
                                    "topic string, partition int, rounds long")
    return (final.join(counted, PARTITION_KEY, "left")
            .select("topic", "partition", "offset", F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds")))
