"""Views of ERROR lines for people on call: outages per host and kinds of failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import decode_utf8, epoch_seconds_ntz, log_message
from tidemark.operators.logs import ERROR, parse_lines
from tidemark.operators.records import of_topics
from tidemark.sources.tables import RECORD_KEY

# A run of ASCII letters and digits that contains a digit.  It is tried only where a run
# begins and never backtracks, so a long message costs one pass.
NUMBERED_WORD = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def error_incidents(records: DataFrame, topic: str = "svc-logs", quiet_minutes: float = 10) -> DataFrame:
    """Each host's ERROR lines joined into incidents that more than ``quiet_minutes`` separate.

    Only event time counts, so late lines extend or join incidents.  Lines without a
    key have no host and are left out.  Lines are counted per second first and joined
    within each day; what is sorted over a host's whole history is one row per
    incident and day, so a busy host is no task of its own.
    """
    def runs(rows: DataFrame, *within: str) -> DataFrame:
        own = Window.partitionBy("host", *within).orderBy("started")
        pause = epoch_seconds_ntz(F.col("started")) - epoch_seconds_ntz(F.lag("ended").over(own))
        begins = F.coalesce((pause > quiet_minutes * 60).cast("int"), F.lit(0))
        return (rows.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(own))
                .groupBy("host", *within, "_run")
                .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("error_count").alias("error_count")))

    errors = (parse_lines(of_topics(records, topic).where(F.col("key").isNotNull()), "key", level=ERROR)
              .select(*RECORD_KEY, decode_utf8(F.col("key")).alias("host"), "time").dropDuplicates(RECORD_KEY))
    seconds = (errors.groupBy("host", "time").agg(F.count(F.lit(1)).alias("error_count"))
               .select("host", F.to_date("time").alias("day"), F.col("time").alias("started"), F.col("time").alias("ended"), "error_count"))
    return runs(runs(seconds, "day")).select("host", "started", "ended", "error_count")


def error_patterns(records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """ERROR messages that differ only in numbers and ids, as one pattern each.

    Every word with a digit becomes ``#``.  Gives each pattern's lines, distinct
    hosts and first and last event time.  Counting per pattern and host first keeps a
    very common pattern spread over tasks.
    """
    pattern = F.regexp_replace(log_message(decode_utf8(F.col("value"))), NUMBERED_WORD, "#").alias("pattern")
    errors = (parse_lines(of_topics(records, topic), pattern, "key", level=ERROR)
              .select(*RECORD_KEY, "pattern", decode_utf8(F.col("key")).alias("host"), "time").dropDuplicates(RECORD_KEY))
    by_host = errors.groupBy("pattern", "host").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return by_host.groupBy("pattern").agg(
        F.sum("n").alias("error_count"), F.count("host").alias("hosts"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
