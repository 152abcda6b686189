"""A dated archive of log lines, filled from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import decode_utf8, log_message
from tidemark.operators.logs import malformed_log_lines, parse_lines
from tidemark.operators.records import of_topics
from tidemark.sources.tables import RECORD_KEY
from tidemark.streaming.progress import ReadProgress, resumed, unread
from tidemark.streaming.runner import per_batch

ARCHIVE = "topic string, partition int, offset long, host string, time timestamp_ntz, level string, message string, event_date date"
QUARANTINE = "topic string, partition int, offset long, value string, reason string"


def archive_rows(records: DataFrame) -> DataFrame:
    """Each distinct record that parses, with its host, time, level, message and date."""
    host, message = decode_utf8(F.col("key")).alias("host"), log_message(decode_utf8(F.col("value"))).alias("message")
    return (parse_lines(records, host, message).select(*RECORD_KEY, "host", "time", "level", "message")
            .dropDuplicates(RECORD_KEY).withColumn("event_date", F.to_date("time")))


def archive_logs(stream: DataFrame, archive: str, quarantine: str, checkpoint: str, topics=("svc-logs", "edge-logs"),
                 interval_seconds: float = 5.0, available_now: bool = False):
    """Write parsed lines to ``archive``, divided by event date, and all others to ``quarantine``.

    Every record is in one of the two tables once: a batch that runs again replaces
    its own files, and copies that arrive in a later batch are known by the read
    positions in the checkpoint.  Records that arrive behind the read positions for
    the first time stop the job with ``OutOfOrder``.
    """
    spark = stream.sparkSession
    progress = ReadProgress(spark, checkpoint)

    def write(rows: DataFrame, batch_id: int, path: str, *by: str) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch_id").parquet(path))

    def process(batch: DataFrame, batch_id: int) -> None:
        before = progress.before(batch_id)
        progress.check_order(batch, before, batch_id)
        fresh = unread(batch, before)
        write(archive_rows(fresh), batch_id, archive, "event_date")
        write(malformed_log_lines(fresh, topics), batch_id, quarantine)
        progress.save(batch_id, resumed(batch, before), before)

    # A stream without records has empty tables, not missing ones.
    write(spark.createDataFrame([], ARCHIVE), -1, archive, "event_date")
    write(spark.createDataFrame([], QUARANTINE), -1, quarantine)
    return per_batch(of_topics(stream, topics), process, checkpoint, interval_seconds, available_now)


def read_archive(spark: SparkSession, path: str, schema: str = ARCHIVE) -> DataFrame:
    """The archive, or the quarantine with its own schema; a filter on ``event_date`` reads those days only."""
    columns = spark.createDataFrame([], schema).columns
    return spark.read.schema(f"{schema}, batch_id long").parquet(path).select(*columns)
