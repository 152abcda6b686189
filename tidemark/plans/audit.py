"""Reconciliation of stored results with recounts from retained records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.commits import covered_records, group_coverage
from tidemark.operators.logs import count_by_minute, error_counts_backfill, error_minutes
from tidemark.operators.sequence import DEFAULT_BLOCK_SIZE


def audit_error_counts(stored: DataFrame, records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """Minutes where the stored count differs from a recount; difference = stored - recounted."""
    recount = error_counts_backfill(records, topic)
    return (stored.select("log_time", F.col("log_count").alias("s"))
            .join(recount.select("log_time", F.col("log_count").alias("r")), "log_time", "full")
            .select("log_time", F.coalesce("s", F.lit(0)).cast("long").alias("stored"),
                    F.coalesce("r", F.lit(0)).cast("long").alias("recounted"))
            .where(F.col("stored") != F.col("recounted"))
            .withColumn("difference", F.col("stored") - F.col("recounted")))


def error_counts_for_ranges(records: DataFrame, commits: DataFrame, group: str = "ops-tail",
                            block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """ERROR lines per minute over the offset ranges a consumer group committed.

    Overlapping and repeated commits are merged into disjoint intervals first,
    so a record inside several ranges counts once.
    """
    errors = error_minutes(records)
    covered = covered_records(errors, group_coverage(commits, group, block_size), block_size)
    return count_by_minute(covered)
