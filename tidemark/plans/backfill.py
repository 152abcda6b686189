"""Static recomputations that replace a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.logs import error_counts_backfill, malformed_log_lines
from tidemark.operators.text import word_count_backfill


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def backfill_error_counts(records: DataFrame, target: str, topic: str = "svc-logs") -> DataFrame:
    """Recount ERROR lines per minute over all retained records and replace ``target``."""
    rows = error_counts_backfill(records, topic)
    overwrite(rows, target)
    return rows.sparkSession.read.parquet(target)


def backfill_word_counts(records: DataFrame, target: str, topic: str = "chat-text") -> DataFrame:
    """Word totals over all retained records of the text topic, replacing ``target``."""
    rows = word_count_backfill(records, topic)
    overwrite(rows, target)
    return rows.sparkSession.read.parquet(target)


def quarantine_malformed(records: DataFrame, target: str, topic: str = "svc-logs") -> DataFrame:
    """Write the log records the parser drops, with reasons, to their own table."""
    rows = malformed_log_lines(records, topic)
    overwrite(rows, target)
    return rows.sparkSession.read.parquet(target)
