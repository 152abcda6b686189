"""Frequent words from a mergeable sketch."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.text import decoded_texts, words


def frequent_words_approx(records: DataFrame, topic: str = "chat-text", share: float = 0.001,
                          error: float = 0.0002) -> DataFrame:
    """Words above ``share`` of all tokens, with counts over-estimated by at most ``error`` of all tokens.

    Each task keeps a frequent-items sketch and the sketches merge, so the
    vocabulary is never shuffled.  A sketch that tracks m items is off by at most
    3.5 / m of all tokens.
    """
    if not 0 < error < share:
        raise ValueError("need 0 < error < share")
    tokens = words(decoded_texts(records, topic))
    # No more words than this can reach the share.
    answers = ceil(1 / (share - error)) + 1
    found = tokens.agg(F.expr(f"approx_top_k(word, {answers}, {max(answers, ceil(3.5 / error))})").alias("top"), F.count("*").alias("n"))
    return (found.select("n", F.inline("top").alias("word", "est_count"))
            .where(F.col("est_count") >= share * F.col("n")).select("word", "est_count"))
