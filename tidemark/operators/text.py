"""Text operators: tokens and word counts over the text topic.

Tokens come from ``split`` on single spaces with Java-style trailing-token
removal (see ``tidemark.functions.tokens``).  Word counting is one
``groupBy(word)``: partial aggregation turns each task's tokens into its local
vocabulary before the shuffle, so a frequent word is never a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import decode_utf8, floor_timestamp, tokens
from tidemark.operators.records import distinct_records, of_topics
from tidemark.operators.sequence import DEFAULT_BLOCK_SIZE, with_batch_start
from tidemark.session import stored
from tidemark.sources.tables import RECORD_KEY


def decoded_texts(records: DataFrame, topic: str | None = None, *extra) -> DataFrame:
    src = of_topics(records, topic) if topic is not None else records
    return (distinct_records(src, "value", *extra)
            .withColumn("value", decode_utf8(F.col("value"))))


def tokenize(records: DataFrame) -> DataFrame:
    """One row per token of each distinct record, with its 0-based position."""
    return (decoded_texts(records)
            .select(*RECORD_KEY, F.posexplode(tokens(F.col("value"))).alias("position", "token"))
            .withColumn("position", F.col("position").cast("int")))


def words(texts: DataFrame, *keep) -> DataFrame:
    """Explode decoded ``value`` into one ``word`` row per token."""
    return texts.select(*keep, F.explode(tokens(F.col("value"))).alias("word"))


def count_words(word_rows: DataFrame, *by) -> DataFrame:
    return word_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("word_count"))


def word_count_backfill(records: DataFrame, topic: str = "chat-text") -> DataFrame:
    """Word totals over every distinct record of the topic."""
    return count_words(words(decoded_texts(records, topic)))


def batch_word_count(batch: DataFrame) -> DataFrame:
    """Word counts of one micro-batch of distinct records."""
    return count_words(words(batch.withColumn("value", decode_utf8(F.col("value")))))


def word_count(records: DataFrame, interval_seconds: float = 2.0, topic: str | None = None,
               block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Word counts per batch; nothing carries between batches.

    Batches are assigned on the narrow (key, timestamp) rows and joined back to
    the texts, so the long values are shuffled once.
    """
    src = of_topics(records, topic) if topic is not None else records
    batches = with_batch_start(distinct_records(src, "timestamp"), interval_seconds, block_size, raw=src) \
        .select(*RECORD_KEY, "batch_start")
    texts = decoded_texts(src)
    return count_words(words(texts.join(batches, RECORD_KEY), "batch_start"), "batch_start")


def word_count_by_key(records: DataFrame, interval_seconds: float = 2.0, topic: str = "chat-text",
                      block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Word counts per batch and message key (the sending user); a null key is its own user."""
    src = of_topics(records, topic)
    batches = with_batch_start(distinct_records(src, "timestamp"), interval_seconds, block_size, raw=src) \
        .select(*RECORD_KEY, "batch_start")
    texts = decoded_texts(src, None, "key").withColumn("user", decode_utf8(F.col("key")))
    return count_words(words(texts.join(batches, RECORD_KEY), "batch_start", "user"), "batch_start", "user")


def top_words(records: DataFrame, topic: str = "chat-text", k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    top = word_count_backfill(records, topic).orderBy(F.desc("word_count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("word_count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "word_count")


def trending_words(records: DataFrame, topic: str = "chat-text", k: int = 20) -> DataFrame:
    """Per UTC day, the ``k`` words whose share of all tokens rose most against the day before.

    Days without tokens, and those after them, have no rows.  Within a day all rises
    have the same denominator, so they are ranked by exact whole numbers; ties go by
    word in code-point order.
    """
    micros, day_micros = F.unix_micros("timestamp"), F.lit(86_400_000_000)
    day = F.date_from_unix_date(((micros - F.pmod(micros, day_micros)) / day_micros).cast("int"))
    counts = stored(count_words(words(decoded_texts(records, topic, "timestamp"), day.alias("day")), "day"), "daily-words")
    totals = counts.groupBy("day").agg(F.sum("word_count").cast("decimal(18,0)").alias("total"))
    days = totals.join(totals.select(F.date_add("day", 1).alias("day"), F.col("total").alias("total_before")), "day")
    zero = F.lit(0).cast("long")
    both = (counts.select("day", "word", "word_count", zero.alias("before"))
            .union(counts.select(F.date_add("day", 1), "word", zero, "word_count"))
            .groupBy("day", "word").agg(F.sum("word_count").alias("word_count"), F.sum("before").alias("before")))
    gain = (F.col("word_count").cast("decimal(18,0)") * F.col("total_before") - F.col("before").cast("decimal(18,0)") * F.col("total"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), F.asc("word")))
    return (both.join(days, "day").withColumn("gain", gain).where("gain > 0").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "word", "word_count",
                    (F.col("gain").cast("double") / F.col("total").cast("double") / F.col("total_before").cast("double")).alias("rise")))


def distinct_words_approx(records: DataFrame, topic: str = "chat-text", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct words per hour of arrival (HyperLogLog++ sketches).

    Each task keeps one fixed-size sketch per hour and the sketches merge after
    the shuffle; the vocabulary itself is never shuffled.
    """
    texts = decoded_texts(records, topic, "timestamp")
    return (words(texts, floor_timestamp(F.col("timestamp"), 3600).alias("hour_start"))
            .groupBy("hour_start")
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")))
