"""Log-line operators: parse lines into (time, level) and count ERROR lines.

Parsing is a handful of built-in expressions evaluated per row before any
shuffle; only the narrow parsed columns reach de-duplication and aggregation.
Event times are zone-less (TIMESTAMP_NTZ), so no result depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    decode_utf8, epoch_seconds_ntz, log_level, log_time_parses, minute_floor, parse_log_time as time_of,
    window_floor,
)
from tidemark.operators.records import of_topics
from tidemark.operators.sequence import DEFAULT_BLOCK_SIZE, with_batch_start
from tidemark.session import stored
from tidemark.sources.tables import RECORD_KEY

ERROR = "ERROR"


def _error_minute(value: Column) -> Column:
    """The minute of an ERROR line whose time parses, else null; the time is built only then."""
    return F.when((log_level(value) == ERROR) & log_time_parses(value), minute_floor(time_of(value)))


def extract_log_fields(records: DataFrame) -> DataFrame:
    """Whole-line match of each record's value: its time text and level.

    Values that do not match, and null values, give null time_text and level.
    """
    value = decode_utf8(F.col("value"))
    lvl = F.nullif(log_level(value), F.lit(""))
    return (records.select(*RECORD_KEY,
                           F.when(lvl.isNotNull(), F.substring(value, 1, 19)).alias("time_text"),
                           lvl.alias("level"))
            .dropDuplicates(RECORD_KEY))


def parse_log_time(records: DataFrame) -> DataFrame:
    """The first 19 characters of each value parsed as a zone-less time, else null."""
    return (records.select(*RECORD_KEY, time_of(decode_utf8(F.col("value"))).alias("time"))
            .dropDuplicates(RECORD_KEY))


def parse_lines(records: DataFrame, *extra, level: str | None = None, with_level: bool = True) -> DataFrame:
    """Rows of parsed lines (copies still present) plus extra columns.

    The filter uses only the level match and the cheap time-text test, so the
    time is built once, in the projection after the filter.  With ``level``
    given, only lines of that level are kept.  ``with_level=False`` leaves the
    level out, saving the second regex evaluation when no level is given.
    """
    value = decode_utf8(F.col("value"))
    lvl = log_level(value)
    keep = (lvl == F.lit(level)) if level is not None else (lvl != "")
    cols = [*RECORD_KEY, *extra, time_of(decode_utf8(F.col("value"))).alias("time")]
    if with_level:
        cols.append((F.lit(level) if level is not None else log_level(decode_utf8(F.col("value"))))
                    .alias("level"))
    return records.where(keep & log_time_parses(value)).select(*cols)


def parse_logs(records: DataFrame) -> DataFrame:
    """(time, level) per record whose line matches and whose time parses.

    Lines that do not match the layout or whose time does not parse are
    dropped silently; see ``malformed_log_lines`` for the quarantine.
    """
    return parse_lines(records).select(*RECORD_KEY, "time", "level").dropDuplicates(RECORD_KEY)


def filter_level(parsed: DataFrame, level: str = ERROR) -> DataFrame:
    """Parsed rows whose level equals ``level`` exactly (case-sensitive)."""
    return parsed.where(F.col("level") == F.lit(level))


def minute_bucket(parsed: DataFrame) -> DataFrame:
    """Each parsed time floored to its minute, zone-less."""
    return parsed.select(*RECORD_KEY, minute_floor(F.col("time")).alias("log_time"))


def error_minutes(records: DataFrame, topic: str | None = None, *extra) -> DataFrame:
    """Distinct ERROR records of a topic with their minute (and extra columns)."""
    src = of_topics(records, topic) if topic is not None else records
    return (parse_lines(src, *extra, level=ERROR)
            .select(*RECORD_KEY, *extra, minute_floor(F.col("time")).alias("log_time"))
            .dropDuplicates(RECORD_KEY))


def count_by_minute(error_rows: DataFrame) -> DataFrame:
    return error_rows.groupBy("log_time").agg(F.count(F.lit(1)).alias("log_count"))


def error_counts_backfill(records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """ERROR lines per event-time minute over every retained record of a topic."""
    return count_by_minute(error_minutes(records, topic))


def errors_per_minute(records: DataFrame, topic: str = "svc-logs", interval_seconds: float = 5.0,
                      block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """ERROR lines per (batch, event-time minute); a late line counts in the batch reading it.

    Batches come from every record of the topic (malformed ones included),
    since a batch's range does not depend on what the parser keeps.
    """
    src = of_topics(records, topic)
    flagged = src.select(*RECORD_KEY, "timestamp", _error_minute(decode_utf8(F.col("value"))).alias("log_time"))
    batched = with_batch_start(flagged.dropDuplicates(RECORD_KEY), interval_seconds, block_size, raw=src)
    return (batched.where(F.col("log_time").isNotNull())
            .groupBy("batch_start", "log_time").agg(F.count(F.lit(1)).alias("log_count")))


def reopened_minutes(records: DataFrame, topic: str = "svc-logs", interval_seconds: float = 5.0,
                     block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Minutes whose ERROR lines arrived in more than one batch: late data reopening a minute.

    One row per such minute: the first and last batch that counted it, how
    many batches did, the total count, and ``late_count``, the lines counted
    after its first batch (what a reader of only the first report missed).
    """
    per_batch = errors_per_minute(records, topic, interval_seconds, block_size)
    first = F.min("batch_start")
    return (per_batch.groupBy("log_time")
            .agg(first.alias("first_batch"), F.max("batch_start").alias("last_batch"),
                 F.count(F.lit(1)).alias("batches"), F.sum("log_count").alias("log_count"),
                 F.min_by("log_count", "batch_start").alias("_first_count"))
            .where(F.col("batches") > 1)
            .select("log_time", "first_batch", "last_batch", "batches", "log_count",
                    (F.col("log_count") - F.col("_first_count")).alias("late_count")))


def batch_errors_per_minute(batch: DataFrame) -> DataFrame:
    """ERROR lines per minute of one micro-batch of (already distinct) records."""
    return count_by_minute(error_minutes(batch))


def error_minute_or_null(records: DataFrame) -> DataFrame:
    """Per row: record key and the minute of its line if it is a parsed ERROR line, else null.

    Narrow rows for de-duplication and offset ranges, computed before any shuffle.
    """
    return records.select(*RECORD_KEY, _error_minute(decode_utf8(F.col("value"))).alias("log_time"))


def count_error_minutes(narrow: DataFrame) -> DataFrame:
    """Counts per minute of distinct narrow rows from ``error_minute_or_null``."""
    return count_by_minute(narrow.where(F.col("log_time").isNotNull()))


def level_counts_per_minute(records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """Parsed lines per (minute, level), for every level."""
    parsed = (parse_lines(of_topics(records, topic))
              .select(*RECORD_KEY, minute_floor(F.col("time")).alias("log_time"), "level")
              .dropDuplicates(RECORD_KEY))
    return parsed.groupBy("log_time", "level").agg(F.count(F.lit(1)).alias("log_count"))


def errors_per_minute_by_key(records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """ERROR lines per (sending host, minute); a null key is its own host.

    A hot host is handled by partial aggregation before the shuffle.
    """
    rows = error_minutes(records, topic, "key")
    return (rows.groupBy(decode_utf8(F.col("key")).alias("host"), "log_time")
            .agg(F.count(F.lit(1)).alias("log_count")))


def top_error_keys(records: DataFrame, topic: str = "svc-logs", k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most ERROR lines; ties by host in code-point order."""
    per_host = (error_minutes(records, topic, "key")
                .where(F.col("key").isNotNull())
                .groupBy(decode_utf8(F.col("key")).alias("host"))
                .agg(F.count(F.lit(1)).alias("error_count")))
    top = per_host.orderBy(F.desc("error_count"), F.asc("host")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("error_count"), F.asc("host")))
    return top.select(rank.cast("int").alias("rank"), "host", "error_count")


def errors_per_window(records: DataFrame, topic: str = "svc-logs", minutes: int = 60) -> DataFrame:
    """ERROR lines per tumbling window of ``minutes``, aligned to midnight, zone-less."""
    src = of_topics(records, topic)
    rows = (parse_lines(src, level=ERROR)
            .select(*RECORD_KEY, window_floor(F.col("time"), minutes).alias("window_start"))
            .dropDuplicates(RECORD_KEY))
    return rows.groupBy("window_start").agg(F.count(F.lit(1)).alias("log_count"))


def error_counts_by_key_window(records: DataFrame, topic: str = "svc-logs", minutes: int = 60) -> DataFrame:
    """ERROR lines per sending host and tumbling window of ``minutes``, aligned to midnight.

    Ranks hosts per hour without minute-level rows; a null key is its own host.
    """
    rows = (parse_lines(of_topics(records, topic), "key", level=ERROR)
            .select(*RECORD_KEY, "key", window_floor(F.col("time"), minutes).alias("window_start"))
            .dropDuplicates(RECORD_KEY))
    return (rows.groupBy(decode_utf8(F.col("key")).alias("host"), "window_start")
            .agg(F.count(F.lit(1)).alias("log_count")))


def error_counts_by_topic_hour(records: DataFrame) -> DataFrame:
    """ERROR lines per log topic and event-time hour, for dashboards without minute detail."""
    rows = (parse_lines(records, level=ERROR)
            .select(*RECORD_KEY, window_floor(F.col("time"), 60).alias("hour_start"))
            .dropDuplicates(RECORD_KEY))
    return rows.groupBy("topic", "hour_start").agg(F.count(F.lit(1)).alias("log_count"))


def minutes_after(first: Column, minutes: Column) -> Column:
    """``first`` plus a number of minutes of any size; an interval's own minutes are 32-bit."""
    return first + F.make_dt_interval((minutes / 1440).cast("int"), F.lit(0), (minutes % 1440).cast("int"), F.lit(0))


def dense_minutes(counts: DataFrame) -> DataFrame:
    """Per-minute counts with zero rows for quiet minutes between the first and last.

    The counts are aggregated once, into a table that gives the bounds and joins
    the grid.  The grid is generated in parallel with ``range``; only its two
    bounds reach the driver.
    """
    spark, counts = counts.sparkSession, stored(counts, "error-minutes")
    # Minutes since 1970 as numbers: Python has no dates beyond the year 9999.
    minute = F.floor(epoch_seconds_ntz(F.col("log_time")) / 60).cast("long")
    first, last = counts.agg(F.min(minute), F.max(minute)).first()
    if first is None:
        return counts.limit(0)
    # A text literal cast to TIMESTAMP_NTZ stays zone-less.
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    grid = spark.range(first, last + 1).select(minutes_after(start, F.col("id")).alias("log_time"))
    return (grid.join(counts, "log_time", "left")
            .select("log_time", F.coalesce("log_count", F.lit(0)).cast("long").alias("log_count")))


def error_counts_dense(records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """ERROR counts per minute with explicit zeros from the first to the last error minute."""
    return dense_minutes(error_counts_backfill(records, topic))


def _lags(records: DataFrame, topic: str | None) -> DataFrame:
    src = of_topics(records, topic) if topic is not None else records
    return (parse_lines(src, "timestamp", with_level=False)
            .select(*RECORD_KEY,
                    (F.unix_micros("timestamp") / 1e6 - epoch_seconds_ntz(F.col("time"))).alias("lag"))
            .dropDuplicates(RECORD_KEY))


def late_record_stats(records: DataFrame, topic: str = "svc-logs", threshold_seconds: float = 60.0) -> DataFrame:
    """Per partition: parsed lines, lines later than the threshold, and the worst lag.

    Lag is the append timestamp minus the line's own time read as UTC.
    """
    return _lags(records, topic).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count(F.when(F.col("lag") > threshold_seconds, True)).alias("late"),
        F.max("lag").cast("double").alias("max_lag_seconds"))


def event_lag_percentiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of arrival lag per log topic, with exact counts.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so
    no topic's lags are gathered in one place; rank error is at most n/accuracy.
    """
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (_lags(records, None).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("topic", "n", F.col("_q")[0].cast("double").alias("p50_seconds"),
                    F.col("_q")[1].cast("double").alias("p95_seconds"),
                    F.col("_q")[2].cast("double").alias("p99_seconds")))


def malformed_log_lines(records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """Records the parser drops, with the decoded value and the reason.

    Reasons: null_value, no_match (layout), bad_time (layout matches, time does
    not parse).  The reason is computed per row, so only dropped records are
    de-duplicated and carried.
    """
    value = decode_utf8(F.col("value"))
    lvl = log_level(value)
    dropped = F.col("value").isNull() | (lvl == "") | ~log_time_parses(value)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(lvl == "", F.lit("no_match"))
              .otherwise(F.lit("bad_time")))
    return (of_topics(records, topic).where(dropped)
            .select(*RECORD_KEY, value.alias("value"), reason.alias("reason"))
            .dropDuplicates(RECORD_KEY))


def distinct_error_hosts(records: DataFrame, topic: str = "svc-logs") -> DataFrame:
    """Distinct non-null hosts among the ERROR lines of each minute.

    Two aggregations of (minute, host) pairs: partial aggregation removes
    repeats inside each task, so a hot host or minute never gathers in one
    task, and the count is exact (hosts per minute are few, so a sketch would
    cost more than it saves here).
    """
    rows = error_minutes(records, topic, "key")
    pairs = rows.select("log_time", decode_utf8(F.col("key")).alias("host")).distinct()
    return pairs.groupBy("log_time").agg(F.count("host").cast("double").alias("hosts"))


def baseline_spikes(counts: DataFrame, lookback_minutes: int = 60, sigmas: float = 3.0,
                    min_count: int = 5) -> DataFrame:
    """Minutes whose count exceeds the mean of the previous minutes by ``sigmas`` deviations.

    The baseline is the mean and deviation over the ``lookback_minutes`` before
    each minute, quiet minutes counting as zero.  The window runs per day; the
    last ``lookback_minutes`` of each day are copied into the next day as
    context, so no task holds more than a day and a bit of minutes; a longer
    lookback than a day is therefore refused.  Minutes with fewer than
    ``min_count`` lines never alert, however quiet the time before.
    """
    if not 0 < lookback_minutes <= 1440:
        raise ValueError("lookback_minutes must be between 1 and 1440")
    minute_no = (epoch_seconds_ntz(F.col("log_time")) / 60).cast("long")
    day = F.floor(minute_no / 1440).cast("long")
    base = counts.select("log_time", "log_count", minute_no.alias("m"), day.alias("day"),
                         F.lit(False).alias("ctx"))
    carried = (base.where(F.pmod(F.col("m"), F.lit(1440)) >= 1440 - lookback_minutes)
               .withColumn("day", F.col("day") + 1).withColumn("ctx", F.lit(True)))
    w = Window.partitionBy("day").orderBy("m").rangeBetween(-lookback_minutes, -1)
    s1 = F.coalesce(F.sum("log_count").over(w), F.lit(0)).cast("double")
    s2 = F.coalesce(F.sum(F.col("log_count") * F.col("log_count")).over(w), F.lit(0)).cast("double")
    scored = (base.unionByName(carried)
              .withColumn("baseline", s1 / lookback_minutes)
              .withColumn("_var", F.greatest(s2 / lookback_minutes - F.col("baseline") ** 2, F.lit(0.0)))
              .where(~F.col("ctx")))
    threshold = F.col("baseline") + sigmas * F.sqrt("_var")
    return (scored.withColumn("threshold", threshold)
            .where((F.col("log_count") > F.col("threshold")) & (F.col("log_count") >= min_count))
            .select("log_time", "log_count", "baseline", "threshold",
                    ((F.col("log_count") - F.col("baseline"))
                     / F.greatest(F.sqrt("_var"), F.lit(1.0))).alias("score")))


def error_spike_detection(records: DataFrame, stored: DataFrame, topic: str = "svc-logs",
                          lookback_minutes: int = 60, sigmas: float = 3.0, min_count: int = 5) -> DataFrame:
    """Flag minutes with unusually many ERROR lines for alerting.

    The series per minute is the larger of the stored result and a recount
    from the retained records: the stored table carries history whose records
    retention has removed, the recount covers records not yet counted.
    """
    recount = error_counts_backfill(records, topic)
    series = (stored.select("log_time", F.col("log_count").alias("s"))
              .join(recount.select("log_time", F.col("log_count").alias("r")), "log_time", "full")
              .select("log_time", F.greatest(F.coalesce("s", F.lit(0)), F.coalesce("r", F.lit(0)))
                      .cast("long").alias("log_count")))
    return baseline_spikes(series, lookback_minutes, sigmas, min_count)
