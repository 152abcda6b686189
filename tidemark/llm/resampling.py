"""Documents drawn by importance, so that the draw resembles a target text.

Words and word runs are hashed into buckets.  A bucket's gain is the logarithm of
its share in the target over its share in the documents; a document's weight is the
mean gain of its features.  Weights plus Gumbel noise, ranked, are a draw without
replacement in proportion to the exponential of the weights.

The ranks come from parallel sorting by regular sampling: sorted runs give evenly
spaced samples, these give the borders of segments, each segment is merged on its
own, and the numbers of rows before it give exact ranks.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

# Capitals become small letters; ASCII characters other than letters and digits part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256))
# Sorted runs, and segments.  Each run gives as many samples, so the driver gets about RUNS ** 2 of them.
RUNS = 128


def best_first() -> list[Column]:
    """The rank order; ``row`` tells repeated rows apart."""
    return [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]


def feature_buckets(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    found = [crc32(w) for w in words]
    for size in range(2, longest + 1):
        found += [crc32(b" ".join(run)) for run in zip(*(words[i:] for i in range(size)))]
    return len(words), np.array(found, np.int64) % buckets


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, feature_buckets(text.as_py(), longest, buckets)[1], 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the documents, rounded down."""
    own, target = own.astype(float), target.astype(float)
    n = len(own)
    return np.floor(1000 * np.log((target + 1) * (own.sum() + n) / ((own + 1) * (target.sum() + n)))).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, row`` of every document."""
    def weigh(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, found = feature_buckets(text.as_py(), longest, len(gain))
                rows.append((n_words, len(found), int(gain[found].sum()) // max(len(found), 1)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["drawn"], *columns], ["doc_id", "drawn", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(2**32))
    noise = F.floor(-1000 * F.log(-F.log(drawn))).alias("drawn")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), noise, F.col("text").cast("binary").alias("text"))
    return (rows.mapInArrow(weigh, "doc_id long, drawn long, n_words long, n_features long, weight long")
            .select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + F.col("drawn")).alias("score"),
                    F.monotonically_increasing_id().alias("row")))


def rank_keys(rows: pa.RecordBatch) -> np.ndarray:
    """A key per row whose byte order is that of ``best_first``."""
    score, doc_id, row = (rows[c].fill_null(2**63 - 1).to_numpy() for c in ("score", "doc_id", "row"))
    # A flipped sign bit makes signed numbers sort as bytes; flipping all bits reverses their order.
    parts = np.column_stack([~score, doc_id, row]).view(np.uint64) ^ np.uint64(2**63)
    return np.ascontiguousarray(parts.astype(">u8")).view("S24").ravel()


def in_segments(runs: DataFrame, n: int) -> DataFrame:
    """The rows of sorted runs with ``segment``; each segment ranks before the next one and holds about as many rows."""
    sampled = runs.filter(runs.metadataColumn("_metadata")["row_index"] % max(1, n // RUNS**2) == 0)
    samples = np.sort(rank_keys(pa.RecordBatch.from_pandas(sampled.select("score", "doc_id", "row").toPandas().astype("Int64"))))
    borders = samples[np.linspace(0, len(samples), RUNS + 1).astype(int)[1:-1]]

    def place(batches):
        for batch in batches:
            segment = np.searchsorted(borders, rank_keys(batch), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int32())], [*batch.schema.names, "segment"])

    return runs.mapInArrow(place, ", ".join(f"{c} long" for c in runs.columns) + ", segment int")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``; undrawn rows have no rank.

    ``percent`` of the documents with ``min_words`` words or more are drawn, those with
    the highest scores; ties go to the smaller id.  Weights and scores are in
    thousandths.  The noise follows from ``seed`` and the id, so a draw can be repeated
    and repeated rows score alike.  Null texts have no words, rows without an id come
    last among ties, and ids are whole numbers.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    rows = stored(weighted(docs, gain, longest, seed), "importance-weights")
    ranked = rows.filter(F.col("n_words") >= min_words)
    n = ranked.count()
    drawn = n * percent // 100
    out = rows.filter(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    if n:
        runs = stored(ranked.coalesce(RUNS).sortWithinPartitions(*best_first()), "sorted-runs")
        segments = in_segments(runs, n)
        sizes = np.zeros(RUNS + 1, np.int64)
        for r in segments.groupBy("segment").count().collect():
            sizes[r["segment"] + 1] = r["count"]
        before = np.cumsum(sizes)
        reached = int(np.searchsorted(before, drawn))  # segments from here on hold no drawn row
        place = F.row_number().over(Window.partitionBy("segment").orderBy(*best_first()))
        rank = F.element_at(F.lit(before.tolist()), F.col("segment") + 1) + place
        first = segments.filter(F.col("segment") < reached).withColumn("rank", rank).withColumn(
            "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
        rest = segments.filter(F.col("segment") >= reached).withColumn("rank", F.lit(None).cast("long"))
        out = out.unionByName(first.unionByName(rest).drop("segment"))
    return out.select("doc_id", "n_features", "weight", "score", "rank")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, **settings) -> DataFrame:
    """The drawn rows of ``docs``, as they are; all rows of a drawn id, if ids repeat."""
    drawn = importance_ranks(docs, target, percent, **settings).filter("rank is not null").select("doc_id")
    return docs.join(stored(drawn, "drawn"), "doc_id", "left_semi")
