"""Packing documents into fixed-length training sequences, best fit decreasing."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.vocabulary import token_ids
from tidemark.session import stored


class TightestFit:
    """Segment tree over remaining capacities: which have an open bin.

    Finds the smallest open capacity that still holds a given length in
    logarithmic time.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)

    def add(self, remaining: int, bins: int) -> None:
        i = remaining + self.size
        while i:
            self.open[i] += bins
            i //= 2

    def find(self, length: int) -> int | None:
        i = length + self.size
        if self.open[i]:
            return length
        while i > 1:  # climb until a right-hand sibling has an open bin, then descend to its smallest
            if i % 2 == 0 and self.open[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i + (not self.open[2 * i])
                return i - self.size
            i //= 2
        return None


def best_fit_decreasing(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack all pieces, given only how many there are of each length.

    Pieces of one length are interchangeable, and so are bins with the same room
    left, so whole runs are placed at once: the work depends on the number of
    distinct lengths, not of documents.  Returns runs ``(length, first rank,
    first bin, pieces per bin, offset)``: the piece of that length with rank r
    goes to bin ``first bin + (r - first rank) // per bin``.
    """
    tree, bins, runs, used = TightestFit(capacity), defaultdict(list), [], 0
    for length in sorted(histogram, reverse=True):
        rank, n = 0, histogram[length]
        while rank < n:
            room = tree.find(length)
            if room is None:
                room, new = capacity, -(-(n - rank) // (capacity // length))
                bins[room].append((used, new))
                tree.add(room, new)
                used += new
            first, count = bins[room].pop()
            # A bin that took one piece and still has room for another is then the tightest.
            per_bin = min(room // length, n - rank)
            filled = min(count, (n - rank) // per_bin)
            runs.append((length, rank, first, per_bin, capacity - room))
            rank += filled * per_bin
            tree.add(room, -filled)
            if filled < count:
                bins[room].append((first + filled, count - filled))
            left = room - per_bin * length
            if left:
                bins[left].append((first, filled))
                tree.add(left, filled)
    return runs


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, separator: int) -> DataFrame:
    """Tokenise, append the separator and cut what is longer than ``capacity``.

    ``task`` and ``rank`` number the pieces of one length within each task.
    """
    def cut(batches):
        memo, end = token_ids(vocabulary), separator.to_bytes(4, "little")
        seen, task = [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"].to_pylist()):
                ids = memo.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((i, piece, at // 4, n, zlib.crc32(part), seen[n]))
                    seen[n] += 1
            at, *columns = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at)), *map(pa.array, columns), pa.array(np.full(len(at), task))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "task"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece long, start long, length long, "
             "ids_crc32 long, rank long, task long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens, best fit decreasing.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  A document is its token ids and the separator id; only a document
    longer than ``capacity`` is cut, into full pieces and a last shorter one.  A
    null text is empty (the separator alone); repeated rows are packed once each;
    other input columns are ignored; an empty table gives no rows.

    The driver sees one count per length, ``capacity`` at most.  It plans the bins
    for whole runs of equal lengths, and the tasks look up where each piece goes.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity, separator), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(best_fit_decreasing(histogram, capacity), dtype=np.int64).reshape(-1, 5)

    def order(length, rank):
        # Runs are made by decreasing length and rising rank; one number orders both.
        return ((capacity - length) << 48) + rank

    def place(batches):
        starts = order(runs[:, 0], runs[:, 1])
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            _, first_rank, first_bin, per_bin, offset = runs[np.searchsorted(starts, order(length, rank), "right") - 1].T
            nth = rank - first_rank
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(first_bin + nth // per_bin), pa.array(offset + nth % per_bin * length)],
                [*kept, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")),
                          ["length", "task"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("base")).alias("rank")))
    return (ranked.mapInArrow(place, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece long, start long, "
                                     "length long, ids_crc32 long, sequence_id long, offset long")
            .withColumn("piece", F.col("piece").cast("int")))
