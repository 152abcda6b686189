"""Benchmark items in documents, also edited ones, by embedding edit distance into Hamming distance.

A random walk copies the words of a window to a longer string, staying on a word
or stepping past it by a random bit of the word.  Two windows a few edits apart
fall into step again after each edit, so their walks agree in most places, and
a few sampled places are often all equal.  Enough samples reach the target recall;
an exact edit distance settles each candidate.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import PLAIN_BYTES, hashed_words, run_hashes

# A window is looked at only if so many words in a row are an item's; fewer for items that may have no such run left.
SEED = 4
SAMPLES_PER_WALK, PLACES_PER_SAMPLE = 12, 3
# If so many walks miss the target recall, every candidate is aligned instead.
MOST_WALKS = 128
# Bounds what is sent to the tasks at once: items times the longest one's length.  More are searched in further passes.
CHARACTERS_PER_PASS = 30_000_000


def allowed_edits(n: int, share: float) -> int:
    """Word edits allowed for an item of ``n`` words."""
    return int(share * n)


def seed_words(n: int, edits: int) -> int:
    """Words in a row, up to ``SEED``, that stay whole wherever ``edits`` words of an item of ``n`` change."""
    return min(SEED, ceil((n - edits) / (edits + 1)))


def walk(windows: np.ndarray, seed: int) -> np.ndarray:
    """The random-walk embedding of each row of word hashes (0 after its end), three times as long."""
    n, length = windows.shape
    padded = np.column_stack([windows, np.zeros(n, np.uint64)])
    steps = np.random.default_rng(seed).integers(0, 2**63, 3 * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    at, out, rows = np.zeros(n, np.int64), np.empty((n, 3 * length), np.uint64), np.arange(n)
    for t, factor in enumerate(steps):
        out[:, t] = word = padded[rows, at]
        at = np.minimum(at + ((word * factor) >> np.uint64(63)).astype(np.int64), length)
    return out


def sampled(windows: np.ndarray, sizes: np.ndarray, walks: range) -> np.ndarray:
    """One hash for each sample of places of each walk; places lie within three times the item's size."""
    out = []
    for seed in walks:
        embedded, rng = walk(windows, seed), np.random.default_rng(1000 + seed)
        for _ in range(SAMPLES_PER_WALK):
            places = (rng.random(PLACES_PER_SAMPLE)[None, :] * 2 * sizes[:, None]).astype(np.int64)
            picked = np.take_along_axis(embedded, places, axis=1)
            out.append((picked * np.array([3, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)).sum(axis=1, dtype=np.uint64))
    return np.column_stack(out)


def best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between the item and any part of ``text``, and where that part ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item):
        change = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[i + 1], change]) - steps) + steps
    return int(row.min()), int(row.argmin())


@dataclass
class Items:
    """Benchmark items of like length prepared for the search; its size depends on the items alone."""

    ids: list
    words: np.ndarray  # one row of hashes per item, 0 after its end
    sizes: np.ndarray
    edits: np.ndarray
    samples: np.ndarray | None  # none: every candidate is aligned
    seed: int  # words in a row that a window must share with an item
    seeds: np.ndarray  # sorted hashes of so many words in a row, with item and place
    seed_item: np.ndarray
    seed_place: np.ndarray


def prepare(ids: list, texts: list[str | None], edit_share: float, recall: float, min_words: int = 1) -> list[Items]:
    """Hash the items and prepare each class of lengths (up to twice the shortest, with seeds of one length) by itself."""
    hashed = [w for group in hashed_words(pa.array([(t or "").encode() for t in texts], pa.binary()), PLAIN_BYTES)
              for w in np.split(group.hashes, group.first[1:-1])]
    classes: dict[tuple[int, int], list[int]] = {}
    for i, n in enumerate(map(len, hashed)):
        if n >= max(1, min_words):
            classes.setdefault((n.bit_length(), seed_words(n, allowed_edits(n, edit_share))), []).append(i)
    return [prepare_class([ids[i] for i in own], [hashed[i] for i in own], seed, edit_share, recall) for (_, seed), own in classes.items()]


def prepare_class(ids: list, hashed: list[np.ndarray], seed: int, edit_share: float, recall: float) -> Items:
    """Add walks until their samples reach ``recall`` on items with as many edits as allowed."""
    sizes = np.array([len(w) for w in hashed])
    edits = np.array([allowed_edits(n, edit_share) for n in sizes])
    words = np.zeros((len(hashed), int(sizes.max())), np.uint64)
    for row, w in zip(words, hashed):
        row[:len(w)] = w

    rng = np.random.default_rng(7)
    tried = rng.integers(0, len(hashed), max(100, min(2000, 1_000_000 // words.shape[1])))
    edited = np.zeros((len(tried), words.shape[1]), np.uint64)
    for row, i in zip(edited, tried):
        w = hashed[i].tolist()
        for _ in range(edits[i]):
            at, kind = int(rng.integers(0, len(w))), int(rng.integers(0, 3))
            w[at:at + (kind > 0)] = [int(rng.integers(1, 2**63))] * (kind != 1)  # insert, delete or replace
        row[:len(w)] = w[:len(row)]
    samples, found = [], np.zeros(len(tried), bool)
    while found.mean() < recall and len(samples) < MOST_WALKS:
        walks = range(len(samples), len(samples) + 1)
        samples.append(sampled(words, sizes, walks))
        found |= (sampled(edited, sizes[tried], walks) == samples[-1][tried]).any(axis=1)

    item = np.repeat(np.arange(len(hashed)), sizes - seed + 1)
    place = np.concatenate([np.arange(n - seed + 1) for n in sizes])
    flat = np.concatenate(hashed)
    starts = (np.cumsum(sizes) - sizes)[item] + place
    seeds = run_hashes(flat, starts, starts + seed)
    order = np.argsort(seeds)
    return Items(ids, words, sizes, edits, np.column_stack(samples) if found.mean() >= recall else None,
                 seed, seeds[order], item[order], place[order])


def candidates(words, items: Items, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and start of the item-sized windows that share a seed with the item at its place."""
    starts, hashes = words.windows(items.seed)
    hit = np.flatnonzero(known[hashes >> np.uint64(42)])
    low, high = (np.searchsorted(items.seeds, hashes[hit], side) for side in ("left", "right"))
    n = high - low
    seed = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    at = np.repeat(starts[hit], n)
    row = np.searchsorted(words.first, at, "right") - 1
    start = np.maximum(at - items.seed_place[seed], words.first[row])
    found = np.unique(np.column_stack([row, items.seed_item[seed], start]), axis=0)
    # Where the seed is the whole item, all places are alike and the first one stands for them.
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:, :2] == found[:-1, :2]).all(axis=1) & (items.sizes[found[1:, 1]] == items.seed)
    found = found[~again]
    return found[:, 0], found[:, 1], found[:, 2]


def leaks_in(words, items: Items, known: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
    """``{(row, item): (edits, start)}`` for the items within their allowed edits."""
    row, item, start = candidates(words, items, known)
    out: dict[tuple[int, int], tuple[int, int]] = {}
    some = max(1, 500_000 // items.words.shape[1])  # windows at once: bounds memory for long items
    for i in range(0, len(row), some):
        r, k, s = row[i:i + some], item[i:i + some], start[i:i + some]
        near = np.ones(len(r), bool)
        if items.samples is not None:
            places = s[:, None] + np.arange(items.words.shape[1])
            end = np.minimum(s + items.sizes[k], words.first[r + 1])
            windows = np.where(places < end[:, None], words.hashes[np.minimum(places, len(words.hashes) - 1)], 0)
            walks = range(items.samples.shape[1] // SAMPLES_PER_WALK)
            near = (sampled(windows, items.sizes[k], walks) == items.samples[k]).any(axis=1)
        for a, b, c in zip(r[near].tolist(), k[near].tolist(), s[near].tolist()):
            first, last, slack = words.first[a], words.first[a + 1], int(items.edits[b])
            low = max(first, c - slack)
            size = int(items.sizes[b])
            edits, to = best_alignment(items.words[b, :size], words.hashes[low:min(last, c + size + slack)])
            if edits <= slack:
                out[a, b] = min(out.get((a, b), (size, 0)), (edits, max(0, int(low - first) + to - size)))
    return out


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.15, recall: float = 0.99, min_words: int = 1) -> DataFrame:
    """Documents that hold a benchmark item, whole but for up to ``edit_share`` of its words.

    One row per document and item: ``doc_id, item_id, start, edits``; ``start`` counts
    the document's words before the match.  Case and ASCII punctuation are ignored.
    Null texts hold nothing, and items of fewer than ``min_words`` words are left out.
    Repeated rows are each reported; other columns are ignored.

    The benchmark goes to the tasks in passes of about ``CHARACTERS_PER_PASS``, items
    of like length together, so what a task holds is bounded for a benchmark of any size.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, start long, edits long"
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    out, block = None, []

    def search(classes: list[Items]) -> DataFrame:
        def find(batches):
            known = np.zeros((len(classes), 1 << 22), bool)
            for own, items in zip(known, classes):
                own[items.seeds >> np.uint64(42)] = True
            for batch in batches:
                for words in hashed_words(batch["text"], PLAIN_BYTES):
                    for own, items in zip(known, classes):
                        found = leaks_in(words, items, own)
                        if found:
                            rows, numbers = zip(*found)
                            edits, starts = zip(*found.values())
                            yield pa.RecordBatch.from_arrays(
                                [batch["doc_id"].take(pa.array([words.rows.start + r for r in rows])),
                                 pa.array([items.ids[k] for k in numbers]), pa.array(starts, pa.int64()), pa.array(edits, pa.int64())],
                                ["doc_id", "item_id", "start", "edits"])
        return texts.mapInArrow(find, schema)

    def add(block):
        classes = prepare([r["item_id"] for r in block], [r["text"] for r in block], edit_share, recall, min_words)
        return out if not classes else search(classes) if out is None else out.union(search(classes))

    for row in benchmark.select("item_id", "text").filter("text is not null").orderBy(F.length("text")).toLocalIterator():
        if block and (len(block) + 1) * len(row["text"]) > CHARACTERS_PER_PASS:
            out, block = add(block), []
        block.append(row)
    out = add(block)
    return docs.sparkSession.createDataFrame([], schema) if out is None else out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.15, recall: float = 0.99, min_words: int = 4) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; those without an id are judged by their text as well.

    Items of fewer than ``min_words`` words drop no document: clean texts hold such short runs by chance.
    """
    named = docs.select(F.struct(F.xxhash64("text"), F.hash("text")).alias("doc_id"), "text")
    leaked = benchmark_leaks(named, benchmark, edit_share, recall, min_words).select(F.col("doc_id").alias("_leaked")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.struct(F.xxhash64("text"), F.hash("text")).alias("_text"))
    return rows.join(leaked, F.col("_text") == F.col("_leaked"), "left_anti").select("_row.*")
