"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

If two fingerprints differ in at most D bits and the bits are split into parts
with thresholds t_i, where the sum of (t_i + 1) is D + 1, then some part differs in
at most t_i bits.  Any such split finds every pair; a good one keeps the number of
candidates small.  Here, bits that vary together share a part, and widths and
thresholds come from a dynamic program over expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import stored

BITS = 64
# Buckets up to this size are compared directly; larger ones are split further, with no loss.
DIRECT = 2048
# In buckets up to this size every pair is compared and every link returned; larger ones return links that span them.
FEW = 8


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64 majority bits of the shingles' XXH64 hashes (seed 42); zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, hash64 = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [hash64(joined, 42)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-shingle].tolist()]
        hashes = [hash64(joined[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, a hash of the text and the fingerprint, as a signed long, of every whole text."""
    def compute(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(found.view(np.int64))],
                                             ["doc_id", "text_key", "fingerprint"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")).mapInArrow(
        compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, fingerprint long")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """``n[i, j]``: the distinct fingerprints in which bits i and j are both set, over all of them."""
    def count(batches):
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        i, j = np.divmod(np.arange(BITS * BITS), BITS)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "n"])

    out = np.zeros((BITS, BITS))
    for r in prints.mapInArrow(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        out[r["i"], r["j"]] = r["n"]
    return out


def plan_parts(both: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts (bits, threshold) that find all pairs within ``distance`` with few expected candidates.

    ``both`` are the counts of ``bit_counts`` over ``n`` fingerprints.
    """
    p = np.diag(both) / max(n, 1)
    p11 = both / max(n, 1)
    p10, p01 = p[:, None] - p11, p[None, :] - p11
    agree = p11**2 + p10**2 + p01**2 + (1 - p11 - p10 - p01)**2  # of two random prints, in both bits
    one = p**2 + (1 - p)**2
    related = np.abs(p11 - np.outer(p, p))
    # A chain that steps to the most related unused bit puts correlated bits side by side.
    order = [int(np.argmax(related.sum(axis=1) - related.diagonal()))]
    while len(order) < BITS:
        rest = [b for b in range(BITS) if b not in order]
        order.append(max(rest, key=lambda b: related[order[-1], b]))

    def pairs(first: int, end: int, most: int) -> float:
        # Chance that two random prints differ in at most `most` of these bits, along the chain.
        b = order[first]
        state = np.zeros((most + 2, 2))  # differences so far; whether the last bit differs
        state[0, 0], state[1, 1] = one[b], 1 - one[b]
        for prev, b in zip(order[first:end - 1], order[first + 1:end]):
            same_same = agree[prev, b]
            same_diff, diff_same = one[prev] - same_same, one[b] - same_same
            diff_diff = max(0.0, 1 - same_same - same_diff - diff_same)
            after_same = np.array([same_same, same_diff]) / max(one[prev], 1e-12)
            after_diff = np.array([diff_same, diff_diff]) / max(1 - one[prev], 1e-12)
            moved = np.outer(state[:, 0], after_same) + np.outer(state[:, 1], after_diff)
            state = np.column_stack([moved[:, 0], np.concatenate([[0], moved[:-1, 1]])])
        return float(state[:most + 1].sum())

    # best[e][k]: least cost of covering the first e bits with k of the distance + 1 units.
    best = {(0, 0): (0.0, [])}
    for end in range(1, BITS + 1):
        for units in range(1, distance + 2):
            options = []
            for first in range(max(0, end - 40), end):
                for threshold in range(min(units, 2)):
                    if (before := best.get((first, units - threshold - 1))) and end - first > 2 * threshold:
                        keys = sum(comb(end - first, t) for t in range(threshold + 1))
                        cost = n * keys + n * n / 2 * pairs(first, end, 2 * threshold)
                        options.append((before[0] + cost, [*before[1], (order[first:end], threshold)]))
            if options:
                best[end, units] = min(options, key=lambda x: x[0])
    return best[BITS, distance + 1][1]


def _mask(bits) -> np.uint64:
    return np.uint64(sum(1 << int(b) for b in bits))


def spanning_links(prints: np.ndarray, bits: list[int], distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what pairs within ``distance`` connect: at most one per fingerprint for each comparison.

    ``prints`` are distinct and may differ in ``bits`` only.  A large set is split by
    the pigeonhole principle again, on these bits, which loses no pair.
    """
    if len(prints) > DIRECT and len(bits) > distance + 1:
        for part in np.array_split(np.array(bits), distance + 1):
            key = prints & _mask(part)
            order = np.argsort(key, kind="stable")
            for same in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
                if len(same) > 1:
                    yield from spanning_links(prints[same], [b for b in bits if b not in part], distance)
        return
    left = prints
    while len(left):  # walk each group outwards; what is reached is never compared again
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            node, reached = reached[0], reached[1:]
            near = np.bitwise_count(left ^ node) <= distance
            if near.any():
                yield np.full(int(near.sum()), node), left[near]
                reached, left = np.concatenate([reached, left[near]]), left[~near]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that join all those within ``distance`` bits."""
    parts = plan_parts(bit_counts(prints), prints.count(), distance)

    def probe(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for i, (bits, threshold) in enumerate(parts):
                key = values & _mask(bits)
                for flips in (f for t in range(threshold + 1) for f in combinations(bits, t)):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), i, np.int32)), pa.array((key ^ _mask(flips)).view(np.int64)),
                                                      batch["fingerprint"]], ["part", "key", "fingerprint"])

    def verify(batches):
        for part, key, value in _whole_buckets(batches):
            new = np.concatenate([[True], (np.diff(part) != 0) | (np.diff(key) != 0)])
            bucket = np.cumsum(new)
            starts = np.flatnonzero(new)
            sizes = np.diff([*starts, len(value)])
            found, few = [], (sizes <= FEW)[bucket - 1]
            for step in range(1, min(FEW, int(sizes.max(initial=0)))):  # all pairs of small buckets at once
                x, y = value[:-step], value[step:]
                near = (bucket[:-step] == bucket[step:]) & few[:-step] & (np.bitwise_count(x ^ y) <= distance)
                found.append((x[near], y[near]))
            for i in np.flatnonzero(sizes > FEW):
                bits, threshold = parts[int(part[starts[i]])]
                free = [x for x in range(BITS) if threshold or x not in bits]
                found += spanning_links(np.unique(value[starts[i]:starts[i] + sizes[i]]), free, distance)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])

    return (prints.mapInArrow(probe, "part int, key long, fingerprint long").repartition("part", "key")
            .sortWithinPartitions("part", "key").mapInArrow(verify, "a long, b long"))


def _whole_buckets(batches) -> Iterator[list[np.ndarray]]:
    """``part, key, fingerprint`` of sorted rows, cut only where a bucket ends."""
    held: list[list[np.ndarray]] = []  # rows of the bucket that was last when its batch ended
    for batch in batches:
        rows = [batch[c].to_numpy() for c in ("part", "key", "fingerprint")]
        rows[2] = rows[2].view(np.uint64)
        changes = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
        if held and len(rows[0]) and (held[-1][0][-1], held[-1][1][-1]) != (rows[0][0], rows[1][0]):
            yield [np.concatenate(c) for c in zip(*held)]
            held = []
        if len(changes):
            yield [np.concatenate(c) for c in zip(*held, [c[:changes[-1]] for c in rows])]
            held, rows = [], [c[changes[-1]:] for c in rows]
        if len(rows[0]):
            held.append(rows)
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: ``doc_id, fingerprint, component_id, group, text_key``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links lead to, itself included, and
    ``group`` a number that the component's rows share; ``text_key`` is a hash of the text.  Texts without words (also
    null ones) have fingerprint zero and are linked like others.  Repeated rows are
    kept; null ids never name a component that has another id.

    Copies share a fingerprint, so the search sees each group of copies once.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    of_print = connected_components(near_links(distinct.select("fingerprint"), distance))
    groups = distinct.join(of_print, distinct["fingerprint"] == of_print["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    names = stored(groups.groupBy("group").agg(F.min("first_id").alias("component_id")), "group-names")
    named = groups.join(names, "group").drop("first_id")
    return prints.join(stored(named, "fingerprint-groups"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group", "text_key")


def row_key(doc_id: Column, text_key: Column) -> Column:
    """``_key``: the id, which may be missing, and the hash of the text as one text."""
    return F.concat_ws(":", text_key, doc_id.cast("string")).alias("_key")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id."""
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = near_duplicates(docs, shingle, distance).groupBy("group").agg(F.min(rank).alias("k")).select(row_key(F.col("k.doc_id"), F.col("k.text_key")))
    # The row is one column here, so none of its columns can clash with the key.  Join and
    # de-duplication have one key, so rows are moved once.
    keyed = docs.select(F.struct("*").alias("_row"), row_key(F.col("doc_id"), F.xxhash64("text")))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
