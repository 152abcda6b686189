"""Phrases that stand together far more often than their parts do.

All runs of up to four words are counted in depth-truncated suffix trees.  The
suffixes are grouped by their first words, as many as a task can hold; a prefix too
frequent for one group is divided by the words after it.  Each group's subtree
is built on its own, and the totals of its leaves add up to the count of every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import run_hashes
from tidemark.session import stored

END = b"."  # stands for every character that ends a piece; phrases do not cross pieces
# Capitals become small letters, tabs become spaces, and what ends a piece becomes END.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else END[0] if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
# Texts are counted in parts of about this many bytes, cut where a piece ends.
PART_BYTES = 1_000_000
# The most frequent words have codes of two bytes.
CODED_WORDS = 2**15
# Counted suffixes that a task holds to build one subtree.
GROUP_SUFFIXES = 200_000
# Runs of a group that are hashed at once; hashing takes many times their own size.
HASHED_RUNS = 25_000
# Groups are told apart by this many bytes of a suffix.
BORDER_BYTES = 16
SAMPLES = 8


def word_runs(texts: pa.Array, rows: np.ndarray) -> Iterator[pa.DictionaryArray]:
    """All words of some rows of a binary column in order, with ``END`` between pieces, a megabyte at a time."""
    for i in range(0, len(rows), 250):
        data = END.join([*(t for t in texts.take(pa.array(rows[i:i + 250])).to_pylist() if t), b""]).translate(PIECE_BYTES)
        at = 0
        while at < len(data):
            end = data.rfind(END, at, at + PART_BYTES) + 1 or data.index(END, at) + 1
            yield pa.array(data[at:end].replace(END, b" . ").split(), pa.binary()).dictionary_encode()
            at = end


class WordCodes:
    """Bytes for each word that no other word's bytes begin with; words without a code are spelled out."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self._codes = {w: bytes([128 + i // 256, i % 256]) for i, w in enumerate(words)}

    def encode(self, words: list[bytes]) -> list[bytes]:
        return [self._codes.get(w) or b"\0" + w + b" " for w in words]

    def phrase(self, run: bytes) -> bytes:
        """The words of an encoded run, parted by spaces."""
        out, at = [], 0
        while at < len(run):
            end = at + 2 if run[at] > 127 else run.index(b" ", at) + 1
            out.append(self.words[(run[at] - 128) * 256 + run[at + 1]] if run[at] > 127 else run[at + 1:end - 1])
            at = end
        return b" ".join(out)


def frequent_words(texts: DataFrame) -> list[bytes]:
    """The ``CODED_WORDS`` most frequent words of all texts, for short codes.

    A word counts in those parts of the texts that hold it twice or more; this keeps
    most rare words out of the count.  Phrases are counted with all words, coded or not.
    """
    def count(batches):
        for batch in batches:
            for words in word_runs(batch["text"], np.arange(len(batch))):
                n = np.bincount(words.indices, minlength=len(words.dictionary))
                often = np.flatnonzero(n > 1)
                yield pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(often)), pa.array(n[often])], ["word", "n"])

    words = stored(texts.select("text").mapInArrow(count, "word binary, n long").filter(F.col("word") != F.lit(END))
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # At most 8 * CODED_WORDS words can have such a share, so few rows are sorted and sent.
    least = (words.agg(F.sum("n")).first()[0] or 0) / (8 * CODED_WORDS + 1)
    return [bytes(r["word"]) for r in words.filter(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(CODED_WORDS).collect()]


PACKED = "lang string, part int, places long, runs binary, ends binary, n binary"


def packed(runs: pa.Array, n: np.ndarray) -> dict[str, list]:
    """Sorted runs and their counts as one row of a few bytes a run."""
    offsets, data = run_bytes(runs.cast(pa.large_binary()))
    columns = {"runs": data[:-1], "ends": np.diff(offsets).astype(np.int32), "n": n.astype(np.int64)}
    return {"places": [int(n.sum())], **{c: [zstandard.compress(x.tobytes())] for c, x in columns.items()}}


def unpacked(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """The runs of packed rows, one after the other, and their counts."""
    runs, ends, n = (b"".join(map(zstandard.decompress, rows[c].to_pylist())) for c in ("runs", "ends", "n"))
    offsets = np.concatenate([[0], np.cumsum(np.frombuffer(ends, np.int32), dtype=np.int64)])
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(runs)]), np.frombuffer(n, np.int64)


def run_bytes(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the data of a column of runs, with one more byte at the end."""
    offsets = np.frombuffer(runs.buffers()[1], np.int64)[runs.offset:runs.offset + len(runs) + 1]
    return offsets - offsets[0], np.append(np.frombuffer(runs.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], np.uint8(0))


def border_keys(runs: pa.Array) -> np.ndarray:
    """The first ``BORDER_BYTES`` of each run."""
    offsets, data = run_bytes(runs)
    out = np.zeros((len(runs), BORDER_BYTES), np.uint8)
    for i in range(BORDER_BYTES):
        at = offsets[:-1] + i
        out[:, i] = np.where(at < offsets[1:], data[np.minimum(at, len(data) - 1)], 0)
    return out.view(f"S{BORDER_BYTES}").ravel()


def prefix_hashes(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run's bytes up to its place in ``ends``."""
    out = np.empty(len(ends), np.uint64)
    for i in range(0, len(ends), HASHED_RUNS):
        own, first = slice(i, i + HASHED_RUNS), offsets[i]
        some = data[first:offsets[min(i + HASHED_RUNS, len(ends))]].astype(np.uint64) + np.uint64(1)
        out[own] = run_hashes(some, offsets[:-1][own] - first, ends[own] - first)
    return out


def suffixes(texts: DataFrame, codes: WordCodes, longest: int) -> DataFrame:
    """The encoded words from each place on, up to ``longest`` within the piece: packed, sorted and counted in parts of the texts."""
    def count(batches):
        chance = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for lang in batch["lang"].unique():
                for words in word_runs(batch["text"], np.flatnonzero(pc.equal(batch["lang"], lang))):
                    vocabulary = words.dictionary.to_pylist()
                    none = vocabulary.index(END)
                    coded = codes.encode(vocabulary)
                    coded[none] = b""
                    coded = pa.array(coded, pa.binary())
                    ids = np.append(words.indices, [none] * longest)
                    starts = np.flatnonzero(ids != none)
                    columns, follows = [], ids[starts]
                    for i in range(1, longest + 1):
                        columns.append(coded.take(pa.array(follows)))
                        follows = np.where(follows == none, none, ids[starts + i])
                    found = pc.binary_join_element_wise(*columns, b"").value_counts()
                    order = pc.sort_indices(found.field("values"))
                    if len(order):
                        part = int(chance.integers(2**31))
                        yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()], "part": pa.array([part], pa.int32()), **packed(
                            found.field("values").take(order), found.field("counts").take(order).to_numpy())})

    return texts.mapInArrow(count, PACKED)


def group_borders(leaves: DataFrame) -> dict[str, np.ndarray]:
    """Where each language's groups begin, so that they hold about ``GROUP_SUFFIXES`` each.

    Evenly spaced suffixes of every part stand for the rest: ``SAMPLES`` for each group.
    A prefix that is too frequent for one group has borders at longer prefixes.
    """
    step = max(1, GROUP_SUFFIXES // SAMPLES)

    def sample(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = pa.Table.from_batches([batch.slice(i, 1)])
                runs, _ = unpacked(row)
                # Part numbers are random, so small parts are sampled in proportion.
                picked = border_keys(runs)[row["part"][0].as_py() % step::step]
                yield pa.RecordBatch.from_arrays([pa.array(row["lang"].to_pylist() * len(picked), pa.string()), pa.array(picked.tolist(), pa.binary())], ["lang", "key"])

    samples: dict[str, list[bytes]] = {}
    for r in leaves.mapInArrow(sample, "lang string, key binary").collect():
        samples.setdefault(r["lang"], []).append(bytes(r["key"]))
    return {lang: np.array(sorted(keys)[SAMPLES::SAMPLES], f"S{BORDER_BYTES}") for lang, keys in samples.items()}


def in_groups(leaves: DataFrame, borders: dict[str, np.ndarray]) -> DataFrame:
    """The parts cut at the groups' borders, with ``group``, the group's number within the language."""
    def cut(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = pa.Table.from_batches([batch.slice(i, 1)])
                (runs, n), lang, part = unpacked(row), row["lang"][0].as_py(), row["part"][0].as_py()
                own = borders.get(lang, np.zeros(0, f"S{BORDER_BYTES}"))
                keys = border_keys(runs)
                low, high = np.searchsorted(own, keys, "left"), np.searchsorted(own, keys, "right")
                # A suffix that fills groups of its own is dealt over them by part.
                group = low + part % (high - low + 1)
                order = np.argsort(group, kind="stable")
                pieces = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
                columns = [packed(runs.take(pa.array(rows)), n[rows]) for rows in pieces]
                # One batch for all groups: many small ones would fill the executor's memory.
                yield pa.RecordBatch.from_pydict({
                    "group": pa.array([group[rows[0]] for rows in pieces], pa.int32()), "lang": [lang] * len(pieces),
                    "part": pa.array([part] * len(pieces), pa.int32()), **{c: [x[c][0] for x in columns] for c in columns[0]}})

    return leaves.mapInArrow(cut, f"group int, {PACKED}")


def subtree_counts(codes: WordCodes, longest: int, min_count: int):
    """Counts of the runs that a group's suffixes begin with, as a function of the group.

    A node's count is the total of its leaves, which stand side by side once they are
    sorted.  Nodes with fewer than ``min_count`` places are left out, but for those with
    leaves at the group's borders: neighbouring groups may hold more of them.
    """
    def build(group: pa.Table) -> pa.Table:
        runs, n = unpacked(group)
        order = pc.sort_indices(runs)
        runs, n = runs.take(order), n[order]
        (offsets, data), keys = run_bytes(runs), border_keys(runs)
        lowest, highest = np.flatnonzero(keys == keys[0])[-1], np.flatnonzero(keys == keys[-1])[0]
        start, stop = offsets[:-1], offsets[1:]
        spaces = np.append(np.flatnonzero(data == 32), len(data))
        ends = [start]  # of the first 0, 1, ... words; shorter suffixes end before
        for _ in range(longest):
            after = np.where(data[ends[-1]] > 127, ends[-1] + 2, spaces[np.searchsorted(spaces, ends[-1])] + 1)
            ends.append(np.where(ends[-1] < stop, after, stop))
        new, out = np.arange(len(n)) == 0, []
        for size in range(1, longest + 1):
            prefix, inside = prefix_hashes(data, offsets, ends[size]), ends[size - 1] < stop
            new[1:] |= (prefix[1:] != prefix[:-1]) | ~inside[1:] | ~inside[:-1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first)
            last = np.append(first[1:], len(n)) - 1
            keep = ((total >= min_count) | (first <= lowest) | (last >= highest)) & inside[first]
            out += [(codes.phrase(data[start[i]:ends[size][i]].tobytes()), size, t) for i, t in zip(first[keep], total[keep])]
        phrases, sizes, totals = zip(*out)
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(out), pa.string()), "phrase": pa.array(phrases, pa.binary()),
                         "size": pa.array(sizes, pa.int32()), "n": pa.array(totals, pa.int64())})

    return build


def phrase_counts(docs: DataFrame, longest: int = 4, min_count: int = 30) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, n`` of every run of 1 to ``longest`` words with ``min_count`` places, and ``lang, n`` of all words.

    Texts without a language count as ``und``; null texts have no words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    codes = WordCodes(frequent_words(texts))
    leaves = stored(suffixes(texts, codes, longest), "suffixes")
    subtrees = in_groups(leaves, group_borders(leaves)).groupBy("lang", "group").applyInArrow(
        subtree_counts(codes, longest, min_count), "lang string, phrase binary, size int, n long")
    counts = stored(subtrees.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("n").alias("n")), "phrase-counts")
    return counts.filter(F.col("n") >= min_count), leaves.groupBy("lang").agg(F.sum("places").alias("n"))


def scored(counts: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, l, r, score`` of every phrase of two words or more.

    Each cut into two parts has the score 2,000,000 a / (l + r), rounded down, where
    l and r count the parts; the lowest one counts, and the shortest first part in ties.
    """
    run = "array_join(slice(split(phrase, ' '), {}, {}), ' ')".format
    cuts = (counts.filter("size > 1").withColumnRenamed("n", "a").withColumn("k", F.expr("explode(sequence(1, size - 1))"))
            .withColumns({"left": F.expr(run(1, "k")), "right": F.expr(run("k + 1", "size - k"))}))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    worst = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return worst.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def parts_of_longer(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, most``: the highest count of a longer phrase around each phrase."""
    inner = F.expr("""explode(flatten(transform(sequence(2, size - 1), m ->
        transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' ')))))""")
    return (phrases.filter("size > 2").select("lang", inner.alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("most")))


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best-bound phrases.

    A phrase goes if a longer one around it has ``covered_percent`` of its places.
    Ranks follow the score, then the count ``a``, then the phrase's bytes; ``n`` is the
    number of words in the language.  Repeated rows and copies count as they stand.
    """
    counts, words = phrase_counts(docs, longest, min_count)
    phrases = stored(scored(counts), "phrase-scores")
    own = (phrases.join(parts_of_longer(phrases), ["lang", "phrase"], "left")
           .filter(F.coalesce(100 * F.col("most") < covered_percent * F.col("a"), F.lit(True))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (own.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).join(words, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
