"""Passages that documents share, from a sparse suffix array over the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.passage_graph import graph_edges, single_edges
from tidemark.llm.repeats import TEXT_KEY, seed_size, stored_places, texts_to_search
from tidemark.llm.words import hashed_words
from tidemark.session import stored


def suffixes(texts: DataFrame, passage: int) -> DataFrame:
    """The suffixes at shared places, with the words around them as 4-byte codes.

    ``right`` holds up to ``passage`` words from the place on, ``left`` the words
    before it, nearest first: enough to reach the next place on either side.
    """
    reach = passage - seed_size(passage)

    def build(batches):
        for batch in batches:
            lists = batch["places"]
            for words in hashed_words(batch["text"]):
                own = lists.slice(words.rows.start, len(words.rows))
                row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                place = own.flatten().to_numpy()
                at, first, end = words.first[row] + place, words.first[row], words.first[row + 1]
                codes = np.append((words.hashes >> np.uint64(32)).astype("<u4") | 1, [0]).astype("<u4")  # 0: no word
                right = at[:, None] + np.arange(passage)
                left = at[:, None] - 1 - np.arange(reach)
                right = codes[np.where(right < end[:, None], right, -1)]
                left = codes[np.where(left >= first[:, None], left, -1)]
                for i in range(0, len(at), 10_000):
                    part = slice(i, i + 10_000)
                    yield pa.RecordBatch.from_pydict(
                        {c: batch[c].take(pa.array(row[part] + words.rows.start)) for c in (*TEXT_KEY, "owner")} | {
                            "place": place[part], "right": _binary(right[part]), "left": _binary(left[part])})

    return texts.mapInArrow(build, f"text_a long, text_b int, owner {texts.schema['owner'].dataType.simpleString()}, place int, "
                                   "right binary, left binary")


def _binary(codes: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(codes)
    return pa.array(data.view(f"V{data.shape[1] * 4}").ravel().tolist(), pa.binary())


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(len(column), -1)


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two rows of codes share from the beginning."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


SUFFIX = [*TEXT_KEY, "owner", "place", "right", "left"]


def neighbour_matches(sorted_suffixes: DataFrame, passage: int) -> DataFrame:
    """Compare each suffix with the nearest ones of other texts and extend the matches to both sides.

    Gives ``text_a, text_b, start, end, other`` for each match of at least
    ``passage`` words, and the suffixes at both ends of each task (``SUFFIX``, with no
    ``start``), whose neighbours may be in another task.
    """
    kind = sorted_suffixes.schema["owner"].dataType.simpleString()
    columns = {"text_a": pa.int64(), "text_b": pa.int32(), "start": pa.int32(), "end": pa.int32(), "other": None, "owner": None,
               "place": pa.int32(), "right": pa.binary(), "left": pa.binary()}

    def compare(batches):
        def rows(found):
            some = next(iter(found.values()))
            return pa.RecordBatch.from_pydict(
                {c: found.get(c, pa.nulls(len(some), t or ids)) for c, t in columns.items()})

        def ends(table):
            return rows({c: table[c].combine_chunks() for c in SUFFIX})

        held, ids, begun = None, None, False
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch.select(SUFFIX)])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            ids = table["owner"].type
            text, place, owner = (table[c].to_numpy() for c in ("text_a", "place", "owner"))
            right, left = _codes(table["right"]), _codes(table["left"])
            # A text that repeats itself has suffixes in a row: the neighbours are those before and after the row.
            edges = np.concatenate([[0], np.flatnonzero(text[1:] != text[:-1]) + 1, [len(text)]])
            own = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            if not begun and len(edges) > 2:
                begun = True
                yield ends(table.slice(0, edges[1] + 1))
            held = table.slice(max(0, edges[-2] - 1))
            for other in (edges[own] - 1, edges[own + 1]):
                i = np.flatnonzero((other >= 0) & (other < len(text)))
                ahead, back = _equal_words(right[i], right[other[i]]), _equal_words(left[i], left[other[i]])
                long = (ahead > 0) & (ahead + back >= passage)
                i, ahead, back = i[long], ahead[long], back[long]
                yield rows({"text_a": text[i], "text_b": table["text_b"].take(pa.array(i)).combine_chunks(),
                            "start": (place[i] - back).astype(np.int32), "end": (place[i] + ahead).astype(np.int32),
                            "other": pa.array(owner[other[i]], ids)})
        if held is not None:
            yield ends(held)

    return sorted_suffixes.mapInArrow(compare, f"text_a long, text_b int, start int, end int, other {kind}, owner {kind}, place int, "
                                               "right binary, left binary")


def sorted_matches(array: DataFrame, order: list[str], passage: int) -> DataFrame:
    """The matches between neighbours when all suffixes are sorted by ``order``.

    Tasks take ranges of the whole order, so a passage that very many texts share is
    spread over several.  The few suffixes where ranges meet are compared once more.
    """
    order = [*order, *TEXT_KEY, "place"]
    found = stored(neighbour_matches(array.repartitionByRange(*order).sortWithinPartitions(*order), passage), "matches")
    borders = found.filter("start is null").select(*SUFFIX).withColumn("seed", seed_hash(passage))
    across = neighbour_matches(borders.repartition(1).sortWithinPartitions(*order), passage)
    return found.union(across).filter("start is not null").select(*TEXT_KEY, "start", "end", "other")


def window_matches(texts: DataFrame, passage: int) -> DataFrame:
    """``text_a, text_b, start, end, other`` for the runs of ``passage``-word windows that other texts hold too.

    The shared windows are written first, so that Spark can split a very frequent one in the join.
    """
    windows = single_edges(stored(graph_edges(texts, passage), "passage-windows")).select(*TEXT_KEY, "owner", "start", "edge", "digest")
    shared = stored(windows.groupBy("edge", "digest").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
                    .filter("first != last"), "shared-windows")
    other = F.when(F.col("owner") == F.col("first"), F.col("last")).otherwise(F.col("first"))
    along = Window.partitionBy(*TEXT_KEY).orderBy("start")
    return (windows.join(shared, ["edge", "digest"]).select(*TEXT_KEY, "start", other.alias("other"))
            .withColumn("run", F.col("start") - F.row_number().over(along)).groupBy(*TEXT_KEY, "run")
            .agg(F.min("start").alias("start"), (F.max("start") + passage).cast("int").alias("end"), F.min("other").alias("other")).drop("run"))


def seed_hash(passage: int) -> Column:
    return F.xxhash64(F.substring("right", 1, 4 * seed_size(passage)))


def repeated_passages(docs: DataFrame, passage: int = 50) -> DataFrame:
    """Documents that share a passage of at least ``passage`` words with another one.

    One row per such document: ``doc_id, n_words, n_repeated, spans, other_doc_id``,
    where ``spans`` are the shared word ranges (merged, from 0, end excluded) and
    ``other_doc_id`` is the smallest id found to share one.  Copies are shared from
    beginning to end.  Null texts and documents without an id share nothing; repeated
    rows count as one document.

    Suffixes are kept at chosen places only.  They are sorted by the words that follow
    and, once more, by the words before them, so that the longest match to either
    side is next to each suffix.  A task streams over its sorted part.  Where other texts
    share more to each side but less in total, a match is next to neither; equal
    windows of ``passage`` words around the same places find those.
    """
    places = stored_places(docs, passage)
    texts = texts_to_search(docs, places)
    array = stored(suffixes(texts, passage), "suffixes")
    array = array.withColumn("seed", seed_hash(passage))
    found = sorted_matches(array, ["seed", "right", "left"], passage).union(sorted_matches(array, ["seed", "left", "right"], passage))
    matches = found.unionByName(window_matches(texts, passage)).groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.min("other").alias("other"))
    by_doc = places.select(*TEXT_KEY, "doc_id", "n_words").distinct()
    copies = by_doc.groupBy(*TEXT_KEY).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    by_text = stored(copies.join(matches, TEXT_KEY, "left").filter("first < last or spans is not null"), "matched-texts")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end")))
    copied = (F.col("first") < F.col("last")) & (F.col("n_words") >= passage)
    other = F.when(copied, F.when(F.col("doc_id") == F.col("first"), F.col("last")).otherwise(F.col("first")))
    merged = F.aggregate(
        F.array_sort("spans"), F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    return (by_doc.join(by_text, TEXT_KEY).filter(copied | F.col("spans").isNotNull())
            .withColumn("spans", F.when(copied, whole).otherwise(merged))
            .select("doc_id", F.col("n_words").cast("long"), F.aggregate(
                "spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_repeated"), "spans",
                F.least("other", other).alias("other_doc_id")))
