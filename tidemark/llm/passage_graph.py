"""Removal of passages that earlier documents hold, on a compacted de Bruijn graph of word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.repeats import TEXT_KEY, seed_size, stored_places, text_key, texts_to_search
from tidemark.llm.words import hashed_words, run_hashes
from tidemark.session import stored

NONE = 0  # stands for the neighbour that a text's first or last window lacks


def graph_edges(texts: DataFrame, passage: int) -> DataFrame:
    """One edge per window of ``passage`` words near a shared place, as runs of neighbours.

    An edge runs from the window's first words to its last ones.  A row holds the
    edges of windows in a row, with the one before and the one after them, so each
    hash is stored once; ``digests`` are second, independent hashes.
    """
    reach = passage - seed_size(passage)

    def build(batches):
        for batch in batches:
            places = batch["places"]
            for words in hashed_words(batch["text"]):
                starts, hashes = words.windows(passage)
                first = np.searchsorted(starts, words.first)  # of each text's windows
                counts = np.diff(first)
                own = places.slice(words.rows.start, len(words.rows))
                at = own.flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                near = np.zeros(len(starts) + 1, np.int64)  # windows that hold a shared place, by counting where they begin and end
                low, high = np.maximum(at - reach, 0), np.minimum(at + 1, counts[row])
                fits = low < high
                np.add.at(near, (first[row] + low)[fits], 1)
                np.add.at(near, (first[row] + high)[fits], -1)
                chosen = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                if not len(chosen):
                    continue
                row = np.searchsorted(first, chosen, "right") - 1
                begins = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 1) | (np.diff(row) != 0)]))
                sizes = np.diff([*begins, len(chosen)])
                ends = np.cumsum(sizes + 2)
                low, own_row = chosen[begins], row[begins]
                # Place i + 1 of `padded` holds window i.
                padded = np.concatenate([[NONE], hashes.view(np.int64), [NONE]])
                values = padded[np.repeat(low - (ends - sizes - 2), sizes + 2) + np.arange(ends[-1])]
                values[(ends - sizes - 2)[low == first[own_row]]] = NONE
                values[(ends - 1)[low + sizes == first[own_row + 1]]] = NONE
                second = words.hashes * np.uint64(0x9FB21C651E98DF25) + np.uint64(1)
                second ^= second >> np.uint64(35)
                at = starts[chosen]
                digests = (run_hashes(second, at, at + passage) >> np.uint64(33)).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {c: batch[c].take(pa.array(own_row + words.rows.start)) for c in (*TEXT_KEY, "owner")} | {
                        "first": (low - first[own_row]).astype(np.int32),
                        "edges": pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values)),
                        "digests": pa.ListArray.from_arrays(pa.array(np.append(begins, len(chosen)).astype(np.int32)), pa.array(digests))})

    return texts.mapInArrow(build, f"text_a long, text_b int, owner {texts.schema['owner'].dataType.simpleString()}, first int, "
                                   "edges array<long>, digests array<int>")


def single_edges(runs: DataFrame) -> DataFrame:
    """``text_a, text_b, owner, start, edge, before, after, digest``, one row per window."""
    n = F.size("digests")
    each = F.arrays_zip(F.slice("edges", F.lit(2), n).alias("edge"), F.slice("edges", F.lit(1), n).alias("before"),
                        F.slice("edges", F.lit(3), n).alias("after"), F.col("digests").alias("digest"))
    return (runs.select(*TEXT_KEY, "owner", "first", F.posexplode(each).alias("i", "w"))
            .select(*TEXT_KEY, "owner", (F.col("first") + F.col("i")).alias("start"), "w.edge", "w.before", "w.after", "w.digest"))


def compacted_paths(edges: DataFrame) -> DataFrame:
    """Each text's stretches of non-branching paths: ``text_a, text_b, owner, path, start, n_edges, digest``.

    A path goes on as long as each edge is always followed by the same edge and
    that one always follows it, so all its edges occur in the same documents.  It is
    named by its first edge.  Finding where paths begin takes one join of the graph's
    edges with themselves; cutting the texts there takes one more.  What is joined to
    the texts is written first, so that Spark can split a very frequent edge.
    """
    graph = edges.groupBy("edge").agg(*(f(c).alias(f"{n}_{c}") for c in ("before", "after") for n, f in (("min", F.min), ("max", F.max))),
                                      F.min("owner").alias("first"), F.max("owner").alias("last")).filter("first != last")
    graph = stored(graph.drop("first", "last"), "passage-graph")
    goes_on = graph.filter("min_after = max_after").select(F.col("edge").alias("min_before"), F.col("min_after").alias("edge"))
    inner = graph.filter("min_before = max_before").join(goes_on, ["min_before", "edge"], "left_semi")
    flagged = stored(graph.select("edge").join(inner.select("edge", F.lit(0).alias("begins")), "edge", "left").fillna(1, "begins"),
                     "path-beginnings")
    along = Window.partitionBy(*TEXT_KEY).orderBy("start")
    stretches = (edges.select(*TEXT_KEY, "owner", "start", "edge", "digest").join(flagged, "edge")
                 .withColumn("stretch", F.sum("begins").over(along)))
    return stretches.groupBy(*TEXT_KEY, "owner", "stretch").agg(
        F.min_by("edge", "start").alias("path"), F.min("start").alias("start"),
        (F.max("start") - F.min("start") + 1).alias("n_edges"), F.max("digest").alias("digest")).drop("stretch")


def repeated_stretches(edges: DataFrame, passage: int) -> DataFrame:
    """``text_a, text_b, spans``: word ranges whose passages a document with a smaller id holds.

    A path's source is its occurrence with the smallest id; a stretch counts only if
    its length and the largest of its second hashes equal the source's.
    """
    paths = stored(compacted_paths(edges), "passage-paths")
    sources = stored(paths.groupBy("path").agg(F.min(F.struct("owner", "n_edges", "digest")).alias("source")), "path-sources")
    return (paths.join(sources, "path")
            .filter("source.owner < owner and source.n_edges = n_edges and source.digest = digest").groupBy(*TEXT_KEY)
            .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("n_edges") + passage - 1).cast("int").alias("end"))).alias("spans")))


def drop_repeated_passages(docs: DataFrame, passage: int = 50) -> DataFrame:
    """Every document without the words of passages that a document with a smaller id holds.

    ``doc_id, n_words, n_removed, kept`` (the other words, joined by single spaces).
    A passage is a run of ``passage`` words, judged on the input.  Copies of a text
    with a smaller id lose all their words, unless they are shorter than a passage.
    Null texts have no words; documents without an id, and repeated rows, neither lose
    words to each other nor make others lose any.
    """
    places = stored_places(docs, passage)
    edges = single_edges(stored(graph_edges(texts_to_search(docs, places), passage), "passage-edges"))
    owners = places.groupBy(*TEXT_KEY).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    changes = stored(owners.join(repeated_stretches(edges, passage), TEXT_KEY, "left").filter("owner < last or spans is not null"),
                     "passage-changes")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, copied, spans in zip(*(batch[c].to_pylist() for c in ("text", "copied", "spans"))):
                words = (text or b"").split()
                keep = np.full(len(words), not copied or len(words) < passage)
                for span in spans or ():
                    keep[span["start"]:span["end"]] = False
                kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    known = F.col("doc_id").isNotNull()
    return (docs.select(*text_key(), "doc_id", F.col("text").cast("binary").alias("text")).join(changes, TEXT_KEY, "left")
            .select("doc_id", "text", F.coalesce(F.col("doc_id") > F.col("owner"), F.lit(False)).alias("copied"),
                    F.when(known, F.col("spans")).alias("spans"))
            .mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))
