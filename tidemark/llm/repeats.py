"""Where texts may share long passages: content-selected places that two different texts hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import hashed_words, minimisers
from tidemark.session import stored

# Two independent hashes name a text; exact copies share them.
TEXT_KEY = ["text_a", "text_b"]


def text_key() -> list[Column]:
    return [F.xxhash64("text").alias("text_a"), F.hash("text").alias("text_b")]


def seed_size(passage: int) -> int:
    """Words hashed at a place: half a passage, so that each passage holds a full run of candidates."""
    return passage // 2


def chosen_places(docs: DataFrame, passage: int) -> DataFrame:
    """``text_a, text_b, doc_id, n_words, place, seed`` at the chosen places of every text with an id.

    A seed is the hash of the ``seed_size`` words from a place on.  Places are
    minimisers: every passage of ``passage`` words holds one, and where two texts
    share a passage they share the places in it.
    """
    size = seed_size(passage)

    def choose(batches):
        for batch in batches:
            for words in hashed_words(batch["text"]):
                starts, hashes = words.windows(size)
                chosen = minimisers(hashes, passage - size + 1, np.searchsorted(starts, words.first))
                at = starts[chosen]
                row = np.searchsorted(words.first, at, "right") - 1
                columns = {"place": (at - words.first[row]).astype(np.int32), "n_words": np.diff(words.first)[row].astype(np.int32),
                           "seed": hashes[chosen].view(np.int64)}
                take = pa.array(row + words.rows.start)
                kept = {c: batch[c].take(take) for c in (*TEXT_KEY, "doc_id")}
                yield pa.RecordBatch.from_pydict({**kept, **columns})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.filter("doc_id is not null").select(*text_key(), "doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        choose, f"text_a long, text_b int, doc_id {kind}, place int, n_words int, seed long")


def shared_places(places: DataFrame) -> DataFrame:
    """``text_a, text_b, owner, places``: the places whose seed a different text holds too.

    One row per distinct text; its owner is the smallest doc_id that has it.  The
    seeds are written first: Spark splits a very frequent key only in a join whose
    other side does not come straight from an aggregate on that key.
    """
    shared = stored(places.groupBy("seed").agg(F.min("text_a").alias("x"), F.max("text_a").alias("y")).filter("x != y").select("seed"),
                    "shared-seeds")
    return (places.join(shared, "seed", "left_semi").groupBy(*TEXT_KEY)
            .agg(F.min("doc_id").alias("owner"), F.collect_set("place").alias("places")))


def texts_to_search(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``text_a, text_b, owner, places, text``: each distinct text with shared places, once for its owner's row."""
    own = docs.filter("doc_id is not null").select(*text_key(), F.col("doc_id").alias("owner"), F.col("text").cast("binary").alias("text"))
    # The id is part of the key, so a large group of copies is spread over the tasks.
    return own.join(shared_places(places), [*TEXT_KEY, "owner"])


def stored_places(docs: DataFrame, passage: int) -> DataFrame:
    return stored(chosen_places(docs, passage), "chosen-places")
