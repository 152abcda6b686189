"""Token counts by byte-pair merging, without producing token ids."""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vocabulary import ChunkMemo, MergeRanks, chunks


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging the lowest-ranked adjacent pair until none is left.

    The symbols form a linked list; a heap holds the rank and place of every
    mergeable pair.  Each merge joins two symbols, so the length is the initial
    number of symbols minus the merges.
    """
    n = len(symbols)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    symbols, merges = [*symbols], 0
    while heap:
        rank, i = heappop(heap)
        j = right[i]
        # An entry is stale if either symbol has been merged since it was pushed.
        if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i], symbols[j] = symbols[i] + symbols[j], None
        right[i] = right[j]
        merges += 1
        if right[i] < n:
            left[right[i]] = i
            if (r := ranks.get((symbols[i], symbols[right[i]]))) is not None:
                heappush(heap, (r, i))
        if left[i] >= 0 and (r := ranks.get((symbols[left[i]], symbols[i]))) is not None:
            heappush(heap, (r, left[i]))
    return n - merges


class TokenCounts(ChunkMemo):
    """Chunk to number of tokens."""

    def __init__(self, path: str):
        super().__init__(path)
        self.merges = MergeRanks(path)

    def of_piece(self, piece: str) -> int:
        return merged_length([*piece[:-1], piece[-1] + self.merges.word_end], self.merges.ranks)

    def of_text(self, text: str) -> int:
        special = len(self.merges.special.findall(text))
        pieces = (p for part in self.merges.special.split(text)
                  for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)))
        return special + sum(map(self.of_piece, pieces))

    def count(self, text: bytes | None) -> int:
        return sum(map(self.__getitem__, chunks(text or b"")))


@lru_cache(maxsize=2)
def _counts(path: str) -> TokenCounts:
    return TokenCounts(path)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One output row per input row: ``doc_id, n_bytes, n_tokens, over_limit``.  A
    null text counts as empty (0 bytes, 0 tokens); repeated rows and null ids are
    kept as they are; other input columns are ignored.  No begin, end or padding
    tokens are counted; a special token's string inside a text is one token.
    """
    def count(batches):
        memo = _counts(vocabulary)
        for batch in batches:
            n = [memo.count(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(n, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("binary")
    return (docs.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        text.alias("text"))
            .mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
