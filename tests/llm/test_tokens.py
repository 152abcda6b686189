import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.helpers import documents
from tidemark.llm.packing import best_fit_decreasing, pack_documents
from tidemark.llm.token_counts import merged_length, token_counts
from tidemark.llm.token_files import CorruptFrame, TokenFileReader, read_token_files, write_token_files
from tidemark.llm.vocabulary import word_vocabulary
from tidemark.session import new_run_uri

# Made-up texts with case, marks, white space and special strings that tokenisers treat apart.
ODD_TEXTS = [
    "The quick brown fox, it's 42 times faster...", None, "", " \t\n ", "ÀÉÎõü straße ŒUVRE µm ªº",
    "J̌ahr été ́x", "ΣΟΦΟΣ İstanbul ıI", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "a b c\x1cd\x85e", "日本語 текст 😀😀 👩‍👩‍👧", "don't WE'LL 'S x'", "!!!??? ...,,, a.,b .,a", "x" * 5000, "ab, " * 3000,
    "same text", "same text", "naïve café.", "١٢٣ ⅷ ²",
]


def library_ids(text):
    library = Tokenizer.from_file(word_vocabulary())
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_librarys(spark):
    rows = {r["doc_id"]: r for r in token_counts(documents(spark, ODD_TEXTS), word_vocabulary()).collect()}
    for i, text in enumerate(ODD_TEXTS):
        n = len(library_ids(text))
        assert (rows[i]["n_bytes"], rows[i]["n_tokens"], rows[i]["over_limit"]) == (len((text or "").encode()), n, n > 2048), text


def test_counts_equal_the_librarys_on_real_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts(docs, word_vocabulary()).collect()}
    assert got == {r["doc_id"]: len(library_ids(r["text"])) for r in docs.collect()}


def test_merging_takes_the_lowest_rank_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2, ("x", "x"): 3}
    assert merged_length(list("abc"), ranks) == 1
    assert merged_length(list("xxxxx"), ranks) == 3
    assert merged_length([], ranks) == 0


def plain_best_fit(lengths, capacity):
    bins = []
    for n in sorted(lengths, reverse=True):
        fits = [b for b in bins if b[0] >= n]
        if fits:
            min(fits)[0] -= n
        else:
            bins.append([capacity - n])
    return len(bins)


@pytest.mark.parametrize("seed", range(5))
def test_runs_pack_like_one_by_one(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 5, 7, 11, 30, 33, 50, 64, rng.randint(1, 64)]) for _ in range(400)]
    histogram = defaultdict(int)
    for n in lengths:
        histogram[n] += 1
    runs = best_fit_decreasing(histogram, 64)
    filled = defaultdict(list)
    for i, (length, first, first_bin, per_bin, offset) in enumerate(runs):
        last = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else histogram[length]
        for r in range(last - first):
            filled[first_bin + r // per_bin].append((offset + r % per_bin * length, length))
    assert sum(map(len, filled.values())) == len(lengths)
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(filled) == plain_best_fit(lengths, 64)


def test_packed_pieces_cover_every_document_without_gaps(spark):
    rows = pack_documents(documents(spark, ODD_TEXTS), word_vocabulary(), capacity=100).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*library_ids(text), 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (k, at, len(ids[at:at + 100]), zlib.crc32(ids[at:at + 100].tobytes())) for k, at in enumerate(range(0, len(ids), 100))]
    for parts in bins.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert len(bins) == plain_best_fit([r["length"] for r in rows], 100)


def test_an_empty_table_packs_and_writes_nothing(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert pack_documents(docs, word_vocabulary()).count() == 0
    assert token_counts(docs, word_vocabulary()).count() == 0
    folder = new_run_uri(spark, "test")
    write_token_files(docs, folder, word_vocabulary())
    assert read_token_files(spark, folder).count() == 0


def test_token_files_round_trip_in_order(spark):
    ids = [7 * i % 18 - 3 for i in range(18)]
    docs = documents(spark, ODD_TEXTS, doc_id=[*ids[:-1], None])
    folder = new_run_uri(spark, "test")
    write_token_files(docs, folder, word_vocabulary())
    rows, start = read_token_files(spark, folder).orderBy("start").collect(), 0
    texts = dict(zip([*ids[:-1], None], ODD_TEXTS))
    assert [r["doc_id"] for r in rows] == [None, *sorted(ids[:-1])]
    for r in rows:
        expected = np.array([*library_ids(texts[r["doc_id"]]), 2], "<u4").tobytes()
        assert (r["start"], bytes(r["ids"]), r["ids_crc32"]) == (start, expected, zlib.crc32(expected))
        start += r["n_tokens"]
    some = read_token_files(spark, folder, wanted=[-3, 5]).collect()
    assert {r["doc_id"] for r in some} == {-3, 5}


def test_a_damaged_frame_is_reported(spark, tmp_path):
    import io

    from tidemark.llm.token_files import TokenFileWriter
    out = io.BytesIO()
    writer = TokenFileWriter(out)
    writer.add(1, b"abcd" * 10)
    writer.add(2, b"efgh" * 10)
    writer.close()
    reader = TokenFileReader(out)
    assert [ids for _, ids in reader.documents([2])] == [b"efgh" * 10]
    reader.entries = reader.entries.copy()
    reader.entries["checksum"][0] += 1
    with pytest.raises(CorruptFrame):
        reader.frame(0)
