"""Extra input columns, also ones with names that the operators use, change no result and stay where rows are kept."""

import pytest

from tests.llm.helpers import documents
from tidemark.llm.decontamination import benchmark_leaks, drop_leaks
from tidemark.llm.line_dedup import drop_boilerplate
from tidemark.llm.packing import pack_documents
from tidemark.llm.passage_graph import drop_repeated_passages
from tidemark.llm.quality_rules import quality_rules
from tidemark.llm.simhash import drop_near_duplicates, near_duplicates
from tidemark.llm.suffix_dedup import repeated_passages
from tidemark.llm.token_counts import token_counts
from tidemark.llm.token_files import token_file_round_trip
from tidemark.llm.vocabulary import word_vocabulary

NAMES = ["_text", "_row", "_size", "_kept", "_cut", "_removable", "_leaked", "_id", "_key", "_doc", "line", "group", "fingerprint", "component_id",
         "owner", "place", "seed", "n_words", "n_tokens", "length", "rank", "start", "piece", "stratum", "item_id", "ids", "text_a", "text_key"]
ITEM = " ".join(f"item{i}" for i in range(20))


@pytest.fixture(scope="module")
def tables(spark):
    long = " ".join(f"w{i}" for i in range(90))
    texts = [None, "", long, long, f"start {long} end", f"before {ITEM} after", *(f"page {i} alone\nshared line" for i in range(8))]
    docs = documents(spark, texts, source=[f"s{i}" for i in range(len(texts))])
    extra = docs.selectExpr("*", *(f"'x' as `{n}`" for n in NAMES))
    return docs, extra, spark.createDataFrame([(1, ITEM)], "item_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")


def plain(df):
    return sorted((str(r) for r in df.collect()))


@pytest.mark.parametrize("name", ["near", "passages", "removed", "counts", "files", "leaks", "quality"])
def test_results_are_the_same(tables, name):
    docs, extra, benchmark, labels = tables
    operator = {"near": lambda d: near_duplicates(d).drop("group"), "passages": repeated_passages, "removed": drop_repeated_passages,
                "counts": lambda d: token_counts(d, word_vocabulary()), "files": lambda d: token_file_round_trip(d, word_vocabulary()),
                "leaks": lambda d: benchmark_leaks(d, benchmark), "quality": lambda d: quality_rules(d, labels)}[name]
    kept = operator(docs)
    assert plain(kept) == plain(operator(extra).select(*kept.columns)) != []


def test_packing_ignores_them(tables):
    docs, extra, *_ = tables
    assert pack_documents(extra, word_vocabulary()).count() == pack_documents(docs, word_vocabulary()).count() == docs.count()


@pytest.mark.parametrize("name", ["near", "leaks", "lines"])
def test_kept_rows_keep_them(tables, name):
    docs, extra, benchmark, _ = tables
    operator = {"near": drop_near_duplicates, "leaks": lambda d: drop_leaks(d, benchmark), "lines": drop_boilerplate}[name]
    few, many = operator(docs), operator(extra)
    assert set(extra.columns) <= set(many.columns)
    assert plain(few.select("doc_id", "text")) == plain(many.select("doc_id", "text"))
    assert {r["_row"] for r in many.select("_row").collect()} == {"x"}
