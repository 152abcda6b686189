"""Toxicity scores from boosted trees over dense text features, calibrated with isotonic regression."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = {"you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "euch", "ihr",
                 "tu", "toi", "te", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros"}
# Digits and signs written in place of letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())

HIT, HIDDEN, SECOND, MIXED, SHOUTED = 1, 2, 4, 8, 16
FEATURES = ["hits_per_word", "log_hits", "densest_window", "hidden_per_word", "near_second_person", "mixed_per_word",
            "shouted_per_word", "capitals_per_letter", "punctuation_per_byte", "exclamations_per_word"]
WINDOW, NEAR = 50, 5
FOLDS = 3
PRIOR_ROWS = 50
REMEMBERED_CHUNKS = 500_000


class ChunkSigns(dict):
    """What a white-space-delimited chunk shows, as a sum of flags."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, chunk: bytes) -> int:
        text = chunk.decode("utf-8", "replace")
        core = re.sub(r"^\W+|\W+$", "", text)
        word, signs = core.lower(), 0
        if word in self.lexicon:
            signs |= HIT
        elif not word.isalpha() or re.search(r"(.)\1\1", word):
            plain = re.sub(r"[\W\d_]", "", text.lower().translate(LOOKALIKES))
            if plain in self.lexicon or re.sub(r"(.)\1+", r"\1", plain) in self.lexicon:
                signs |= HIT | HIDDEN
        if word in SECOND_PERSON:
            signs |= SECOND
        if re.search(r"[^\W\d_][\d@$*!#%]+[^\W\d_]", text):
            signs |= MIXED
        if len(core) > 2 and core.isupper():
            signs |= SHOUTED
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        self[chunk] = signs
        return signs


def text_features(text: bytes, signs: ChunkSigns) -> list[float]:
    """The values of ``FEATURES`` for one text; all zero if it has no words."""
    seen = np.frombuffer(bytes(map(signs.__getitem__, text.split())), np.uint8)
    n = len(seen)
    if not n:
        return [0.0] * len(FEATURES)
    hits = np.flatnonzero(seen & HIT)
    densest = near = 0
    if len(hits):
        densest = int((np.searchsorted(hits, hits + WINDOW) - np.arange(len(hits))).max())
        second = np.flatnonzero(seen & SECOND)
        near = int((np.searchsorted(second, hits + NEAR, "right") > np.searchsorted(second, hits - NEAR)).sum())
    hidden, mixed, shouted = (np.count_nonzero(seen & flag) / n for flag in (HIDDEN, MIXED, SHOUTED))
    letters, capitals, marks = (len(text) - len(text.translate(None, chars)) for chars in (LETTERS, CAPITALS, PUNCTUATION))
    return [len(hits) / n, float(np.log1p(len(hits))), float(densest), hidden, near / max(1, len(hits)), mixed, shouted,
            capitals / max(1, letters), marks / len(text), text.count(b"!") / n]


def feature_column(text, lexicon: frozenset[str]):
    """``FEATURES`` of a text column as an array of doubles; a null text is empty."""
    signs = ChunkSigns(lexicon)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t or b"", signs) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return features(text.cast("binary"))


@dataclass
class ToxicityModel:
    """A fitted scorer; without trees (labels of one kind only), the share of toxic labels is every score."""

    lexicon: frozenset[str]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1 added; it depends on the text alone."""
        if self.trees is None:
            return docs.withColumn(column, F.lit(self.base_rate))
        # Only these two columns meet the models, so no column of docs can clash with theirs.
        row = docs.select(F.struct("*").alias("_row"), feature_column(docs["text"], self.lexicon).alias("_features"))
        scored = self.calibration.transform(_margins(self.trees, row))
        kept = [F.col("_row").getField(c).alias(c) for c in docs.columns if c != column]
        return scored.select(*kept, F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0)).alias(column))


def _margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    out = trees.transform(rows.withColumn("_vector", array_to_vector("_features")))
    return out.withColumn("_margin", vector_to_array("probability")[1])


def toxic_words(labelled: DataFrame, min_docs: int, min_ratio: float, size: int) -> list[frozenset[str]]:
    """Words that several toxic texts hold and few others do, once for each fold and once for all rows.

    A word needs ``min_docs`` toxic texts and to be ``min_ratio`` times as frequent
    there as elsewhere; the ``size`` most frequent stay.  The list of a fold is
    learned without it, so that its rows show how the words do on unseen texts.
    """
    bad, good = F.col("toxic"), 1 - F.col("toxic")
    each = F.array(*(F.coalesce(F.sum(F.when(F.col("fold") == f, x)), F.lit(0)) for x in (bad, good) for f in range(FOLDS)))
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    found = (labelled.select("fold", "toxic", words.alias("word")).filter(F.length("word") > 2).groupBy("word")
             .agg(F.sum(bad).alias("bad"), F.sum(good).alias("good"), each.alias("n"))
             .filter((F.col("bad") >= min_docs) & (F.col("bad") > F.col("good"))).collect())
    total = np.array(labelled.agg(each.alias("n")).first()["n"])
    table = np.array([r["n"] for r in found], dtype=float).reshape(-1, 2 * FOLDS)
    lists = []
    for left_out in (*range(FOLDS), None):
        used = np.array([f != left_out for f in range(FOLDS)])
        (b, g), (all_b, all_g) = ((n[..., :FOLDS] @ used, n[..., FOLDS:] @ used) for n in (table, total))
        fits = (b >= min_docs) & ((b + 0.5) / (all_b + 1) >= min_ratio * (g + 0.5) / (all_g + 1))
        best = sorted(np.flatnonzero(fits), key=lambda i: (-b[i], found[i]["word"]))[:size]
        lists.append(frozenset(found[i]["word"] for i in best))
    return lists


def held_out(doc_id="doc_id"):
    """Whether a document's labels are kept from training: every fourth, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_docs: int = 3, min_ratio: float = 20.0,
                 max_words: int = 1000) -> ToxicityModel:
    """Fit lexicon, trees and calibration on labelled documents that are not held out.

    Fitting uses a sample of at most about ``max_rows`` labelled rows, chosen by a
    hash of the id.  Rows without a label or an id are left out; a document
    labelled twice counts as toxic if one label says so.  Trees and calibration see
    features from word lists that were learned without the row's own fold; one fold
    calibrates, and the trees do not see it.
    """
    known = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    sample = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id")
                    .withColumn("fold", F.pmod(F.hash("text"), F.lit(FOLDS))), "toxicity-sample")
    base = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if base in (0.0, 1.0):
        return ToxicityModel(frozenset(), base)
    *by_fold, lexicon = toxic_words(sample, min_docs, min_ratio, max_words)
    parts = [sample.filter(F.col("fold") == f) for f in range(FOLDS)]
    rows = reduce(DataFrame.union, (p.select("fold", F.col("toxic").cast("double"), feature_column(p["text"], own).alias("_features"))
                                    for p, own in zip(parts, by_fold)))
    rows = stored(rows.coalesce(FOLDS), "toxicity-features").withColumn("_vector", array_to_vector("_features"))
    kinds = rows.select("fold", "toxic").distinct().count()
    apart = kinds == 2 * FOLDS  # a tiny sample calibrates on the rows it has
    gbt = GBTClassifier(featuresCol="_vector", labelCol="toxic", predictionCol="_class", maxDepth=3, maxIter=12,
                        stepSize=0.3, minInstancesPerNode=5, seed=1)
    trees = gbt.fit(rows.filter("fold > 0") if apart else rows)
    seen = _margins(trees, rows.filter("fold = 0") if apart else rows).select("_margin", "toxic", F.lit(1.0).alias("weight"))
    # As if PRIOR_ROWS more rows, spread like these, had the average label: a few rows alone prove no high score.
    prior = seen.select("_margin", F.lit(float(base)), F.lit(PRIOR_ROWS / max(1, seen.count())))
    isotonic = IsotonicRegression(featuresCol="_margin", labelCol="toxic", weightCol="weight", predictionCol="_score")
    return ToxicityModel(lexicon, base, trees, isotonic.fit(seen.union(prior)))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``predicted`` is 1 from ``threshold`` on.  Null and empty texts are scored as
    texts without words; repeated rows are kept; other columns are ignored.
    """
    return (fit_toxicity(docs, labels).score(docs.select("doc_id", "text"))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return fit_toxicity(docs, labels).score(rows).filter(F.col("score") < threshold).select("row.*")
