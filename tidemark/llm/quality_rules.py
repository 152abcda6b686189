"""Quality rules whose cutoffs are proven, on labelled rows, to reject few good documents."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# What each rule limits, and the cutoffs it may take, from lax to strict.  A document fails a rule above its cutoff.
RULES = {
    "symbols_per_char": ("n_symbols / greatest(word_chars, 1)", [0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01]),
    "long_words": ("word_chars / greatest(n_words, 1)", [30, 20, 15, 12, 10, 9, 8]),
    "duplicate_lines_per_word": ("n_dup_lines / greatest(n_words, 1)", [0.5, 0.2, 0.1, 0.05, 0.02, 0.01]),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", [0.45, 0.4, 0.3, 0.2, 0.15, 0.1]),
}
# The order in which cutoffs are tried: all rules grow strict together and end with their strictest cutoffs.
STEPS = [(rule, cuts[-left]) for left in range(max(len(c) for _, c in RULES.values()), 0, -1)
         for rule, (_, cuts) in RULES.items() if left <= len(cuts)]


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words covered by windows of ``size`` words that occur twice or more in the text."""
    if len(words) <= size:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words])
    window = ids[:len(ids) - size + 1]
    for k in range(1, size):  # number the distinct windows, one word longer each time
        window = np.unique(window * len(number) + ids[k:len(ids) - size + 1 + k], return_inverse=True)[1]
    again = (np.bincount(window) > 1)[window]
    covered = np.zeros(len(ids), bool)
    for k in range(size):
        covered[k:len(ids) - size + 1 + k] |= again
    return int(covered.sum())


def measures(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES``; a null text has none of anything."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` (the language), ``copy`` (equal for equal texts) and the measures of every whole text."""
    def measure(batches):
        for batch in batches:
            columns = np.array([measures(t) for t in batch["text"].to_pylist()], np.int64).reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["stratum"], batch["copy"], *map(pa.array, columns)],
                                             ["doc_id", "stratum", "copy", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), F.xxhash64("text").alias("copy"), "text").mapInArrow(
        measure, f"doc_id {kind}, stratum string, copy long, " + ", ".join(f"{m} long" for m in MEASURES))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed from its largest term down."""
    if k >= n:
        return 1.0
    log_term = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total, term = 0.0, 1.0
    for i in range(k, -1, -1):
        total += term
        term *= i * (1 - p) / ((n - i + 1) * p)
        if i < n * p and term < 1e-12 * total:
            break
    return min(1.0, math.exp(log_term + math.log(total)))


def is_safe(rejected: int, good: int, risk: float, error: float) -> bool:
    """Whether the exact upper confidence bound of the false-rejection rate is at most ``risk``."""
    return good > 0 and binomial_at_most(rejected, good, risk) <= error


def strictest_safe(above: np.ndarray, counts: np.ndarray, risk: float, error: float) -> dict[str, float]:
    """The cutoffs that one stratum's good documents prove safe together.

    ``above`` holds, for each rule, how many of its cutoffs a document is above, and
    ``counts`` how many documents are alike.  The steps are tried in their fixed order,
    each on the documents that any rule would then reject.  A rule whose step fails
    keeps its last cutoff, and the others go on.  Until the first failure the order
    does not depend on the documents, so no test but the first unsafe one can do harm,
    and each has nine tenths of ``error``.  Each failure may come at any step, so the
    later tests have a tenth of that divided by the number of steps.
    """
    taken: dict[str, float] = {}
    failed: set[str] = set()
    rejected = np.zeros(len(counts), bool)
    for rule, cut in STEPS:
        if rule in failed:
            continue
        cuts = RULES[rule][1]
        then = rejected | (above[:, list(RULES).index(rule)] >= len(cuts) - cuts.index(cut))
        if is_safe(int(counts[then].sum()), int(counts.sum()), risk, 0.9 * error * (0.1 / len(STEPS)) ** len(failed)):
            taken[rule], rejected = cut, then
        else:
            failed.add(rule)
    return taken


def safe_cutoffs(rows: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> dict[tuple[str, str], float]:
    """The strictest proven cutoff for each stratum and rule.

    On all labelled good documents that pass the base rules, a cutoff is taken only
    if the exact binomial bound shows that all rules together reject at most ``risk``
    of the stratum's good documents.  ``error`` is the chance that this is wrong for
    any stratum; it is divided by their number.  Strata with too few labels to prove
    anything (under about 220, with four strata) get no cutoff.  Copies are no further
    evidence: each ``doc_id`` counts once, and so does each text in its stratum.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    above = [F.expr(" + ".join(f"int({of} > {cut})" for cut in cuts)).alias(rule) for rule, (of, cuts) in RULES.items()]
    strata: dict[str, list] = {}
    one_each = (rows.filter("not base_failed").join(good, "doc_id").groupBy("doc_id").agg(F.min(F.struct("stratum", "copy", *above)).alias("text"))
                .select("text.*").distinct())
    for r in one_each.groupBy("stratum", *RULES).agg(F.count("*").alias("n")).collect():
        strata.setdefault(r["stratum"], []).append([*(r[rule] for rule in RULES), r["n"]])
    tables = {stratum: np.array(alike) for stratum, alike in strata.items()}
    return {(stratum, rule): cut for stratum, x in tables.items()
            for rule, cut in strictest_safe(x[:, :-1], x[:, -1], risk, error / len(tables)).items()}


def quality_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Judge every document: ``doc_id``, the measures, ``base_failed`` and ``kept``.

    The base rules reject texts of under 50 words and texts with over half of their
    words in repeated three-word windows.  The others face the cutoffs of
    ``safe_cutoffs`` for their language.  A null text has no words and fails; a null
    language is a stratum of its own; repeated rows are judged alike and all kept.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(measured(docs).withColumn("base_failed", base_failed), "quality-measures")
    cutoffs = safe_cutoffs(rows, labels, risk, error)
    rejected = F.lit(False)
    for (stratum, rule), cut in cutoffs.items():
        rejected = rejected | ((F.col("stratum") == stratum) & F.expr(f"{RULES[rule][0]} > {cut}"))
    return rows.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("stratum", "copy")
