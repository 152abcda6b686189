"""Removal of boilerplate: lines that many sites share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

SKETCH_BITS = 8
# Relative standard error of a sketch with 2^SKETCH_BITS registers.
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)
WHITE = " \t\n\v\f\r"
EDGE = 0  # stands for the neighbour that a text's first or last line lacks


def line_key(line: Column) -> Column:
    """Identity of a line: a hash without the white space around it."""
    return F.xxhash64(F.trim(line, F.lit(WHITE)))


def site_lines(docs: DataFrame) -> DataFrame:
    """``site, line`` for the non-blank lines of every document."""
    lines = F.explode(F.array_distinct(F.split("text", "\n")))
    return docs.select(F.coalesce("source", F.lit("")).alias("site"), lines.alias("text")).filter(
        F.trim("text", F.lit(WHITE)) != "").select("site", line_key(F.col("text")).alias("line"))


def shared_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines that at least ``min_sites`` distinct sites hold.

    Each line has a HyperLogLog sketch of its sites; tasks sketch what they read
    and the sketches merge, so a line on every page costs one sketch a task.
    Estimates within four standard errors of the threshold are settled by an exact
    count of those lines' sites.
    """
    lines = site_lines(docs)
    margin = max(1.0, 4 * SKETCH_ERROR * min_sites)
    spread = stored(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
                    .filter(F.col("sites") >= min_sites - margin), "line-spread")
    near = spread.filter(F.col("sites") <= min_sites + margin).select("line")
    exact = (lines.join(near, "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites))
    return spread.filter(F.col("sites") > min_sites + margin).select("line").union(exact.select("line"))


def text_key() -> list[Column]:
    return [F.xxhash64("text").alias("_text"), F.octet_length("text").alias("_size")]


def lines_in_place(docs: DataFrame) -> DataFrame:
    """``_text, _size, place, line, before, after`` for the non-blank lines of every text; ``EDGE`` stands beyond the first and last."""
    keys = F.array_remove(F.transform(F.split("text", "\n"), line_key), line_key(F.lit("")))
    edge, n = F.array(F.lit(EDGE).cast("long")), F.size("_lines")
    each = F.arrays_zip(F.col("_lines").alias("line"), F.slice(F.concat(edge, "_lines"), F.lit(1), n).alias("before"),
                        F.slice(F.concat("_lines", edge), F.lit(2), n).alias("after"))
    return (docs.filter("text is not null").select(*text_key(), keys.alias("_lines"))
            .select("_text", "_size", F.posexplode(each).alias("place", "x")).select("_text", "_size", "place", "x.*"))


def usual_neighbours(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``line, before, after``: the neighbours that each of ``lines`` has in most places of distinct texts, null where they vary."""
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("other")) for side in ("before", "after")))
    counts = (lines_in_place(docs).join(lines, "line").distinct().select("line", F.inline(sides))
              .groupBy("line", "side", "other").agg(F.count("*").alias("n")))
    usual = (counts.groupBy("line", "side").agg(F.sum("n").alias("all"), F.max(F.struct("n", "other")).alias("top"))
             .withColumn("other", F.when(2 * F.col("top.n") > F.col("all"), F.col("top.other"))))
    return usual.groupBy("line").agg(*(F.max(F.when(F.col("side") == side, F.col("other"))).alias(side) for side in ("before", "after")))


def boilerplate_among(shared: list[dict]) -> set[int]:
    """The boilerplate among a text's lines that many sites share.

    Shared lines that usually follow each other are one block.  A block is boilerplate
    if its surroundings vary.  If all its lines have usual neighbours, up to the ends
    of a text, it is part of a copied document.
    """
    out, block, varies, last = set(), [], False, None
    for x in sorted(shared, key=lambda x: x["place"]):
        if not (last and last["place"] + 1 == x["place"] and last["after"] == x["line"] and x["before"] == last["line"]):
            out.update(block if varies else ())
            block, varies = [], False
        block.append(x["line"])
        varies |= x["before"] is None or x["after"] is None
        last = x
    return out.union(block if varies else ())


def boilerplate_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines on ``min_sites`` sites or more that are boilerplate in any text, and not only lines of copied documents."""
    # Written first, so that Spark can split a large group in the joins.
    usual = stored(usual_neighbours(docs, stored(shared_lines(docs, min_sites), "shared-lines")), "usual-neighbours")
    texts = (lines_in_place(docs).drop("before", "after").join(usual, "line")
             .groupBy("_text", "_size").agg(F.collect_set(F.struct("place", "line", "before", "after")).alias("shared")))

    def judge(batches):
        for batch in batches:
            found = set().union(*map(boilerplate_among, batch["shared"].to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64())], ["line"])

    return texts.select("shared").mapInArrow(judge, "line long").distinct()


def drop_boilerplate(docs: DataFrame, min_sites: int = 6) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus ``n_lines`` and ``n_removed``.

    Boilerplate stands on ``min_sites`` sites or more, among different lines; it goes
    whatever its share of the text.  Lines that have the same neighbours in most
    places, up to the ends of the text, are a copied document: they stay, for
    document de-duplication.  Null texts and blank lines stay as they are; a null
    source is a site of its own; no row is dropped.  What is removed depends on the
    text alone, so repeated rows and copies are treated alike.
    """
    removable = stored(boilerplate_lines(docs, min_sites), "boilerplate")
    # Written first, so that Spark can split a large group of copies in the join.
    own = stored(docs.select(*text_key(), F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
                 .join(removable, "line").groupBy("_text", "_size").agg(F.collect_set("line").alias("_removable")), "removable-lines")
    text = F.col("_row.text")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_removable", line_key(x)))
    rest = [F.col("_row").getField(c).alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    # The row is one column here, so none of its columns can clash with these.  The removable
    # lines grow with the texts, so they are merged with them rather than sent to every task.
    out = (docs.select(F.struct("*").alias("_row"), *text_key()).join(own.hint("merge"), ["_text", "_size"], "left")
           .withColumn("_kept", F.when(F.col("_removable").isNotNull(), kept)))
    return out.select(*rest, F.coalesce(F.array_join("_kept", "\n"), text).alias("text"),
                      F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                      F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long").alias("n_removed"))
