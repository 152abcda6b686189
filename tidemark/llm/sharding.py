"""Shards of a training corpus by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no table of
nodes is kept, and one more shard takes its fair share of rows from all others
while no other row moves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_uri, stored

# The generator of the published algorithm; its state is an unsigned 64-bit number.
MULTIPLIER = Decimal(2862933555777941757)
STATES = Decimal(2**64)
_UNSIGNED = "decimal(20,0)"
# Jumps that nearly every key is done with; they grow with the logarithm of the shards.
USUAL_JUMPS = 32


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a 64-bit key, as the published algorithm gives it."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(x: Column, _: Column) -> Column:
        state = (x["state"] * MULTIPLIER + 1) % STATES
        ahead = (x["next"] + 1) * (F.lit(float(2**31)) / (F.floor(state / F.lit(2**33)) + 1).cast("double"))
        moved = F.struct(state.cast(_UNSIGNED).alias("state"), x["next"].alias("shard"), F.floor(ahead).cast("long").alias("next"))
        return F.when(x["next"] < shards, moved).otherwise(x)

    unsigned = F.when(key < 0, key.cast(_UNSIGNED) + STATES).otherwise(key.cast(_UNSIGNED)).cast(_UNSIGNED)
    start = F.struct(unsigned.alias("state"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start, jump)
    if shards > USUAL_JUMPS:  # each jump moves on by one shard at least
        found = F.when(found["next"] >= shards, found).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(shards)), found, jump))
    return found["shard"].cast("int")


def shard_of(shards: int, *key: str) -> Column:
    """The shard of a row by its key columns, of any type; rows without a key share one shard."""
    return jump_hash(F.xxhash64(*key), shards)


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` to one folder per shard below ``path``: ``shard=0``, ``shard=1``, ...

    A row's shard follows from ``key`` alone, so repeated rows and rows without a key
    lie together.  Spark splits large shards into several files and tasks.  An
    input column ``shard`` or ``slot`` is replaced.
    """
    placed = docs.withColumn("shard", shard_of(shards, key)).drop("slot")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The written rows with ``shard`` and ``slot``, their place in the shard, from 0 without gaps.

    A row's place is that in its file plus the rows of the shard's files before it, so
    no row is sorted or moved.  ``schema`` describes the other columns.
    """
    rows = spark.read.schema(f"{schema}, shard int").parquet(path)
    place = rows.metadataColumn("_metadata")
    # One row per file.  Written first, so that Spark knows its size and moves no text to join it.
    files = rows.groupBy("shard", place["file_path"].alias("file")).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first = stored(files.select("file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")), "shard-files")
    # The row is one column here, so none of its columns can clash with these.
    placed = rows.select(F.struct("*").alias("row"), place["file_path"].alias("file"), place["row_index"].alias("place"))
    return placed.join(first, "file").select("row.*", (F.col("first") + F.col("place")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` written to a new folder of shards and read back with ``shard`` and ``slot``."""
    kept = docs.drop("shard", "slot")
    path = new_run_uri(docs.sparkSession, "shards")
    write_shards(kept, path, shards, key)
    return read_shards(docs.sparkSession, path, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema))
