"""Running counts and read positions that change together.

Each commit is a folder of Parquet files that Spark writes, with the counts to add,
and one small marker file.  The marker holds the next offset to read of every
partition and names the folder, so publishing it makes both valid at once; until
then nobody reads the folder.  Two writers that saw the same commit race for the
same marker name: one wins, the other gets ``ConcurrentCommit``.

Positions alone do not tell a late record from a copy.  So a commit also keeps the
offsets that were still absent when its positions passed them: a record that
arrives there later is new, any other record below the positions was read before.

The counts of many small commits can be staged in one folder, divided into parts.  Each
of these commits then only publishes its marker, which names the folder and the part.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.commits import covered_records
from tidemark.operators.sequence import offset_holes
from tidemark.sources.files import SharedFolder
from tidemark.sources.tables import PARTITION_KEY, RECORD_KEY

COUNTS, ABSENT, LATE = "counts", "absent", "late"
ABSENT_DDL = "topic string, partition int, from_offset long, until_offset long"
LATE_DDL = "topic string, partition int, offset long"
POSITIONS_DDL = "topic string, partition int, offset long"
# After so many commits their counts are added up once, so that reading stays cheap.
FOLD_AFTER = 1000


class ConcurrentCommit(RuntimeError):
    """Another writer committed after this one had read the positions."""


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def absent_offsets(read: DataFrame, starts: DataFrame) -> DataFrame:
    """Offsets between a partition's start and its last record in ``read`` that no record has.

    Both have ``topic, partition, offset``; ``starts`` holds the first offset to read.
    """
    before = starts.select(*PARTITION_KEY, (F.col("offset") - 1).alias("offset")).join(read.select(*PARTITION_KEY).distinct(), PARTITION_KEY)
    return offset_holes(read.select(*RECORD_KEY).unionByName(before)).drop("size")


@dataclass(frozen=True)
class StagedCounts:
    """One part of the counts that ``CommittedCounts.stage`` wrote, for one commit to come."""

    attempt: str
    schema: str
    part: int


class CommittedCounts:
    """A folder of counts per key and read positions, on any file system that Spark reaches and that renames atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._markers = SharedFolder(spark, f"{self.root}/commits")
        self._data = {kind: SharedFolder(spark, f"{self.root}/{kind}") for kind in (COUNTS, ABSENT, LATE)}
        self._newest_read: dict = {"number": None}  # markers never change

    def version(self) -> int:
        """The number of the newest commit, 0 if there is none."""
        return max((int(n[:-5]) for n in self._markers.names() if n[:-5].isdigit()), default=0)

    def _marker(self, version: int | None) -> dict:
        version = self.version() if version is None else version
        if not version:
            return {"number": 0, "base": 0, "schema": None, "positions": []}
        if self._newest_read["number"] != version:
            self._newest_read = json.loads(self._markers.read(f"{version:020d}.json"))
        return self._newest_read

    def positions(self, version: int | None = None, topic: str | None = None) -> dict:
        """The next offset to read as ``{(topic, partition): offset}``."""
        return {(t, p): o for t, p, o in self._marker(version)["positions"] if topic is None or t == topic}

    def ledger(self, version: int | None = None) -> DataFrame:
        """The positions as a table."""
        return self.spark.createDataFrame([(t, p, o) for (t, p), o in self.positions(version).items()], POSITIONS_DDL)

    def _written(self, kind: str, schema: str, first: int, last: int) -> DataFrame:
        part = F.coalesce("part", F.lit(0)).alias("part")  # only staged rows have one
        valid = (self.spark.read.schema("number long, attempt string, part long").json(f"{self.root}/commits")
                 .where(F.col("number").between(first, last)).select("attempt", part))
        rows = self.spark.read.schema(f"{schema}, part long, attempt string").parquet(f"{self.root}/{kind}").withColumn("part", part)
        return rows.join(valid, ["attempt", "part"], "left_semi").drop("attempt", "part")

    def totals(self, version: int | None = None) -> DataFrame:
        """The counts of all commits, added up per key."""
        marker = self._marker(version)
        if not marker["schema"]:
            raise KeyError(f"no counts in {self.root}")
        rows = self._written(COUNTS, marker["schema"], marker["base"], marker["number"])
        key, value = rows.columns
        return rows.groupBy(key).agg(F.sum(value).cast("long").alias(value))

    def new_among(self, passed: DataFrame, version: int) -> DataFrame:
        """The rows below the positions that were never read: their offsets were absent, and did not arrive since."""
        absent = covered_records(passed, self._written(ABSENT, ABSENT_DDL, 0, version)).dropDuplicates(RECORD_KEY)
        return absent.join(self._written(LATE, LATE_DDL, 0, version), RECORD_KEY, "left_anti")

    def stage(self, counts: DataFrame) -> StagedCounts:
        """Write the counts (key, value, part) of many commits at once; each takes its part with ``replace(staged, part=n)``.

        Parts are numbered from 1.  Nobody reads a part before its commit.
        """
        attempt = f"a{uuid.uuid4().hex}"
        counts.write.parquet(f"{self.root}/{COUNTS}/attempt={attempt}")
        return StagedCounts(attempt, _schema(counts.drop("part")), 1)

    def commit(self, version: int, counts: DataFrame | StagedCounts | None = None, positions: dict | None = None, replace: bool = False,
               absent: DataFrame | None = None, late: DataFrame | None = None) -> int:
        """Add ``counts`` (key, value) and move to ``positions``, both or neither, on top of commit ``version``.

        With ``replace`` the counts take the place of all earlier ones.  What is not
        given stays.  Raises ``ConcurrentCommit`` if there is a newer commit.
        """
        staged = counts if isinstance(counts, StagedCounts) else None
        # Publishing finds a newer commit too.  Looking first saves writing in vain, but lists all markers.
        if staged is None and self.version() != version:
            raise ConcurrentCommit(f"another writer committed after commit {version}")
        before, number = self._marker(version), version + 1
        attempt, part = (staged.attempt, staged.part) if staged else (f"a{uuid.uuid4().hex}", 0)
        schema = before["schema"]
        if staged:
            schema, counts = staged.schema, None
        elif counts is not None:
            schema = _schema(counts)
        written = {kind: rows for kind, rows in ((COUNTS, counts), (ABSENT, absent), (LATE, late)) if rows is not None}
        for kind, rows in written.items():
            rows = rows.withColumn("part", F.lit(part).cast("long")) if staged else rows
            rows.write.parquet(f"{self.root}/{kind}/attempt={attempt}")
        marker = {"number": number, "base": number if replace else before["base"], "attempt": attempt, "part": part, "schema": schema,
                  "positions": before["positions"] if positions is None else sorted((t, p, o) for (t, p), o in positions.items())}
        try:
            self._markers.publish(f"{number:020d}.json", json.dumps(marker))
        except FileExistsError:
            for kind in written:  # written by this call, and never valid
                self._data[kind].delete(f"attempt={attempt}")
            raise ConcurrentCommit(f"another writer made commit {number}") from None
        self._newest_read = marker
        return number

    def fold(self, after: int = FOLD_AFTER) -> None:
        """Put one set of counts in the place of those of the last ``after`` commits or more."""
        marker = self._marker(None)
        if marker["number"] - marker["base"] >= after:
            self.commit(marker["number"], self.totals(marker["number"]), replace=True)
