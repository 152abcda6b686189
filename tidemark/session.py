"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in the library is written for: adaptive execution (runtime
# coalescing of shuffle partitions, skew-join splitting and broadcast of sides
# measured small at runtime) and a UTC session clock for display.  Results do
# not depend on the session time zone: event times are zone-less.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, result stores and lineage cuts live below it, so that
    every executor and a restarted driver see the same files.  The library never
    picks a machine-local folder itself: configure the setting on the cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a Spark Connect session: the setting must come from the conf
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path and sc is not None and sc.master.startswith("local"):
        # Local mode runs every task on this machine, so a local folder is shared.
        import tempfile
        path = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "and the driver share (for example an HDFS or object-store path)")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_uri(spark: SparkSession, name: str) -> str:
    """A path for a new folder below the shared folder, as Spark's own readers and writers take it.

    The folder does not exist yet; whatever writes there first creates it.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return the table read back.

    Cuts the lineage at a point every executor can read again, so a lost
    executor never repeats the work before it.
    """
    path = new_run_uri(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
