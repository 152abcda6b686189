"""Static and streaming readers for the tables a deployment keeps.

A table is a Parquet file or folder named ``<name>.parquet`` under a base path.
Raw records have the schema a stream source delivers: binary key and value plus
topic, partition, offset and append timestamp.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.files import is_file

RAW_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

RECORD_KEY = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]

LEDGER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

RESULT_SCHEMA = T.StructType([
    T.StructField("log_time", T.TimestampNTZType()),
    T.StructField("log_count", T.LongType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

LOG_TABLE = "log_records"
TEXT_TABLE = "text_records"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_records(spark: SparkSession, base: str, tables=(LOG_TABLE, TEXT_TABLE)) -> DataFrame:
    """Raw records of one or more record tables, as one DataFrame."""
    return reduce(DataFrame.unionByName, (spark.read.schema(RAW_RECORD_SCHEMA).parquet(table_path(base, t)) for t in tables))


def stream_records(spark: SparkSession, base: str, tables=(LOG_TABLE, TEXT_TABLE),
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records of record tables read as a file stream.

    The schema is declared, never inferred.  A table may be one Parquet file
    (streamed through a name filter on its folder) or a folder of files, in
    which case files landing later become later micro-batches.
    """
    frames = []
    for t in tables:
        reader = spark.readStream.schema(RAW_RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        frames.append(_file_stream(spark, reader, table_path(base, t)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records landing as Parquet files in ``path``, in landing order."""
    reader = spark.readStream.schema(RAW_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _file_stream(spark: SparkSession, reader, path: str) -> DataFrame:
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
