"""tidemark: restartable analytics over partitioned message streams, on Spark.

The library reads raw stream records (key, value, topic, partition, offset,
timestamp), turns log lines into per-minute ERROR counts and text into word
counts, and keeps read progress in one of three ways: a Structured Streaming
checkpoint, consumer-group commits written after the output (at least once),
or an offset ledger committed together with the results (exactly once).

Every transform is a function from DataFrames to a DataFrame, so the same code
runs on static tables and inside ``foreachBatch`` of a stream.
"""

__version__ = "0.1.0"
