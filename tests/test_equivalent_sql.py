"""Queries compared with their equivalent SQL, run by DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest

from tidemark.operators import commits, ledger, records
from tidemark.plans import catalog

TABLES = ["log_records", "text_records", "kafka_offset", "error_log", "group_commits", "topic_partitions"]

CASES = {
    "read_offsets": ledger.READ_OFFSETS_SQL,
    "partition_counts": ledger.PARTITION_COUNTS_SQL,
    "resume_offsets": ledger.RESUME_OFFSETS_SQL,
    "orphan_ledger_rows": ledger.ORPHAN_LEDGER_ROWS_SQL,
    "insert_if_absent": ledger.INSERT_IF_ABSENT_SQL,
    "detect_offset_gaps": ledger.DETECT_OFFSET_GAPS_SQL,
    "ledger_backlog": ledger.LEDGER_BACKLOG_SQL,
    "offsets_for_time": ledger.OFFSETS_FOR_TIME_SQL,
    "committed_positions": commits.COMMITTED_POSITIONS_SQL,
    "consumer_group_lag": commits.CONSUMER_GROUP_LAG_SQL,
    "redelivered_offsets": commits.REDELIVERED_OFFSETS_SQL,
    "dedupe_records": records.DEDUPE_RECORDS_SQL,
    "record_quality_summary": records.RECORD_QUALITY_SUMMARY_SQL,
    "partition_throughput": records.PARTITION_THROUGHPUT_SQL,
    "missing_offset_ranges": records.MISSING_OFFSET_RANGES_SQL,
    "offset_ranges": records.OFFSET_RANGES_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_equivalent_sql(spark, base, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = con.execute(CASES[name]).fetchall()
    got = getattr(catalog, name)(spark, base).collect()
    assert _rows(got) == _rows(want)
