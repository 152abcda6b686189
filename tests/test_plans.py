"""Physical plans: built-in expressions only, pushed-down filters, pruned columns."""

import pytest

from tidemark.operators import commits, ledger, logs, records, text
from tidemark.sources.tables import read_records, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = {
    "error_counts_backfill": lambda s, b: logs.error_counts_backfill(read_records(s, b, ("log_records",))),
    "errors_per_minute": lambda s, b: logs.errors_per_minute(read_records(s, b, ("log_records",))),
    "level_counts_per_minute": lambda s, b: logs.level_counts_per_minute(read_records(s, b, ("log_records",))),
    "word_count_backfill": lambda s, b: text.word_count_backfill(read_records(s, b, ("text_records",))),
    "word_count": lambda s, b: text.word_count(read_records(s, b, ("text_records",))),
    "offset_ranges": lambda s, b: records.offset_ranges(read_records(s, b)),
    "ledger_backlog": lambda s, b: ledger.ledger_backlog(read_table(s, b, "kafka_offset"), read_records(s, b)),
    "redelivered_offsets": lambda s, b: commits.redelivered_offsets(read_table(s, b, "group_commits")),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_evaluation(spark, small, name):
    plan = _plan(QUERIES[name](spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_backfill_scan_is_pruned_and_filtered(spark, small):
    df = logs.error_counts_backfill(read_records(spark, small, ("log_records",)), "svc-logs")
    plan = _plan(df)
    assert "EqualTo(topic,svc-logs)" in plan and "IsNotNull(value)" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    # One shuffle drops copies, one groups by minute.
    assert plan.count("Exchange hashpartitioning") == 2
    # The line regex is evaluated in the filter and nowhere else (the scan
    # line only lists the filters offered to the source).
    evaluated = [ln for ln in plan.splitlines() if "regexp_extract" in ln and "FileScan" not in ln]
    assert len(evaluated) == 1 and "Filter" in evaluated[0]


def test_word_count_backfill_shuffles_twice(spark, small):
    plan = _plan(text.word_count_backfill(read_records(spark, small, ("text_records",))))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
