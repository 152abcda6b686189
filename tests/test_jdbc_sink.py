"""The database form of the transactional commit, against a recording stand-in connection."""

import pytest

from tidemark.operators.ledger import OffsetMismatch
from tidemark.sinks import jdbc


class FakeCursor:
    def __init__(self, conn):
        self.conn = conn
        self.rowcount = -1

    def execute(self, sql, params=()):
        self.conn.log.append((sql, tuple(params)))
        if sql.startswith("SELECT COUNT(*)"):
            self._one = (self.conn.staged,)
        elif sql.startswith("UPDATE"):
            until, topic, partition, start = params
            ok = self.conn.ledger.get((topic, partition)) == start
            if ok:
                self.conn.pending[(topic, partition)] = until
            self.rowcount = 1 if ok else 0

    def fetchone(self):
        return self._one


class FakeConnection:
    """A stand-in that records statements and keeps a ledger, made up for the test."""

    def __init__(self, ledger, staged):
        self.ledger, self.staged = dict(ledger), staged
        self.pending, self.log, self.commits, self.rollbacks, self.closed = {}, [], 0, 0, False

    def cursor(self):
        return FakeCursor(self)

    def commit(self):
        self.ledger.update(self.pending)
        self.pending = {}
        self.commits += 1

    def rollback(self):
        self.pending = {}
        self.rollbacks += 1

    def close(self):
        self.closed = True


def test_statements():
    assert jdbc.merge_statement("error_log", "s1") == (
        "INSERT INTO `error_log` (`log_time`, `log_count`) SELECT `log_time`, `log_count` FROM `s1` "
        "ON DUPLICATE KEY UPDATE `log_count` = `error_log`.`log_count` + VALUES(`log_count`)")
    assert jdbc.advance_statement("kafka_offset") == (
        "UPDATE `kafka_offset` SET `offset` = %s WHERE `topic` = %s AND `partition` = %s AND `offset` = %s")
    assert jdbc.insert_if_absent_statement("kafka_offset").startswith("INSERT IGNORE INTO `kafka_offset`")


def test_commit_moves_all_or_nothing():
    conn = FakeConnection({("t", 0): 1, ("t", 1): 7}, staged=3)
    jdbc.commit_in_transaction(lambda: conn, "s1", 3, [("t", 0, 1, 41), ("t", 1, 7, 9)])
    assert conn.ledger == {("t", 0): 41, ("t", 1): 9} and conn.closed
    assert any(sql.startswith("INSERT INTO `error_log`") for sql, _ in conn.log)
    assert conn.log[-1][0] == "DROP TABLE IF EXISTS `s1`"

    conn = FakeConnection({("t", 0): 1, ("t", 1): 7}, staged=3)
    with pytest.raises(OffsetMismatch) as err:
        jdbc.commit_in_transaction(lambda: conn, "s2", 3, [("t", 0, 1, 5), ("t", 1, 6, 9)])
    assert err.value.partitions == [("t", 1)]
    assert conn.ledger == {("t", 0): 1, ("t", 1): 7} and conn.rollbacks == 1


def test_staged_row_count_is_checked():
    conn = FakeConnection({("t", 0): 1}, staged=6)
    with pytest.raises(RuntimeError):
        jdbc.commit_in_transaction(lambda: conn, "s3", 3, [("t", 0, 1, 5)])
    assert conn.ledger == {("t", 0): 1} and conn.rollbacks == 1


def test_stream_into_database_exactly_once(spark, small):
    """Drive the database job through a real file stream; only SQL execution is simulated."""
    import os
    import tempfile
    from collections import Counter

    from tests import bruteforce as bf
    from tests.landing import land
    from tidemark.sources.tables import read_records, stream_folder
    from tidemark.streaming import jobs
    from tidemark.streaming.runner import run_to_end

    ledger = {(r["topic"], r["partition"]): r["offset"] for r in bf.load(small, "kafka_offset")}
    state = {"ledger": dict(ledger), "results": Counter(), "staged": {}}

    class Conn(FakeConnection):
        def __init__(self):
            super().__init__(state["ledger"], 0)

        def cursor(self):
            cur = FakeCursor(self)
            run = cur.execute

            def execute(sql, params=()):
                if sql.startswith("SELECT COUNT(*)"):
                    self.staged = len(state["staged"][sql.split("`")[1]])
                if sql.startswith("INSERT INTO `error_log`"):
                    self.merge = state["staged"][sql.split("FROM `")[1].split("`")[0]]
                run(sql, params)
            cur.execute = execute
            return cur

        def commit(self):
            super().commit()
            state["ledger"] = dict(self.ledger)
            state["results"].update(getattr(self, "merge", {}))
            self.merge = {}

    def stage(df, table):
        state["staged"][table] = {r.log_time: r.log_count for r in df.collect()}

    def read_ledger():
        return spark.createDataFrame([(t, p, o) for (t, p), o in state["ledger"].items()],
                                     "topic string, partition int, offset long")

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    records = read_records(spark, small, ("log_records",))
    lo = records.selectExpr("percentile_approx(offset, 0.5)").collect()[0][0]
    land(records.where(f"offset < {lo}"), landing, 0)
    land(records.where(f"offset >= {lo}"), landing, 1)
    stream = stream_folder(spark, landing, 1)
    with pytest.raises(jobs.EmptyLedger):
        jobs.database_error_counts(stream, read_ledger, stage, Conn, os.path.join(work, "none"), topic="no-such-topic")
    gone = spark.createDataFrame([("svc-logs", 0, 10**9)], "topic string, partition int, first_offset long")
    with pytest.raises(jobs.LostInput):
        jobs.database_error_counts(stream, read_ledger, stage, Conn, os.path.join(work, "none"), bounds=gone)
    run_to_end(jobs.database_error_counts(stream, read_ledger, stage, Conn, os.path.join(work, "ck"), available_now=True))
    want = Counter()
    ends = {}
    for r, t, lv in bf.parsed([r for r in bf.load(small, "log_records") if r["topic"] == "svc-logs"]):
        k = (r["topic"], r["partition"])
        if k in ledger and r["offset"] >= ledger[k] and lv == "ERROR":
            want[bf.minute(t)] += 1
    for r in bf.distinct(bf.load(small, "log_records")):
        k = (r["topic"], r["partition"])
        if r["topic"] == "svc-logs" and k in ledger and r["offset"] >= ledger[k]:
            ends[k] = max(ends.get(k, 0), r["offset"] + 1)
    assert dict(state["results"]) == dict(want)
    assert {k: o for k, o in state["ledger"].items() if k[0] == "svc-logs"} == {
        k: ends.get(k, o) for k, o in ledger.items() if k[0] == "svc-logs"}


def test_register_partitions_jdbc(spark):
    import datetime as dt

    parts = spark.createDataFrame([("t", 0, dt.datetime(2026, 1, 1)), ("t", 1, dt.datetime(2026, 1, 1)),
                                   ("u", 0, dt.datetime(2026, 1, 1))],
                                  "topic string, partition int, added_at timestamp")
    conn = FakeConnection({("t", 0): 12}, staged=0)
    assert jdbc.register_partitions_jdbc(lambda: conn, parts, "t") == 2
    inserts = [params for sql, params in conn.log if sql.startswith("INSERT IGNORE")]
    assert inserts == [("t", 0, 0), ("t", 1, 0)]
    assert conn.commits == 1 and conn.closed
