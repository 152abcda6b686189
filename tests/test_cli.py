"""The command-line runner."""

import os

from tidemark.__main__ import main


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "error_counts_backfill" in out and "exactly_once_error_counts" in out


def test_run_to_parquet(spark, small):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "cli-top-words")
    assert main(["top_words", small, "--output", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
