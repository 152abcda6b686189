"""Batch plans: backfills, audits, replays and catch-up runs, plus the query catalog."""
