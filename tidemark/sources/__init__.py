"""Readers for raw stream records, the offset ledger and the commit log."""
