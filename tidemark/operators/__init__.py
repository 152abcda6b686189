"""DataFrame-to-DataFrame operators over raw records, logs, text, ledger and commits."""
