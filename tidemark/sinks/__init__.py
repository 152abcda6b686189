"""Sinks: console output, the transactional result store, commit tables."""
