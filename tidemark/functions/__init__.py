"""Column expressions shared by batch and streaming code."""

from tidemark.functions.columns import (
    LOG_LINE_PATTERN,
    TIME_TEXT_PATTERN,
    decode_utf8,
    epoch_seconds_ntz,
    floor_timestamp,
    log_level,
    log_message,
    log_time_parses,
    log_time_text,
    minute_floor,
    parse_log_time,
    tokens,
    window_floor,
)

__all__ = [
    "LOG_LINE_PATTERN", "TIME_TEXT_PATTERN", "decode_utf8", "epoch_seconds_ntz",
    "floor_timestamp", "log_level", "log_message", "log_time_parses", "log_time_text", "minute_floor", "parse_log_time",
    "tokens", "window_floor",
]
