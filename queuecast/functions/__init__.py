"""Column expressions shared by the operators; all run JVM-side inside codegen."""

from queuecast.functions.columns import (
    day_from_text,
    event_day,
    header_segment_code,
    parse_decimal,
    round_half_even,
    segment_code,
    strip_ws,
    weekday_of,
)

__all__ = [
    "day_from_text",
    "event_day",
    "header_segment_code",
    "parse_decimal",
    "round_half_even",
    "segment_code",
    "strip_ws",
    "weekday_of",
]
