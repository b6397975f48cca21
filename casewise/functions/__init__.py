"""Column expressions: parsing, time arithmetic, rounding, labels and object keys."""

from casewise.functions.columns import (
    WHITESPACE,
    calendar_day,
    decode_object_key,
    file_day,
    file_name,
    fill_defaults,
    format_timestamp,
    is_blank,
    label_or,
    lookback_cutoff,
    minutes_between,
    parse_bool,
    parse_int,
    parse_log_timestamp,
    parse_ticket_time,
    processed_log_key,
    round_half_away,
    round_half_up_whole,
    strip_ws,
)

__all__ = [
    "WHITESPACE", "calendar_day", "decode_object_key", "file_day", "file_name", "fill_defaults",
    "format_timestamp", "is_blank", "label_or", "lookback_cutoff", "minutes_between",
    "parse_bool", "parse_int", "parse_log_timestamp", "parse_ticket_time",
    "processed_log_key", "round_half_away", "round_half_up_whole", "strip_ws",
]
