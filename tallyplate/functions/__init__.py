"""Column expressions, mainly for parsing free text into typed values without raising errors."""

from tallyplate.functions.lists import (
    LIST_SEPARATOR,
    digit_pieces,
    has_stray_piece,
    id_list,
    sorted_set_text,
    verbatim_pieces,
)
from tallyplate.functions.numbers import rounded_ratio, total
from tallyplate.functions.sketches import merge_group
from tallyplate.functions.text import (
    NULL_TEXT,
    all_digits,
    first_number,
    first_whole_number,
    is_blank,
    json_text,
)
from tallyplate.functions.times import (
    add_seconds,
    hour_of_day,
    parse_timestamp,
    seconds_between,
    slot_start,
    week_start,
)

__all__ = [
    "LIST_SEPARATOR",
    "NULL_TEXT",
    "add_seconds",
    "all_digits",
    "digit_pieces",
    "first_number",
    "first_whole_number",
    "has_stray_piece",
    "hour_of_day",
    "id_list",
    "is_blank",
    "json_text",
    "merge_group",
    "parse_timestamp",
    "rounded_ratio",
    "seconds_between",
    "slot_start",
    "sorted_set_text",
    "total",
    "verbatim_pieces",
    "week_start",
]
