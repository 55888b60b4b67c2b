"""Column functions for comma-separated ID lists, such as `12, 31`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    when,
)

from tallyplate.functions.text import NULL_TEXT, is_blank

LIST_SEPARATOR = ", "

# Any number of up to 18 digits fits in 64 bits.
_ID_PATTERN = "[0-9]{1,18}"
_ITEM_START_PATTERN = "(?:^|,) *+"
_ITEM_END_PATTERN = r" *+(?=,|\z)"


def id_list(text: Column) -> Column:
    """Parse a list into an array of IDs, preserving order and duplicates.

    Spaces around an item are ignored, and items that are not 1 to 18 digits are skipped.
    A list with no IDs yields an empty array, never null.
    """
    return _empty_if_blank(
        text, _extract_matching_items(text, _ID_PATTERN).cast("array<bigint>")
    )


def digit_pieces(text: Column) -> Column:
    """Like `id_list`, but accept any number of digits. Items that overflow a bigint become null."""
    return _empty_if_blank(
        text, _extract_matching_items(text, "[0-9]++").try_cast("array<bigint>")
    )


def has_stray_piece(text: Column) -> Column:
    """Check whether a list has an invalid item: one that is not an ID, empty or the text `null`."""
    invalid_pattern = (
        f"{_ITEM_START_PATTERN}(?!(?:{_ID_PATTERN}|{NULL_TEXT})?{_ITEM_END_PATTERN})"
    )
    return ~is_blank(text) & text.rlike(invalid_pattern)


def verbatim_pieces(text: Column) -> Column:
    """Split on the exact separator `, ` without trimming. A blank list yields an empty array."""
    return _empty_if_blank(text, split(text, LIST_SEPARATOR))


def sorted_set_text(values: Column) -> Column:
    """Join an array's distinct non-null values in ascending order; an empty string if none."""
    sorted_values = sort_array(array_distinct(values))
    return array_join(sorted_values.cast("array<string>"), LIST_SEPARATOR)


def _extract_matching_items(text: Column, pattern: str) -> Column:
    return regexp_extract_all(
        text, lit(f"{_ITEM_START_PATTERN}({pattern}){_ITEM_END_PATTERN}"), 1
    )


def _empty_if_blank(text: Column, items: Column) -> Column:
    """Return an empty array for blank text. Most lists are blank, so most rows skip the regex."""
    return when(is_blank(text), array()).otherwise(items)
