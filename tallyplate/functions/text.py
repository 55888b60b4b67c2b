"""Column functions for detecting missing values and extracting numbers from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, to_json

NULL_TEXT = "null"


def is_blank(text: Column) -> Column:
    """Check whether the value is null, an empty string or the literal text `null`."""
    return text.isNull() | text.isin("", NULL_TEXT)


def first_number(text: Column) -> Column:
    """Extract the first number, ignoring any unit or trailing text: `12.5km` gives 12.5."""
    return _to_double(regexp_extract(text, r"[0-9]+(?:\.[0-9]+)?", 0))


def first_whole_number(text: Column) -> Column:
    """Extract the first sequence of digits, as a double to avoid integer overflow."""
    return _to_double(regexp_extract(text, "[0-9]+", 0))


def all_digits(text: Column) -> Column:
    """Strip all non-digit characters and parse the rest as a number: `12.5km` gives 125."""
    return _to_double(regexp_replace(text, "[^0-9]+", ""))


def json_text(record: Column) -> Column:
    """Serialize a struct to single-line JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})


def _to_double(digits: Column) -> Column:
    return nullif(digits, lit("")).cast("double")
