"""Tests that compare column expressions with plain Python. All corrupted text is synthetic."""

import math
import re
from datetime import date, datetime, timedelta
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyplate import functions as fn
from tests.support import collect_rows

few_large_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def batches_of(strategy):
    return st.lists(strategy, min_size=100, max_size=100)


def text_batches(*fragments):
    return batches_of(
        st.none() | st.lists(st.sampled_from(fragments), max_size=8).map("".join)
    )


def evaluate_column_function(spark, function, *columns, kind=None):
    table = pa.table(
        {f"c{i}": pa.array(values, kind) for i, values in enumerate(columns)}
    )
    df = spark.createDataFrame(table)
    return [
        value for (value,) in collect_rows(df.select(function(*map(col, df.columns))))
    ]


def with_timestamp_args(function):
    return lambda *columns: function(
        *[column.cast("timestamp_ntz") for column in columns]
    )


@few_large_examples
@given(lists=text_batches("1", "07", "9" * 17, ",", ", ", " ", "\n", "null", "x", "-"))
def test_id_lists_are_split_trimmed_and_validated(spark, lists):
    tokens = [[token.strip(" ") for token in (text or "").split(",")] for text in lists]
    is_id = re.compile("[0-9]{1,18}").fullmatch
    expected_ids = [[int(token) for token in row if is_id(token)] for row in tokens]
    has_invalid_token = [
        any(not is_id(token) and token not in ("", "null") for token in row)
        for row in tokens
    ]
    assert (
        evaluate_column_function(spark, fn.id_list, lists, kind=pa.string())
        == expected_ids
    )
    assert (
        evaluate_column_function(spark, fn.has_stray_piece, lists, kind=pa.string())
        == has_invalid_token
    )


def test_long_id_list_is_not_truncated(spark):
    ids = list(range(50_000))
    assert evaluate_column_function(spark, fn.id_list, [" , ".join(map(str, ids))]) == [
        ids
    ]


def test_overflowing_id_becomes_null_and_keeps_position(spark):
    assert evaluate_column_function(
        spark, fn.digit_pieces, [f"1, {'9' * 19}, {'0' * 30}2"]
    ) == [[1, None, 2]]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (fn.first_number, [12.5, 4.0, 5.0, 7.0, None, None, None]),
        (fn.first_whole_number, [12.0, 4.0, 5.0, 7.0, None, None, None]),
        (fn.all_digits, [125.0, 42.0, 5.0, 7.0, None, None, None]),
    ],
)
def test_extracts_numbers_from_measurements(spark, function, expected):
    measurements = [" 12.5km", "4 min\n(rang 2 times)", ".5", "7.", "n/a", "", None]
    assert evaluate_column_function(spark, function, measurements) == expected


def test_is_blank_matches_only_null_empty_and_lowercase_null_string(spark):
    values = [None, "", "null", "NULL", " "]
    assert evaluate_column_function(spark, fn.is_blank, values) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = ["2020-02-29 23:59:59", "2021-03-14 02:30:00", "0001-01-01 00:00:00"]
    invalid = [
        "2021-02-29 10:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01T10:00:00",
        "2021-01-01",
    ]
    invalid += ["2021-01-01 10:00:00\n", "0000-01-01 00:00:00", "null", None]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert (
        evaluate_column_function(spark, fn.parse_timestamp, valid + invalid) == expected
    )


def test_seconds_between_ignores_dst_and_truncates_toward_zero(spark):
    starts = ["2021-03-14 02:30:00", "2021-01-01 00:00:00.9", "2021-01-01 00:00:01.9"]
    ends = ["2021-03-14 03:10:00", "2021-01-01 00:00:01.1", "2021-01-01 00:00:00"]
    assert evaluate_column_function(
        spark, with_timestamp_args(fn.seconds_between), starts, ends
    ) == [2400, 0, -1]


def test_slot_start_uses_wall_clock_time(spark):
    timestamps = ["2021-03-14 02:30:00", "1969-12-31 23:59:59"]
    slots = evaluate_column_function(
        spark, with_timestamp_args(lambda ts: fn.slot_start(ts, 2)), timestamps
    )
    assert slots == [datetime(2021, 3, 14, 2), datetime(1969, 12, 31, 22)]
    with pytest.raises(ValueError, match="5 hours"):
        fn.slot_start(col("time"), 5)


def test_week_start_handles_dates_before_and_after_anchor(spark):
    friday = date(2021, 1, 1)
    days = [friday + timedelta(offset) for offset in range(-15, 15)]
    expected = [day - timedelta((day.weekday() - 4) % 7) for day in days]
    assert (
        evaluate_column_function(spark, lambda day: fn.week_start(day, friday), days)
        == expected
    )


def test_ratios_round_exact_halves_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-210, 210)
        for denominator in (1, 3, 8, 200)
    ]
    pairs.append((2**62 + 1, 2**61))
    expected = [
        math.copysign(
            math.floor(Fraction(abs(numerator) * 100, denominator) + Fraction(1, 2))
            / 100,
            numerator,
        )
        for numerator, denominator in pairs
    ]
    ratios = evaluate_column_function(
        spark, lambda a, b: fn.rounded_ratio(a, b, 2), *zip(*pairs, (1, 0))
    )
    assert ratios == [*expected, None]
