"""Skew-resistant DataFrame operators for data where one key holds a large share of the rows."""

from tallyplate.operators.components import connected_components
from tallyplate.operators.intervals import daily_peaks, merge_intervals
from tallyplate.operators.itemsets import co_occurrences, frequent_itemsets
from tallyplate.operators.joins import (
    having_key_in,
    join_catalogue,
    join_few,
    join_many_to_one,
    look_up_each,
    sift,
)
from tallyplate.operators.quantiles import cut_points
from tallyplate.operators.ranking import number_rows, repeat_rows, top_per_group
from tallyplate.operators.spreading import spread_alike, spread_tasks

__all__ = [
    "co_occurrences",
    "connected_components",
    "cut_points",
    "daily_peaks",
    "frequent_itemsets",
    "having_key_in",
    "join_catalogue",
    "join_few",
    "join_many_to_one",
    "look_up_each",
    "merge_intervals",
    "number_rows",
    "repeat_rows",
    "sift",
    "spread_alike",
    "spread_tasks",
    "top_per_group",
]
