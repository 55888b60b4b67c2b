"""Tests for business rules, using small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from tallyplate.delivery import couriers, reports, waits
from tallyplate.loyalty import items, points, short_menu
from tallyplate.loyalty.rules import PointsRule
from tallyplate.registry import ANALYSES
from tallyplate.sources import Tables
from tests.support import assert_same_rows, collect_rows, write_tables


def january(day):
    return date(2021, 1, day)


EXPECTED_ROWS = {
    "customer_spend": [(1, 45), (2, 21), (3, 14)],
    "customer_visit_days": [(1, 5), (2, 3), (3, 2)],
    "first_purchases": [
        (1, "sushi"),
        (1, "soup"),
        (2, "soup"),
        (3, "noodles"),
        (3, "noodles"),
    ],
    "best_seller_by_customer": [
        (1, "noodles", 3),
        (2, "noodles", 1),
        (3, "noodles", 2),
    ],
    "first_purchases_as_member": [
        (1, january(10), "noodles"),
        (2, january(31), "noodles"),
    ],
    "spend_before_joining": [(1, 2, 14), (2, 1, 4)],
    "loyalty_points": [(1, 650), (2, 310), (3, 140)],
    "promotion_points": [(1, 790), (2, 180)],
    "deliveries_by_courier": [(1, 2), (2, 1)],
    "delivered_by_product": [("Classic", 2), ("Garden", 2)],
    "changed_vs_unchanged": [(10, 1, 2), (11, 0, 1)],
    "changed_vs_unchanged_as_written": [(10, 1, 2), (11, 1, 0)],
    "volume_by_weekday": [("Mon", 2), ("Tue", 1), ("Wed", 2), ("Fri", 1)],
    "weekly_signups": [(january(1), 2), (january(8), 1)],
    "weekly_signups_as_written": [(january(1), 1), (january(8), 2)],
    "pickup_minutes_by_courier": [(1, 17.0), (2, 9.0)],
    "prep_time_by_order_size": [(1, 10.0), (2, 20.0)],
    "distance_by_customer": [(10, 11.25), (11, 6.0), (12, None)],
    "delivery_speed": [(1, 1, 0.5), (1, 2, 0.5), (2, 3, 0.4)],
    "delivery_speed_as_written": [(1, 1, 5.0), (1, 2, 0.5), (2, 3, 0.4)],
    "courier_success_rate": [(1, 2, 2, 1.0), (2, 3, 1, 0.33)],
    "courier_success_rate_as_written": [(1, 2, 2, 1.0), (2, 3, 2, 0.67)],
    "top_extra": [("Olive", 2)],
    "order_labels": [
        (1, 1, "Classic", "", "", "Classic"),
        (
            1,
            1,
            "Classic",
            "Cheese",
            "Ham, Olive",
            "Classic - Exclude Cheese - Extra Ham, Olive",
        ),
        (2, 2, "Garden", "", "", "Garden"),
        (3, 2, "Garden", "", "", "Garden"),
        (4, 1, "Classic", "", "Olive", "Classic - Extra Olive"),
        (5, 2, "Garden", "Cheese, Olive", "", "Garden - Exclude Cheese, Olive"),
    ],
    "ingredient_lists": [
        (1, 1, 1, "Classic: Basil, Cheese, Ham"),
        (2, 1, 1, "Classic: Basil, 2xHam, Olive"),
        (3, 2, 2, "Garden: Cheese, Olive"),
        (4, 3, 2, "Garden: Cheese, Olive"),
        (5, 4, 1, "Classic: Basil, Cheese, Ham, Olive"),
        (6, 5, 2, "Garden"),
    ],
    "ingredient_lists_as_written": [
        (1, 1, 1, "Classic - Basil, Cheese, Ham"),
        (2, 1, 1, "Classic - 2x Ham, Basil"),
        (3, 2, 2, "Garden - Cheese, Olive"),
        (4, 3, 2, "Garden - Cheese, Olive"),
        (5, 4, 1, "Classic - Basil, Cheese, Ham"),
    ],
    "ingredient_usage": [("Cheese", 3), ("Ham", 3), ("Olive", 3), ("Basil", 2)],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_analysis_returns_expected_rows(spark, worked_dir, name):
    assert_same_rows(
        collect_rows(ANALYSES[name](spark, worked_dir)), EXPECTED_ROWS[name]
    )


def test_top_rank_ties_are_broken_by_lowest_id_or_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        menu=[(1, "soup", 4), (2, "bread", 1)],
        purchases=[(7, "2021-01-01", 2), (8, "2021-01-01", 1)],
        pizza_toppings=[(1, "basil"), (2, "Olive")],
        customer_orders=[(6, 1, 1, "", "1", None), (5, 1, 1, "", "2", None)],
        runner_orders=[(6, 1, "picked up", "", ""), (5, 1, "picked up", "", "")],
    )
    assert collect_rows(ANALYSES["best_seller_by_customer"](spark, data_dir)) == [
        (8, "soup", 1)
    ]
    assert collect_rows(ANALYSES["largest_delivered_order"](spark, data_dir)) == [
        (5, 1)
    ]
    assert collect_rows(ANALYSES["top_extra"](spark, data_dir)) == [("Olive", 1)]


def test_promotion_points_with_custom_rule_and_cutoff(spark, worked_dir):
    raw = Tables(spark, worked_dir)
    rule = PointsRule(rate=1, multiplier=3, bonus_products=("soup",), promotion_days=3)
    member_days = items.build_member_days(raw.purchases, raw.menu, raw.members, rule)
    earned_points = points.promotion_points(member_days, before=january(17))
    assert collect_rows(earned_points) == [(1, 10 + 3 * 4 + 3 * 7 + 3 * 10 + 7)]


def test_pickup_minutes_can_be_averaged_per_order(spark, worked_dir):
    raw = Tables(spark, worked_dir)
    lines = reports.join_lines_with_reports(
        raw.customer_orders, reports.get_deliveries(raw.runner_orders)
    )
    avg_pickup_minutes = waits.pickup_minutes_by_courier(lines, per_order=True)
    assert_same_rows(collect_rows(avg_pickup_minutes), [(1, 15.5), (2, 9.0)])


def test_weekly_signups_with_custom_week_start(spark, worked_dir):
    signups = couriers.weekly_signups(
        Tables(spark, worked_dir).runners, anchor=january(4)
    )
    assert_same_rows(collect_rows(signups), [(date(2020, 12, 28), 1), (january(4), 2)])


@pytest.mark.parametrize(
    ("sizes", "minutes", "expected"),
    [
        ((1, 2, 4), (7, 9, 13), (3, 2.0, 5.0, 1.0)),
        ((1, 2, 4), (7, 7, 7), (3, 0.0, 7.0, None)),
        ((3, 3, 3), (7, 9, 13), (3, None, None, None)),
    ],
)
def test_prep_time_regression_is_null_only_if_undefined(
    spark, tmp_path, sizes, minutes, expected
):
    lines = [
        (order_id, 1, 1, "", "", "2021-01-01 12:00:00")
        for order_id, size in enumerate(sizes)
        for _ in range(size)
    ]
    reports = [
        (order_id, 1, f"2021-01-01 12:{wait:02}:00", "", "")
        for order_id, wait in enumerate(minutes)
    ]
    data_dir = write_tables(tmp_path, customer_orders=lines, runner_orders=reports)
    assert_same_rows(
        collect_rows(ANALYSES["prep_time_relationship"](spark, data_dir)), [expected]
    )


def test_delivery_with_extreme_duration_stays_in_progress(spark, tmp_path):
    reports = [
        (1, 1, "2021-01-01 12:00:00", "", "9" * 40),
        (2, 1, "2031-01-01 12:00:00", "", "5"),
    ]
    data_dir = write_tables(tmp_path, runner_orders=reports)
    peaks = ANALYSES["peak_deliveries_under_way"](spark, data_dir).select(
        "pickup_date", "peak"
    )
    assert dict(collect_rows(peaks)) == {january(1): 1, date(2031, 1, 1): 2}


def test_delivery_overlap_across_midnight_is_not_double_counted(spark, tmp_path):
    # The last duration simulates a data entry error.
    deliveries = [
        (1, "01 23:50", 60),
        (1, "02 00:10", 20),
        (2, "01 12:00", 1440),
        (2, "02 00:00", 1440),
        (3, "01 09:00", 30),
        (3, "01 10:00", 10**30),
    ]
    rows = [
        (order_id, courier_id, f"2021-01-{pickup_time}:00", "1km", f"{minutes} min")
        for order_id, (courier_id, pickup_time, minutes) in enumerate(deliveries)
    ]
    utilisation = ANALYSES["courier_utilisation"](
        spark, write_tables(tmp_path, runner_orders=rows)
    )
    jan_1, jan_2 = january(1), january(2)
    assert sorted(collect_rows(utilisation)) == [
        (1, jan_1, 1, 0, 10, 0),
        (1, jan_2, 1, 0, 50, 0),
        (2, jan_1, 1, 0, 720, 0),
        (2, jan_2, 1, 0, 1440, 0),
        (3, jan_1, 2, 1, 30, 30),
    ]


def test_short_menu_skips_popular_product_that_adds_no_customer_coverage(
    spark, tmp_path
):
    buyers = {1: [1, 2, 3], 2: [1, 2, 3, 4, 4, None], 3: [5], 4: [4, 5], 5: [6], 9: [7]}
    purchases = [
        (customer, None, product) for product in buyers for customer in buyers[product]
    ]
    menu = [(product, None if product == 3 else "tea", 1) for product in range(1, 6)]
    raw = Tables(spark, write_tables(tmp_path, purchases=purchases, menu=menu))
    expected = [
        (1, 2, "tea", 4, 4, 4 / 6),
        (2, 3, None, 1, 1, 5 / 6),
        (3, 5, "tea", 1, 1, 1.0),
    ]
    assert (
        collect_rows(short_menu.choose_short_menu(raw.purchases, raw.menu)) == expected
    )
    assert (
        collect_rows(short_menu.choose_short_menu(raw.purchases, raw.menu, size=2))
        == expected[:2]
    )


@pytest.mark.parametrize(
    ("day", "expected"), [(10, [1]), (16, [1]), (17, []), (25, [])]
)
def test_promotion_filter_keeps_only_members_in_first_week(
    spark, worked_dir, day, expected
):
    raw = Tables(spark, worked_dir)
    batch = raw.purchases.where(raw.purchases.order_date == january(day))
    assert [
        row[0]
        for row in collect_rows(points.filter_promotion_members(batch, raw.members))
    ] == expected
