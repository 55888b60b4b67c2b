"""Cross-check every exact analysis against its reference SQL query."""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tallyplate import cross_checks
from tallyplate.operators.joins import CATALOGUE_BYTES_SETTING
from tallyplate.registry import ANALYSES, BACKFILLS, JOBS, QUERIES
from tests.support import assert_matches_sql, get_physical_plan

SQL_STATEMENTS = cross_checks.load_sql_statements()
EXACT_ANALYSES = [name for name in ANALYSES if name in SQL_STATEMENTS]
ORDERED_ANALYSES = {
    "choose_short_menu",
    "recipe_ingredients",
    "ingredient_lists",
    "ingredient_lists_as_written",
    "ingredient_usage",
}

# These return a single row, collect a scalar or iterate, so they could fail on an empty table.
SENSITIVE_TO_EMPTY = [
    "choose_short_menu",
    "courier_adjusted_speed",
    "customer_value_scores",
    "delivered_with_both_changes",
    "delivery_service_areas",
    "demand_subtotals",
    "distinct_orders",
    "duration_range",
    "frequent_extra_sets",
    "ingredient_lists",
    "items_ordered",
    "member_cohort_retention",
    "monthly_revenue_bridge",
    "prep_time_relationship",
    "unusual_demand_days",
]
SENSITIVE_TO_CATALOGUE_SIZE = [
    "order_labels",
    "ingredient_lists",
    "ingredient_lists_as_written",
    "ingredient_usage",
    "frequent_extra_sets",
    "purchase_ranks",
]

# Settings that make Spark plan small tables the way it would plan large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PLANNER_CONFS = {
    "usual": {},
    "large_facts": NO_BROADCAST_CONF,
    "large_catalogues": NO_BROADCAST_CONF | {CATALOGUE_BYTES_SETTING: "-1"},
}


class CrossCheckCase(NamedTuple):
    name: str
    tables: str
    planning: str = "usual"


CASES = [
    *(CrossCheckCase(name, "small_dir") for name in [*BACKFILLS, *EXACT_ANALYSES]),
    *(CrossCheckCase(name, "awkward_dir", "large_facts") for name in EXACT_ANALYSES),
    *(
        CrossCheckCase(name, "awkward_dir", "large_catalogues")
        for name in SENSITIVE_TO_CATALOGUE_SIZE
    ),
    *(CrossCheckCase(name, "empty_dir") for name in SENSITIVE_TO_EMPTY),
]


def check(spark, case, data_dir):
    for key, value in PLANNER_CONFS[case.planning].items():
        spark.conf.set(key, value)
    result_df = QUERIES[case.name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(
        result_df,
        SQL_STATEMENTS[case.name],
        data_dir,
        ordered=case.name in ORDERED_ANALYSES,
    )


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently, since each uses only one core on tables this small."""
    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(
            check, spark.newSession(), case, request.getfixturevalue(case.tables)
        )
        for case in (test.callspec.params["case"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_registered_query_or_job():
    assert set(SQL_STATEMENTS) <= {*QUERIES, *JOBS}
