"""Small raw tables for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta

# Small enough to compute every expected result by hand.
WORKED_EXAMPLE_TABLES = {
    "menu": [(1, "sushi", 10), (2, "soup", 4), (3, "noodles", 7)],
    "members": [(1, "2021-01-10"), (2, "2021-01-28"), (9, "2021-01-01")],
    "purchases": [
        (1, "2021-01-05", 1),
        (1, "2021-01-05", 2),
        (1, "2021-01-10", 3),
        (1, "2021-01-12", 1),
        (1, "2021-01-16", 3),
        (1, "2021-01-17", 3),
        (2, "2021-01-20", 2),
        (2, "2021-01-31", 3),
        (2, "2021-02-01", 1),
        (3, "2021-01-02", 3),
        (3, "2021-01-02", 3),
        (3, "2021-01-03", 9),
    ],
    "pizza_names": [(1, "Classic"), (2, "Garden")],
    "pizza_toppings": [(1, "Basil"), (2, "Cheese"), (3, "Ham"), (4, "Olive")],
    "pizza_recipes": [(1, "1, 2, 3"), (2, "2, 4")],
    "runners": [(1, "2021-01-01"), (2, "2021-01-04"), (3, "2021-01-08")],
    "customer_orders": [
        (1, 10, 1, "", "", "2021-01-11 18:00:00"),
        (1, 10, 1, "2", "3, 4", "2021-01-11 18:00:00"),
        (2, 10, 2, "null", None, "2021-01-12 23:55:00"),
        (3, 11, 2, None, "", "2021-01-13 12:00:00"),
        (4, 12, 1, "null", "4", "2021-01-13 12:30:00"),
        (5, 12, 2, "2, 4", "null", "2021-01-15 18:10:00"),
    ],
    "runner_orders": [
        (1, 1, "2021-01-11 18:20:00", "12.5km", "25 minutes"),
        (2, 1, "2021-01-13 00:06:00", "10", "20mins"),
        (2, 1, "2021-01-13 00:06:00", "10", "20mins"),
        (3, 2, "2021-01-13 12:09:00", "6 km", "15"),
        (4, 2, "null", "null", "null"),
        (5, 2, None, None, None),
    ],
}

_NULL_LIKE_VALUES = [None, "", "null"]
_EDGE_CASE_LIST_ITEMS = [
    "",
    " ",
    "null",
    "NULL",
    "x2",
    '"half"',
    "-1",
    "+2",
    "1.5",
    "1 2",
]
_EDGE_CASE_LIST_ITEMS += [
    "007",
    "\t3",
    "4\n",
    "٣",
    "9" * 19,
    "1" * 19,
    "0" * 20 + "2",
    "\\N",
]
_EDGE_CASE_PICKUP_TIMES = [
    *_NULL_LIKE_VALUES,
    "NULL",
    "--:--",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2021-02-30 10:00:00",
    "2021-03-14 24:00:00",
    "2021-03-14 23:59:60",
    "2021-03-14T10:00:00",
    "2021-3-14 10:00:00",
    "2021-03-14 10:00:00.5",
    "2021-03-14 10:00:00\n",
    " 2021-03-14 10:00:00",
    "2021-03-14",
]
_EDGE_CASE_MEASUREMENTS = [
    *_NULL_LIKE_VALUES,
    "n/a",
    "0",
    "0.0km",
    ".5",
    "7.",
    "-3",
    "1e3",
    "2,5",
    "470",
    "3000 mins",
]
_EDGE_CASE_MEASUREMENTS += ["12 min (rang 2 times\nat no. 5)", "0.5 min", "٣ km"]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with many nulls, duplicates, ties, orphaned keys, malformed strings and boundary times."""
    rng = random.Random(seed)
    return (
        _make_restaurant_tables(rng)
        | _make_pizza_catalogue_tables()
        | _make_order_tables(rng)
    )


def _make_restaurant_tables(rng: random.Random) -> dict[str, list[tuple]]:
    names = [
        "sushi",
        "sushi",
        "Sushi",
        "sushi ",
        "café",
        "cafe\u0301",
        None,
        None,
        "",
        "～",
        "🍜",
    ]
    prices = [10, 12, 5, None, 0, 7, 3, None, -2, 4, 4]
    base_join_date = date(2021, 1, 25)
    boundary_offsets = (-60, -29, -28, -1, 0, 6, 7, 27, 28, 99)
    dates = [None, *(base_join_date + timedelta(offset) for offset in boundary_offsets)]
    customer_ids = [None, -5, 0, 2**62, *range(1, 40)]
    weights = [1 / (1 + rank) for rank in range(len(customer_ids))]
    purchases = [
        (customer_id, rng.choice(dates), rng.choice([None, 99, *range(len(names))]))
        for customer_id in rng.choices(customer_ids, weights, k=400)
    ]
    member_ids = [*rng.sample(customer_ids[1:], 25), 500]
    join_dates = [*dates, *[base_join_date] * 9]
    return {
        "menu": [
            (product_id, *entry) for product_id, entry in enumerate(zip(names, prices))
        ],
        "purchases": [
            *purchases,
            *rng.choices(purchases, k=80),
            (100, None, 7),
            (100, None, 7),
        ],
        "members": [(customer_id, rng.choice(join_dates)) for customer_id in member_ids]
        + [(501, date(2022, 1, 1))],
    }


def _make_pizza_catalogue_tables() -> dict[str, list[tuple]]:
    toppings = [
        "Egg",
        "Egg",
        "Egg ",
        "2x Egg",
        "fig",
        "Salt, Smoked",
        "3-Seed",
        None,
        "～",
        "🌶",
    ]
    recipes = [
        "1, 2, 3",
        "3,5,5",
        "4, 4, 8, 77",
        "10, 9, 6, 7",
        "1",
        *_NULL_LIKE_VALUES,
        "2, 02, x, ",
    ]
    return {
        "pizza_toppings": [
            *enumerate(toppings, 1),
            (-1, "Minus"),
            (int("1" * 19), "Long"),
        ],
        "pizza_recipes": [*enumerate(recipes, 1), (11, "1, " + "9" * 19)],
        "pizza_names": [(1, "Comet"), (2, "Comet"), (3, None), (4, "A - B: C"), (5, "")]
        + [(pizza_id, f"Plain {pizza_id}") for pizza_id in range(6, 11)],
    }


def _make_order_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_inject_edge_case(value, edge_cases):
        return value if rng.random() < 0.8 else rng.choice(edge_cases)

    def make_topping_list():
        if rng.random() < 0.35:
            return rng.choice(_NULL_LIKE_VALUES)
        size = rng.choice([1, 1, 2, 2, 3, 5])
        tokens = [
            maybe_inject_edge_case(str(rng.randint(1, 11)), _EDGE_CASE_LIST_ITEMS)
            for _ in range(size)
        ]
        return maybe_inject_edge_case(", ", [",", " ,  "]).join(tokens)

    # In New York, daylight saving time ends on the first of these nights and starts on the second.
    nights = [
        datetime(2020, 10, 31, 22),
        datetime(2021, 3, 13, 22),
        datetime(2021, 4, 30, 22),
    ]
    nights += [datetime(2021, 5, 31, 22)]
    order_lines, reports = [], []
    for order_id in range(-3, 300):
        area = rng.randrange(4)
        placed_at = rng.choice(nights) + timedelta(minutes=15 * rng.randrange(32))
        customer_id = area * 10 + rng.randrange(8)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
            edge_case_times = [
                None,
                placed_at + timedelta(seconds=0.7),
                placed_at - timedelta(hours=1),
            ]
            order_time = maybe_inject_edge_case(placed_at, edge_case_times)
            pizza_id = maybe_inject_edge_case(
                rng.randint(1, 5), [None, 99, *range(6, 12)]
            )
            line = (
                order_id,
                maybe_inject_edge_case(customer_id, [None]),
                pizza_id,
                make_topping_list(),
                make_topping_list(),
                order_time,
            )
            order_lines += [line] * rng.choice([1, 1, 1, 2])
        wait_seconds = rng.choice(
            [-90, 0, 3, 900, 1800, 2700, 2701, 7200, 10800, 10801]
        )
        report = (
            order_id,
            maybe_inject_edge_case(area * 10 + rng.randrange(4), [None, area * 10]),
            maybe_inject_edge_case(
                str(placed_at + timedelta(seconds=wait_seconds)),
                _EDGE_CASE_PICKUP_TIMES,
            ),
            maybe_inject_edge_case(
                f"{rng.randint(1, 90) / 10} km", _EDGE_CASE_MEASUREMENTS
            ),
            maybe_inject_edge_case(
                f"{rng.choice([5, 15, 20, 30, 60])}mins", _EDGE_CASE_MEASUREMENTS
            ),
        )
        reports += [report] * rng.choice([0, 1, 1, 1, 1, 2, 3])
    rng.shuffle(order_lines)
    rng.shuffle(reports)
    signup_dates = [None, date(2020, 10, 25), date(2020, 12, 31)]
    signup_dates += [date(2021, 3, day) for day in (7, 8, 14)]
    runners = [(runner_id, rng.choice(signup_dates)) for runner_id in range(1, 36)]
    return {
        "customer_orders": order_lines,
        "runner_orders": reports,
        "runners": runners,
    }
