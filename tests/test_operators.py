"""Tests for generic operators: parity with brute force and partition balance under key skew."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    sort_array,
    spark_partition_id,
    when,
)

from tallyplate import operators
from tallyplate.operators import components, joins, planning
from tallyplate.sources import scratch_folder, store
from tests.support import (
    assert_same_rows,
    drop_all_shuffle_output,
    collect_rows,
    get_plan_operators,
)

NUM_ROWS = 120_000


@pytest.fixture
def fixed_partitions(configure, large_facts):
    """Force shuffle joins and disable AQE so small test partitions are not coalesced."""
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_facts_df(spark):
    """Build a fact table where a third of the rows have key 7 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 5000)
    return spark.range(NUM_ROWS, numPartitions=24).withColumn("key", key)


def make_odd_keys_df(spark):
    return spark.range(1, 5000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def test_hot_keys_returns_keys_with_row_shares(spark):
    shares = dict(joins.hot_keys(make_skewed_facts_df(spark), "key"))
    assert shares == pytest.approx({7: 1 / 3, None: 1 / 6}, abs=0.05)
    assert joins.hot_keys(make_skewed_facts_df(spark), "id") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, fixed_partitions, how):
    facts = make_skewed_facts_df(spark)
    lookup = make_odd_keys_df(spark)
    plain = facts.join(lookup, "key", how)
    salted = operators.join_many_to_one(facts, lookup, "key", how)
    assert salted.columns == plain.columns
    assert Counter(collect_rows(salted)) == Counter(collect_rows(plain))
    assert largest_partition_share(salted) < 0.2 < 0.33 < largest_partition_share(plain)


def test_flagging_preserves_rows_and_balances_partitions(spark, fixed_partitions):
    facts = make_skewed_facts_df(spark)
    flagged = operators.having_key_in(
        facts, facts.where("key % 2 = 1"), "key", flag="is_odd"
    )
    expected = facts.selectExpr("key", "id", "key % 2 <=> 1 AS is_odd")
    assert flagged.columns == expected.columns
    assert Counter(collect_rows(flagged)) == Counter(collect_rows(expected))
    assert largest_partition_share(flagged.where("is_odd OR key IS NULL")) < 0.2


def test_hot_key_from_single_file_is_spread_across_partitions(
    spark, fixed_partitions, tmp_path
):
    facts = store(make_skewed_facts_df(spark).coalesce(1), str(tmp_path))
    assert (
        largest_partition_share(
            operators.join_many_to_one(facts, make_odd_keys_df(spark), "key", "left")
        )
        < 0.15
    )
    assert (
        largest_partition_share(operators.number_rows(facts, [asc("key")], "n")) < 0.15
    )


def test_row_salt_varies_only_by_partition_after_shuffle(spark, tmp_path):
    shuffled = store(spark.range(10_000), str(tmp_path)).repartition(3)
    assert (
        shuffled.select(planning.deterministic_row_salt(shuffled)).distinct().count()
        == 3
    )


def test_row_salt_does_not_mistake_directory_name_for_shuffle(spark, tmp_path):
    df = store(spark.range(10_000, numPartitions=1), str(tmp_path / "Exchange"))
    assert df.select(planning.deterministic_row_salt(df)).distinct().count() > 100


def test_join_many_to_one_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        operators.join_many_to_one(
            make_skewed_facts_df(spark), make_odd_keys_df(spark), "key", "full"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_few_matches_plain_join(spark, large_facts, how):
    facts = make_skewed_facts_df(spark).where("id < 9000")
    lookup = make_odd_keys_df(spark).where("key < 200")
    plain = facts.join(lookup, "key", how)
    prefiltered = operators.join_few(facts, lookup, "key", how)
    assert prefiltered.columns == plain.columns
    assert Counter(collect_rows(prefiltered)) == Counter(collect_rows(plain))


def test_key_prefilter_has_few_false_positives_and_bounded_size(spark, monkeypatch):
    facts = spark.range(100_000).toDF("key")
    candidates, unmatched = operators.sift(facts, make_odd_keys_df(spark), "key")
    assert 2500 <= candidates.count() == 100_000 - unmatched.count() < 5000
    assert operators.sift(facts, make_odd_keys_df(spark).limit(0), "key")[0].isEmpty()
    with pytest.raises(ValueError, match="one type"):
        operators.sift(facts, make_odd_keys_df(spark).selectExpr("int(key)"), "key")
    monkeypatch.setattr(joins, "_MAX_SIEVE_BITS", 1000)
    assert [
        df.count() for df in operators.sift(facts, make_odd_keys_df(spark), "key")
    ] == [100_000, 0]


def test_catalogue_is_broadcast_only_within_size_limit(spark, configure, large_facts):
    facts = make_skewed_facts_df(spark)
    catalogue = make_odd_keys_df(spark)
    assert "Exchange" not in get_plan_operators(
        operators.join_catalogue(facts, catalogue, "key")
    )
    configure({joins.CATALOGUE_BYTES_SETTING: "1000"})
    assert "Exchange" in get_plan_operators(
        operators.join_catalogue(facts, catalogue, "key")
    )


@pytest.mark.parametrize("entries", [0, 10, 2000])
def test_array_lookup_handles_small_and_large_catalogues(spark, entries):
    arrays = [[], [5, 3, 5], [None, 4, 1], [1500, -1], [5, 3, 5]]
    catalogue = spark.range(entries).select("id", when(col("id") != 4, -col("id")))
    df = spark.createDataFrame(list(enumerate(arrays)), "row int, keys array<bigint>")
    valid_keys = set(range(entries)) - {4}
    expected = enumerate(
        sorted(-key for key in keys if key in valid_keys) for keys in arrays
    )
    assert_same_rows(
        collect_rows(operators.look_up_each(df, catalogue, "keys")), expected
    )
    expected_in_order = enumerate(
        [-key for key in keys if key in valid_keys] for keys in arrays
    )
    result_in_order = operators.look_up_each(df, catalogue, "keys", keep_order=True)
    assert_same_rows(collect_rows(result_in_order), expected_in_order)


def test_number_rows_follows_sort_order_and_distributes_duplicates(
    spark, fixed_partitions
):
    keys = make_skewed_facts_df(spark).select("key")
    numbered = operators.number_rows(keys, [asc_nulls_last("key")], "n")
    sorted_keys = sorted(
        (key for (key,) in collect_rows(keys)), key=lambda key: (key is None, key)
    )
    assert collect_rows(numbered) == list(enumerate(sorted_keys, 1))
    assert largest_partition_share(numbered) < 0.2


def test_number_rows_writes_no_scratch_files_and_tolerates_shuffle_loss(
    spark, fixed_partitions
):
    scratch_root = Path(urlparse(scratch_folder(spark, "trial")).path).parent
    paths_before = set(scratch_root.iterdir())
    numbered = operators.number_rows(spark.range(NUM_ROWS), [desc("id")], "n")
    drop_all_shuffle_output(spark)
    assert numbered.where(col("n") + col("id") == NUM_ROWS).count() == NUM_ROWS
    assert set(scratch_root.iterdir()) == paths_before


def test_repeat_rows_indexes_copies_and_distributes_large_counts(spark):
    counts = [0, 1, 9, 10, 11, 20, 1000]
    df = spark.createDataFrame([(count,) for count in counts], "times bigint").coalesce(
        1
    )
    repeated = operators.repeat_rows(df, "times", chunk=10)
    assert_same_rows(
        collect_rows(repeated), [(n, index) for n in counts for index in range(n)]
    )
    assert (
        largest_partition_share(repeated)
        < 1.5 / spark.sparkContext.defaultParallelism + 0.05
    )


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [(1, 9), (1, 5), (1, 5), (1, 2), (None, 1)], "key int, score int"
    )
    top_k = operators.top_per_group(df, ["key"], desc("score"), k=2)
    assert_same_rows(
        collect_rows(top_k), [(1, 9, 1), (1, 5, 2), (1, 5, 2), (None, 1, 1)]
    )


@pytest.mark.parametrize("parts", [2, 5])
def test_cut_points_are_exact_quantiles(spark, parts):
    rng = random.Random(parts)
    groups = [
        [3.0],
        [2.0, 1.0],
        [float("-inf"), 0.0, float("inf"), float("inf")],
        [1 + rng.random() * 1e-9 for _ in range(500)],
        [rng.gauss(0, 1e6) for _ in range(501)],
        [float(rng.randint(-2, 2)) for _ in range(300)],
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    quantiles = operators.cut_points(
        spark.createDataFrame(rows, "k int, v double"), "k", "v", parts
    )
    assert dict(collect_rows(quantiles)) == {
        key: [sorted(values)[-(-i * len(values) // parts) - 1] for i in range(1, parts)]
        for key, values in enumerate(groups)
    }


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = range(60)
    star = range(-200, -100)
    cycle = range(2**62, 2**62 + 5)
    edges = [
        *pairwise(chain),
        *[(star[50], leaf) for leaf in star],
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [(1, 0), (999, 999)]
    labels = operators.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    members = labels.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in collect_rows(members)) == [
        [*star],
        [*chain],
        [*cycle],
    ]


def test_components_probe_skew_once_per_iteration_and_clean_up(
    spark, large_facts, monkeypatch
):
    scratch_root = Path(urlparse(scratch_folder(spark, "trial")).path).parent
    prior_iterations = len([*scratch_root.glob("merges-*")])
    graph_counts = []

    def fake_hot_keys(df, key):
        graph_counts.append(len([*scratch_root.glob("graph-*")]))
        return [(0, 0.5)]

    monkeypatch.setattr(components, "hot_keys", fake_hot_keys)
    labels = operators.connected_components(
        spark.range(1, 500).select("id", col("id") * 0)
    )
    assert [size for _, size in collect_rows(labels.groupBy("component").count())] == [
        500
    ]
    assert graph_counts == [1] * (
        len([*scratch_root.glob("merges-*")]) - prior_iterations
    )
    assert not [*scratch_root.glob("graph-*")]


@pytest.fixture
def baskets(spark):
    rng = random.Random(0)
    rows = [
        (sorted(rng.sample(range(7), rng.randrange(7))), rng.randint(1, 3))
        for _ in range(60)
    ]
    return rows, spark.createDataFrame(rows, "basket array<bigint>, weight bigint")


def weighted_support(rows, *items):
    return sum(weight for basket, weight in rows if set(items) <= set(basket))


@pytest.mark.parametrize("long_basket", [3, 1000])
def test_co_occurrences(baskets, long_basket):
    rows, df = baskets
    expected = [
        (
            a,
            b,
            weighted_support(rows, a, b),
            weighted_support(rows, a),
            weighted_support(rows, b),
        )
        for a in range(7)
        for b in range(a, 7)
    ]
    assert_same_rows(collect_rows(operators.co_occurrences(df, long_basket)), expected)


def test_frequent_itemsets_avoids_combinatorial_explosion_on_large_basket(
    spark, baskets
):
    rows, df = baskets
    large_basket = [(list(range(200)), 1)]
    subsets = [
        subset for size in range(1, 8) for subset in combinations(range(7), size)
    ]
    supports = [
        (list(subset), weighted_support(rows + large_basket, *subset))
        for subset in subsets
    ]
    itemsets = operators.frequent_itemsets(
        df.union(spark.createDataFrame(large_basket)), 15
    )
    assert_same_rows(
        collect_rows(itemsets), [entry for entry in supports if entry[1] >= 15]
    )


def at_minute(minute):
    return datetime(2021, 1, 1) + timedelta(minutes=minute)


def make_intervals_df(spark, intervals):
    rows = [(1, at_minute(start), at_minute(end), 1) for start, end in intervals]
    return spark.createDataFrame(
        rows, "key int, start timestamp_ntz, end timestamp_ntz, n bigint"
    )


def test_daily_peaks_handles_overnight_intervals_and_exclusive_ends(spark):
    day = 24 * 60
    intervals = [
        (0, 10),
        (10, 20),
        (30, 3 * day),
        (40, 50),
        (60, 70),
        (2 * day, 2 * day + 5),
    ]
    peaks = operators.daily_peaks(make_intervals_df(spark, intervals), "start", "end")
    expected = [(5, 2, at_minute(40)), (1, 2, at_minute(2 * day))]
    assert_same_rows(collect_rows(peaks.drop("day")), expected)


def test_intervals_merge_only_below_gap_threshold(spark):
    df = make_intervals_df(
        spark, [(0, 100), (5, 10), (109, 109), (109, 109), (119, 130)]
    )
    merged = operators.merge_intervals(
        df, ["key"], "start", "end", "n", gap_seconds=600
    )
    expected = [
        (1, at_minute(0), at_minute(109), 4),
        (1, at_minute(119), at_minute(130), 1),
    ]
    assert_same_rows(collect_rows(merged), expected)
