"""Many-to-one joins that broadcast only tables known to be small and salt skewed keys."""

import json
from collections import defaultdict
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    grouping,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyplate.operators import planning

CATALOGUE_BYTES_SETTING = "spark.tallyplate.maxCatalogueBytes"
_DEFAULT_CATALOGUE_BYTES = 4 << 20

# Spark map lookups are linear scans, so a join is faster for larger tables.
_MAX_INLINE_ENTRIES = 1000

# Tables and keys below these thresholds are small enough for a single task.
_MIN_PROBED_BYTES = 32 << 10
_MIN_SAMPLE_HITS = 20

# Sampling fraction for skew detection, and the minimum sample size for small tables.
_PROBE_FRACTION = 0.01
_MIN_SAMPLE_BYTES = 64 << 10

# Clamp the hot key threshold to between 1 in 20 and 1 in 10,000 rows for any partition count.
_MIN_HOT_KEYS, _MAX_HOT_KEYS = 20, 10_000
_SALTS_PER_PARTITION = 8

# The Bloom filter's false positive rate is roughly 1 / (bits per key).
_BITS_PER_KEY = 64
_MIN_BITS_PER_KEY = 3
_MAX_SIEVE_BITS = 1 << 26


def join_catalogue(
    facts: DataFrame,
    catalogue: DataFrame,
    key: str,
    how: str = "inner",
    sorted_by: str | None = None,
) -> DataFrame:
    """Broadcast join a small dimension table, such as the menu, to avoid shuffling the facts.

    Falls back to `join_many_to_one` if the catalogue exceeds the broadcast limit. In that case
    the result is re-sorted by `sorted_by`, if given, to restore the input order.
    """
    if _fits_broadcast_limit(catalogue):
        return facts.join(broadcast(catalogue), key, how)
    joined = join_many_to_one(facts, catalogue, key, how)
    return joined.orderBy(sorted_by) if sorted_by else joined


def join_many_to_one(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: list[tuple[Any, float]] | None = None,
) -> DataFrame:
    """Join facts to a lookup table of any size that has at most one row per key.

    Hot keys are salted, and only their lookup rows are replicated for each salt. Without hot keys
    this is a plain join, which preserves its partitioning by key. Skew detection is skipped if
    Spark will broadcast the lookup anyway, since the facts are not shuffled, or if the caller
    passes a precomputed `hot_keys` result as `hot`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    if hot is None:
        hot = [] if planning.is_auto_broadcastable(lookup) else hot_keys(facts, key)
    if not hot:
        return facts.join(lookup, key, how)
    salts = _salt_count(col(key), hot, planning.get_shuffle_partitions(facts))
    salted = facts.withColumn(
        "salt", pmod(F.hash(planning.deterministic_row_salt(facts)), salts)
    )
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), salts - 1)))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def join_few(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot: list[tuple[Any, float]] | None = None,
) -> DataFrame:
    """Join many-to-one to a materialized lookup with few matches, shuffling only candidate rows."""
    if planning.is_auto_broadcastable(lookup):
        return facts.join(lookup, key, how)
    candidates, unmatched = sift(facts, lookup, key)
    joined = join_many_to_one(candidates, lookup, key, how, hot)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def sift(facts: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches and definite non-matches against materialized `keys`.

    Both outputs scan the facts against a broadcast single-hash Bloom filter without shuffling
    them. If there are too many keys for the maximum filter size, every fact is a possible match.
    """
    if facts.select(key).dtypes != keys.select(key).dtypes:
        raise ValueError(
            f"{key} must have one type on both sides, or equal keys would hash apart"
        )
    num_keys = keys.count()
    if num_keys * _MIN_BITS_PER_KEY > _MAX_SIEVE_BITS:
        return facts, facts.limit(0)
    bit_index = pmod(
        xxhash64(key), lit(min(num_keys * _BITS_PER_KEY + 1, _MAX_SIEVE_BITS))
    )
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_offset))
    bitmap = keys.groupBy(word_index).agg(mask).toDF("sieve_slot", "sieve_mask")
    joined = facts.join(broadcast(bitmap), word_index == col("sieve_slot"), "left")
    is_set = bit_get(zeroifnull("sieve_mask"), bit_offset) == 1
    return joined.where(is_set).drop(*bitmap.columns), joined.where(~is_set).drop(
        *bitmap.columns
    )


def having_key_in(
    facts: DataFrame, reference: DataFrame, key: str, flag: str | None = None
) -> DataFrame:
    """Semi-join facts to `reference`, which may contain duplicate keys.

    If `flag` is given, keep all facts and mark the matches in a boolean column of that name.
    """
    keys = reference.select(key)
    if flag:
        lookup = keys.distinct().toDF(key)
        return join_many_to_one(facts, lookup, key, "left").withColumn(
            flag, lookup[key].isNotNull()
        )
    if planning.is_auto_broadcastable(keys):
        return facts.join(keys, key, "left_semi")
    return join_many_to_one(facts, keys.distinct(), key, "left_semi")


def hot_keys(facts: DataFrame, key: str) -> list[tuple[Any, float]]:
    """Return (key, row fraction) for each key, including null, that would fill a shuffle partition.

    Frequencies are estimated from a sample of the key column. The estimate only affects how rows
    are distributed in a join, never the join result.
    """
    size_bytes = planning.estimate_size_bytes(facts)
    if size_bytes < _MIN_PROBED_BYTES:
        return []
    fraction = max(
        _MIN_SAMPLE_BYTES / max(size_bytes, _MIN_SAMPLE_BYTES), _PROBE_FRACTION
    )
    max_keys = min(
        max(planning.get_shuffle_partitions(facts), _MIN_HOT_KEYS), _MAX_HOT_KEYS
    )
    counts = (
        facts.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(count("*").alias("hits"), grouping(key).alias("is_total"))
        .where(col("hits") >= _MIN_SAMPLE_HITS)
    )
    top_rows = counts.orderBy(desc("hits")).take(max_keys + 1)
    sample_size = max((row.hits for row in top_rows), default=0)
    hot_rows = (
        row
        for row in top_rows
        if not row.is_total and row.hits * max_keys >= sample_size
    )
    return [(row[key], row.hits / sample_size) for row in hot_rows]


def is_in_null_safe(key: Column, values: list) -> Column:
    """Return whether `key` is in `values`, using null-safe equality."""
    literals = [lit(value) for value in values if value is not None]
    is_match = key.isNotNull() & key.isin(literals) if literals else lit(False)
    return is_match | key.isNull() if None in values else is_match


def look_up_each(
    rows: DataFrame,
    catalogue: DataFrame,
    *columns: str,
    sorted_by: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Map the keys in array columns to their values in a two-column catalogue.

    Values are sorted unless `keep_order` is set, and duplicates are preserved. Unknown keys and
    null values are dropped. A small catalogue is inlined as a map literal; a large one is joined
    once per distinct array. If the input is sorted, pass `sorted_by` to preserve its row order.
    """
    entries = catalogue.toDF("key", "value").dropna()
    collected = (
        entries.take(_MAX_INLINE_ENTRIES + 1)
        if _fits_broadcast_limit(entries)
        else None
    )
    if collected is None or len(collected) > _MAX_INLINE_ENTRIES:
        for column in columns:
            rows = _lookup_by_join(rows, entries, column, keep_order)
        return rows.orderBy(sorted_by) if sorted_by else rows
    entries_json = json.dumps([entry.asDict(recursive=True) for entry in collected])
    mapping = map_from_entries(from_json(lit(entries_json), ArrayType(entries.schema)))
    for column in columns:
        values = array_compact(
            transform(column, lambda key: try_element_at(mapping, key))
        )
        ordered = values if keep_order else sort_array(values)
        rows = rows.withColumn(
            column, when(size(column) == 0, array()).otherwise(ordered)
        )
    return rows


def _lookup_by_join(
    rows: DataFrame, entries: DataFrame, column: str, keep_order: bool
) -> DataFrame:
    keyed = rows.withColumn("spelling", to_json(column))
    keys = keyed.select("spelling", column).distinct()
    keys = keys.select("spelling", posexplode_outer(column).alias("at", "key"))
    matched = when(
        isnotnull("value"), struct(["at", "value"] if keep_order else ["value"])
    )
    values = (
        join_many_to_one(keys, entries, "key", "left")
        .groupBy("spelling")
        .agg(sort_array(collect_list(matched))["value"].alias(column))
    )
    return join_many_to_one(keyed.drop(column), values, "spelling", "left").select(
        *rows.columns
    )


def _salt_count(
    key: Column, hot: list[tuple[Any, float]], num_partitions: int
) -> Column:
    """Return the salt count that splits a hot key into fractions of a partition; 1 for other keys.

    Counts are powers of two, so each row needs only a few membership tests even with many hot keys.
    """
    tiers = defaultdict(list)
    for value, fraction in hot:
        tiers[
            2 ** int(fraction * num_partitions * _SALTS_PER_PARTITION).bit_length()
        ].append(value)
    cases = (
        when(is_in_null_safe(key, values), salts) for salts, values in tiers.items()
    )
    return coalesce(*cases, lit(1))


def _fits_broadcast_limit(catalogue: DataFrame) -> bool:
    """Return whether the catalogue's estimated size is within the configured broadcast limit."""
    limit = catalogue.sparkSession.conf.get(
        CATALOGUE_BYTES_SETTING, str(_DEFAULT_CATALOGUE_BYTES)
    )
    return planning.estimate_size_bytes(catalogue) <= int(limit)
