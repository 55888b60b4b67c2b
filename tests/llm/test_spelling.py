"""Test the trie traversal against an all-pairs word comparison. All misspellings are synthetic."""

import random
from collections import Counter
from os.path import commonprefix

import pyarrow as pa

from tallyplate.llm import cross_checks, queries
from tallyplate.llm.spelling import group_spellings, extract_letter_runs
from tallyplate.operators import joins
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, collect_rows


def is_within_one_edit(left, right):
    prefix_length = len(commonprefix([left, right]))
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return left != right and any(
        left[prefix_length + a :] == right[prefix_length + b :] for a, b in edit_offsets
    )


def reference_spelling_groups(counts):
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word, correction in corrections.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        yield word, correction, root, counts[word], len(neighbours[word]), counts.get(
            correction
        )


def make_word_occurrences_df(spark, counts):
    words = pa.table({"word": pa.array(Counter(counts).elements(), pa.string())})
    return samples.with_conflicting_columns(spark.createDataFrame(words))


def test_finds_all_neighbours_in_dense_vocabulary_with_skewed_prefix(
    spark, large_facts, monkeypatch
):
    monkeypatch.setattr(joins, "_MIN_PROBED_BYTES", 0)
    rng = random.Random(0)
    words = ["".join(rng.choices("abé🌶", k=rng.randint(1, 7))) for _ in range(600)]
    words += ["hothot" + "".join(rng.choices("abcd", k=4)) for _ in range(300)]
    counts = {word: 2 ** rng.randrange(6) for word in words}
    groups_df = group_spellings(
        make_word_occurrences_df(spark, counts | {None: 9, "": 9}), 0, 1
    )
    assert_same_rows(collect_rows(groups_df), reference_spelling_groups(counts))


def test_corrections_resolve_transitively_and_ties_break_lexicographically(spark):
    counts = {"z" * (5 + n): 3 * 2**n for n in range(9)}
    counts |= {"plate": 3, "slate": 6, "plato": 6, "plates": 5}
    actual = collect_rows(
        group_spellings(
            make_word_occurrences_df(spark, counts | {"late": 50, "elate": 2})
        )
    )
    assert_same_rows(actual, reference_spelling_groups(counts))
    assert {
        ("zzzzz", "z" * 6, "z" * 13, 3, 1, 6),
        ("plate", "plato", "plato", 3, 3, 6),
    } < {*actual}


def test_very_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(0).choices("abé", k=100_000))
    variants = [
        word[1:],
        word[:-1],
        word[:70_000] + "x" + word[70_001:],
        f"x{word[1:-1]}x",
    ]
    counts = {word: 6} | dict.fromkeys(variants, 3)
    assert_same_rows(
        collect_rows(group_spellings(make_word_occurrences_df(spark, counts))),
        reference_spelling_groups(counts),
    )


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    documents_df = samples.make_documents_df(
        spark, ["ÉCOLE d'Été, a×b 2nd ŸES Kelvin", None, ""]
    )
    expected = ["École", "d", "Été", "a×b", "nd", "es", "elvin"]
    assert collect_rows(extract_letter_runs(documents_df)) == [
        (0, word) for word in expected
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    documents_df = samples.make_edge_case_documents_df(spark)
    groups_df = group_spellings(extract_letter_runs(documents_df), min_length=3)
    assert_same_rows(
        collect_rows(groups_df), reference_spelling_groups({"again": 3000, "one": 3})
    )
    assert group_spellings(extract_letter_runs(documents_df.limit(0))).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    expected = brute_force.run_duckdb_query(
        cross_checks.SPELLING_VARIANTS_SQL, medium_dir, "documents"
    )
    assert_same_rows(
        collect_rows(queries.spelling_variants(spark, medium_dir)), expected
    )
