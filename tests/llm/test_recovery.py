"""Test that results are unaffected by input partitioning or recomputation of lost shuffle output."""

import pytest
from pyspark.sql.functions import lit

from tallyplate.llm import queries
from tallyplate.llm.language_model import score_with_language_model
from tallyplate.llm.simhash import group_near_duplicates
from tallyplate.llm.substring_dedup import remove_duplicate_substrings
from tests.support import assert_same_rows, drop_all_shuffle_output, collect_rows

OPERATORS = {
    "language_model": lambda df: score_with_language_model(
        df, lit(True), shard_tokens=9999
    ),
    "simhash": group_near_duplicates,
    "substrings": lambda df: remove_duplicate_substrings(df, subtree_leaves=999).select(
        "doc_id", "text"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_lost_shuffle_output_does_not_affect_results(
    spark, small_dir, configure, large_facts, name
):
    documents_df = queries.read_corpus_table(spark, small_dir, "documents")
    expected = collect_rows(OPERATORS[name](documents_df))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = []
    for row in OPERATORS[name](documents_df.repartition(3, "source")).toLocalIterator():
        if len(rows) % 100 == 0:
            drop_all_shuffle_output(spark)
        rows.append(tuple(row))
    assert_same_rows(rows, expected)
