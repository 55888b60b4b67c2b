"""Group spelling variants by traversing a trie, stored as a DataFrame, with all words at once.

The frontier is a DataFrame of search states (`word`, `position`, `node`, `edits`). Joining it with
the edges of one trie level produces the next frontier, and a state that reaches a leaf with one
edit has found a neighbour. Three optimizations keep the frontier small:

- Edit distance is symmetric, so a word only searches shorter words and later ones of equal length.
- One edit leaves half of a word intact (Mihov and Schulz, 2004). Each word is indexed forwards and
  reversed, under a root keyed by its length and first half, and edits only apply below that root.
- Non-branching paths are compressed into one edge, so very long words need no extra levels.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    reverse,
    shiftright,
    split,
    startswith,
    struct,
    substr,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from tallyplate.operators import join_many_to_one
from tallyplate.operators.joins import hot_keys
from tallyplate.sources import materialize

_LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Carried with each state: the word, its count, its direction, and 1 if it searches shorter words.
_PASSTHROUGH_COLUMNS = ["word", "n", "backwards", "spare"]
_INITIAL_STATES_PER_WORD = 4

_ROWS_PER_TASK = 100_000


def extract_letter_runs(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of Latin-1 letters, lowercasing only A-Z.

    Runs shorter than `min_length` are dropped. Null and empty texts produce no rows, duplicate rows
    are not deduplicated, and other columns are ignored.
    """
    runs = regexp_extract_all(
        "text", lit(f"{_LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    run = col("run")
    # `lower` is much faster than `translate`, but would also lowercase accented capitals.
    is_ascii = octet_length(run) == F.length(run)
    word = when(is_ascii, lower(run)).otherwise(
        translate(run, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    runs_df = documents.select("doc_id", explode(runs).alias("run"))
    return runs_df.select("doc_id", word.alias("word"))


def group_spellings(
    occurrences_df: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Count each distinct `word` as `n` and map rare spellings to their canonical form.

    Only words with at least `min_length` code points and `min_count` rows are included. Two words
    are neighbours if they differ by one inserted, deleted or substituted code point, and `n_near`
    is a word's neighbour count. The most frequent neighbour (ties broken by code-point order)
    becomes `form`, with count `form_n`, if it is at least `min_ratio` times as frequent; otherwise
    both are null. `root` is the last word in the chain of forms. Null and empty words are skipped,
    word length is unbounded, other columns are ignored, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in circles")
    counts_df = occurrences_df.groupBy("word").agg(count("*").alias("n"))
    # Use one predicate: a separate length filter would be pushed down and run on every occurrence.
    length = zeroifnull(F.length("word"))
    meets_thresholds = least(length - max(min_length, 1), col("n") - min_count) >= 0
    words_df = materialize(counts_df.where(meets_thresholds), "words")

    neighbour_rank = struct((-col("other_n")).alias("rarity"), "other")
    aggregates = count("*").alias("n_near"), F.min(neighbour_rank).alias("best")
    neighbour_stats_df = (
        find_one_edit_neighbours(words_df).groupBy("word").agg(*aggregates)
    )
    is_variant = -col("best.rarity") >= min_ratio * col("n")
    forms_df = words_df.join(neighbour_stats_df, "word", "left").select(
        "word",
        when(is_variant, col("best.other")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(is_variant, -col("best.rarity")).alias("form_n"),
    )
    resolved_df = _resolve_roots(forms_df, words_df.count())
    return resolved_df.select("word", "form", "root", "n", "n_near", "form_n")


def find_one_edit_neighbours(words_df: DataFrame) -> DataFrame:
    """Pair each `word` with every `other` word at edit distance 1, and that word's count `other_n`.

    `words_df` must have one row per non-empty `word`, with its count `n`. A word has fewer than
    (2 * length + 1) * alphabet size neighbours.
    """
    frontier_df = _build_initial_states(words_df)
    state_count = _INITIAL_STATES_PER_WORD * words_df.count()
    level_dfs = []
    hot_nodes = []
    while state_count or not level_dfs:
        # A node never has more states than its parent, so skip skew detection once no node is hot.
        hot_nodes = hot_keys(frontier_df, "node") if hot_nodes or not level_dfs else []
        joined_df = join_many_to_one(
            frontier_df, _edges(frontier_df), "node", hot=hot_nodes
        )
        level_df, state_count = _materialize_round(
            _advance_states(joined_df), state_count, isnull("other")
        )
        frontier_df = level_df.where(isnull("other")).drop("other", "other_n")
        level_dfs.append(level_df)

    def make_pair(word: str, other: str, other_n: str) -> Column:
        spellings = _reverse_if_backwards(col(word)).alias(
            "word"
        ), _reverse_if_backwards(col(other)).alias("other")
        return struct(*spellings, col(other_n).alias("other_n"))

    matches_df = reduce(DataFrame.unionByName, level_dfs).where(isnotnull("other"))
    symmetric_pairs = array(
        make_pair("word", "other", "other_n"), make_pair("other", "word", "n")
    )
    return matches_df.select(inline(symmetric_pairs)).repartition("word").distinct()


def _build_initial_states(words_df: DataFrame) -> DataFrame:
    """Start each word, forwards and reversed, at the roots for its own length and one shorter."""
    backwards = col("backwards").cast("int")
    target_length = F.length("word") - col("spare")
    root = concat_ws(" ", backwards, target_length, F.left("word", col("position")))
    return (
        words_df.withColumn("backwards", explode(lit([False, True])))
        .withColumn("spare", explode(lit([0, 1])))
        .withColumn("word", _reverse_if_backwards(col("word")))
        .withColumn("position", shiftright(target_length + backwards, 1))
        .select(
            *_PASSTHROUGH_COLUMNS, "position", root.alias("node"), lit(0).alias("edits")
        )
    )


def _edges(frontier_df: DataFrame) -> DataFrame:
    """Build the next trie level: each `node` with its `edges`, at most one per character.

    Unedited states that search their own length represent the words below a node. An edge's `label`
    is the common prefix of the words below it. If there is only one, `other_n` holds its count.
    """
    first, last = col("first"), col("last")
    is_leaf = first == last
    edge = struct(
        when(is_leaf, first)
        .otherwise(F.left(first, _common_prefix_length(first, last)))
        .alias("label"),
        when(is_leaf, col("n")).alias("other_n"),
    )
    return (
        frontier_df.where((col("edits") == 0) & (col("spare") == 0))
        .withColumn("rest", _drop_prefix(col("word"), col("position")))
        .groupBy("node", F.left("rest", lit(1)))
        .agg(
            F.min("rest").alias("first"),
            F.max("rest").alias("last"),
            F.max("n").alias("n"),
        )
        .groupBy("node")
        .agg(collect_list(edge).alias("edges"))
    )


def _advance_states(states_df: DataFrame) -> DataFrame:
    """Advance each state along its `edges`, setting `other` when it reaches a neighbour.

    The edit is applied at the first mismatched character: a substitution, or a deletion if the
    state is searching for a shorter word.
    """
    label, length_diff, lookahead, mismatch_index = map(
        col, ("label", "spare", "ahead", "fork")
    )
    is_leaf = isnotnull("other_n")
    matches_label = when(is_leaf, lookahead == label).otherwise(
        startswith(lookahead, label)
    )
    can_edit = (col("edits") == 0) & ((length_diff == 1) | (lookahead < label))
    matches_after_edit = _drop_prefix(lookahead, mismatch_index + 1) == _drop_prefix(
        label, mismatch_index + 1 - length_diff
    )
    child = concat("node", label)
    edit_cost = isnotnull(mismatch_index).cast("int")
    return (
        states_df.select("*", inline("edges"))
        .withColumn(
            "ahead", substr("word", col("position") + 1, F.length(label) + length_diff)
        )
        .withColumn(
            "fork",
            when(~matches_label & can_edit, _common_prefix_length(lookahead, label)),
        )
        .where(
            when(matches_label, ~is_leaf | (col("edits") == 1)).otherwise(
                matches_after_edit
            )
        )
        .select(
            *_PASSTHROUGH_COLUMNS,
            (col("position") + F.length(label) + edit_cost * length_diff).alias(
                "position"
            ),
            when(~is_leaf, child).alias("node"),
            (col("edits") + edit_cost).alias("edits"),
            when(is_leaf, F.right(child, F.length("word") - length_diff)).alias(
                "other"
            ),
            "other_n",
        )
    )


def _resolve_roots(forms_df: DataFrame, word_count: int) -> DataFrame:
    """Resolve roots by pointer doubling. Counts grow geometrically per hop, so few rounds suffice."""
    initial_columns = {"root": coalesce("form", "word"), "is_settled": isnull("form")}
    is_pending = ~col("is_settled")
    round_df, pending_count = _materialize_round(
        forms_df.withColumns(initial_columns), word_count, is_pending
    )
    resolved_df = round_df.where(~is_pending)
    pending_df = round_df.where(is_pending)
    while pending_count:
        next_pointer = struct("root", "is_settled").alias("onward")
        pointers_df = resolved_df.unionByName(pending_df).select(
            col("word").alias("root"), next_pointer
        )
        advanced_df = join_many_to_one(pending_df, pointers_df, "root").select(
            *forms_df.columns, "onward.*"
        )
        round_df, pending_count = _materialize_round(
            advanced_df, word_count, is_pending
        )
        resolved_df = resolved_df.unionByName(round_df.where(~is_pending))
        pending_df = round_df.where(is_pending)
    return resolved_df


def _materialize_round(
    df: DataFrame, input_row_count: int, is_pending: Column
) -> tuple[DataFrame, int]:
    """Materialize a round's result, coalesced to suit its input size, and count the pending rows."""
    materialized_df = materialize(
        df.coalesce(input_row_count // _ROWS_PER_TASK + 1), "spellings"
    )
    return materialized_df, materialized_df.where(is_pending).count()


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two strings, which must differ."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    same_first_char = F.left(left, lit(1)) == F.left(right, lit(1))
    return (
        when(same_first_char, array_position(char_matches, False) - 1)
        .otherwise(0)
        .cast("int")
    )


def _drop_prefix(text: Column, length: Column) -> Column:
    return substr(text, length + 1)


def _reverse_if_backwards(word: Column) -> Column:
    return when(col("backwards"), reverse(word)).otherwise(word)
