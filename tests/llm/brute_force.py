"""Brute-force reference implementations of the operators, for small inputs."""

from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import xxhash


def split_words(text: str | None) -> list[bytes]:
    """Split text into words on ASCII whitespace."""
    return (text or "").encode().split()


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of a text."""
    tokens = [word.lower() for word in split_words(text)]
    starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[n : n + shingle_words]), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def words_outside_duplicate_windows(
    texts: Sequence[str | None], window_size: int
) -> list[list[bytes]]:
    """Return the words of each text that are not covered by a window occurring more than once."""
    tokenized = [split_words(text) for text in texts]
    windows = [
        list(zip(*(tokens[n:] for n in range(window_size)))) for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in windows for ngram in ngrams)
    deduplicated = []
    for tokens, ngrams in zip(tokenized, windows):
        duplicate_indices = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_indices]
        )
    return deduplicated


def find_best_substring_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum substring edit distance and its earliest end, by dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> tuple[list[int], list[int]]:
    """Return each node's degree and its component id, which is the lowest reachable node."""
    adjacency = [
        [b for b in range(num_nodes) if a != b and has_edge(a, b)]
        for a in range(num_nodes)
    ]
    component_ids: dict[int, int] = {}
    for start in range(num_nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return [len(neighbours) for neighbours in adjacency], [
        component_ids[node] for node in range(num_nodes)
    ]


def read_documents(data_dir: str) -> list[tuple[int, str]]:
    """Read the id and text of every document in a data directory, ordered by id."""
    return run_duckdb_query(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir, "documents"
    )


def run_duckdb_query(sql: str, data_dir: str, table: str) -> list[tuple]:
    """Run a DuckDB query against one corpus table and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
        return connection.sql(sql).fetchall()
