"""Batch byte-pair encoding using a depth-first traversal of a trie of the input words.

Removing the last token from a word's encoding gives the encoding of the remaining prefix, so it is
enough to find the last token of each prefix. This is the unique token that ends at that position
and would not merge with the preceding token (Berglund and van der Merwe, 2023). It depends only on
the prefix, so each trie node is computed once and reused for all words that share that prefix.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

_MAX_CACHED_PAIRS = 500_000


class TrieEncoder:
    """BPE encoder for words made of the symbols in `alphabet`, which maps symbols to token IDs.

    `merges` holds `(left, right, merged)` token IDs in priority order.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ):
        token_to_text = {token: symbol for symbol, token in alphabet.items()}
        self._born = dict.fromkeys(token_to_text, -1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        for rank, (left, right, token) in enumerate(merges):
            if left not in self._born or right not in self._born or token in self._born:
                raise ValueError("each merge must make a new token out of earlier ones")
            self._born[token], self._parts[token] = rank, (left, right)
            # A token is unreachable if its own text does not encode to it.
            if (
                left in token_to_text
                and right in token_to_text
                and self._stay_apart(left, right, rank)
            ):
                token_to_text[token] = token_to_text[left] + token_to_text[right]
        tokens_by_text = {
            text: (token, len(text)) for token, text in token_to_text.items()
        }
        prefixes = {
            text[:end] for text in tokens_by_text for end in range(1, len(text) + 1)
        }
        self._endings = {
            prefix: tuple(
                tokens_by_text[prefix[i:]]
                for i in range(len(prefix))
                if prefix[i:] in tokens_by_text
            )
            for prefix in prefixes
        }
        self._neighbours: dict[int, bool] = {}

    def encode_all(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word to its token IDs. The words must be distinct."""
        if len(self._neighbours) > _MAX_CACHED_PAIRS:
            self._neighbours.clear()
        suffix_tokens = self._endings
        pair_cache = self._neighbours
        encodings: dict[str, list[int]] = {}
        # The last token and its length for each prefix on the path from the root to the node.
        path: list[tuple[int, int]] = []
        # `suffix` is the longest suffix of the current prefix that is also a prefix of some token.
        stack = [(0, "", "", _build_trie(words))]
        while stack:
            depth, suffix, edge, node = stack.pop()
            del path[depth:]
            is_leaf = isinstance(node, str)
            for symbol in node[depth:] if is_leaf else edge:
                depth += 1
                suffix += symbol
                while suffix not in suffix_tokens:
                    suffix = suffix[1:]
                for candidate in suffix_tokens[suffix]:
                    token, length = candidate
                    if length == depth:
                        break
                    previous_token = path[-length][0]
                    is_compatible = pair_cache.get(
                        pair_key := previous_token << 24 | token
                    )
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_key] = self._stay_apart(
                            previous_token, token
                        )
                    if is_compatible:
                        break
                path.append(candidate)
            if is_leaf:
                encodings[node] = _backtrack_tokens(path)
            else:
                stack += [
                    (depth, suffix, symbol, child) for symbol, child in node.items()
                ]
        return encodings

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked before `rank_limit` crosses the boundary between two tokens.

        The tokens' merges are undone in reverse order. On a rank tie, the left merge applies first.
        """
        token_ranks = self._born
        parts = self._parts
        pair_ranks = self._ranks
        while pair_ranks.get((left, right), rank_limit) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = parts[left][1]
            elif token_ranks[right] >= 0:
                rank_limit = token_ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol, collapsing each single-word branch to its word."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (child := node.setdefault(word[depth : depth + 1], word)) is not word:
            if isinstance(child, str):
                child = node[word[depth]] = {child[depth + 1 : depth + 2]: child}
            node, depth = child, depth + 1
    return root


def _backtrack_tokens(path: list[tuple[int, int]]) -> list[int]:
    tokens, end = [], len(path)
    while end:
        token, length = path[end - 1]
        tokens.append(token)
        end -= length
    return tokens[::-1]
