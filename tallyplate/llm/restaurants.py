"""Chinese restaurant counts, Gibbs sampling and prediction for one shard of n-grams.

A seating is a list holding the table count of every dish at each level. Count arrays have two
rows: customers, then tables. *Common* counts are those that other shards also contribute to: the
counts of root dishes, of restaurants split across shards, and of dishes whose tokens are scored in
several shards.
"""

from typing import NamedTuple

import numpy as np

from tallyplate.llm import arrays
from tallyplate.llm.hashing import extend_hashes, avalanche
from tallyplate.llm.pitman_yor import Prior, sample_table_counts
from tallyplate.llm.tasks import FrequentKeys

Seating = list[np.ndarray]


class _Level(NamedTuple):
    """The restaurant index and parent dish index of every dish at one context length."""

    restaurant: np.ndarray
    parent: np.ndarray
    restaurant_count: int
    common_restaurants: np.ndarray
    common_dishes: np.ndarray


class _Counts(NamedTuple):
    dishes: np.ndarray
    restaurants: np.ndarray


class RestaurantHierarchy:
    """The restaurants and dishes for a set of n-grams, at every context length.

    Row k of `grams` holds the token k positions before the end of each n-gram, as an index into
    the word hashes `words`. `trained` is the number of customers each n-gram contributes.
    """

    def __init__(
        self,
        words: np.ndarray,
        grams: np.ndarray,
        trained: np.ndarray,
        frequent_keys: FrequentKeys,
    ):
        self.root_dish, dish_rows = arrays.factorize(grams[0])
        self.root_size = len(dish_rows)
        keys = [words[grams[0, dish_rows]]]
        self._levels = []
        dish = self.root_dish
        context = np.zeros_like(grams[0])
        context_keys = np.ones(1, np.uint64)
        for context_tokens in grams[1:]:
            parent_context, parent_dish = context, dish
            context, context_rows = arrays.factorize(
                parent_context * len(words) + context_tokens
            )
            context_keys = avalanche(
                extend_hashes(
                    context_keys[parent_context[context_rows]],
                    words[context_tokens[context_rows]],
                )
            )
            previous_hashes = words[grams[1][context_rows]]
            common_restaurants = np.flatnonzero(
                frequent_keys.counts_of(previous_hashes)
            )
            dish, dish_rows = arrays.factorize(context * len(words) + grams[0])
            restaurant = context[dish_rows]
            word_hashes = words[grams[0][dish_rows]]
            common_dishes = np.flatnonzero(
                frequent_keys.counts_of(
                    extend_hashes(previous_hashes[restaurant], word_hashes)
                )
            )
            self._levels.append(
                _Level(
                    restaurant,
                    parent_dish[dish_rows],
                    len(context_rows),
                    common_restaurants,
                    common_dishes,
                )
            )
            keys.append(context_keys[common_restaurants])
            keys.append(
                extend_hashes(
                    context_keys[restaurant[common_dishes]], word_hashes[common_dishes]
                )
            )
        self.common_keys = np.concatenate(keys)
        self._sections = arrays.offsets([len(section) for section in keys])[1:-1]
        self.longest_dish = dish
        self._arrivals = arrays.sum_by_label(dish, trained, len(dish_rows))

    def first_seating(self) -> Seating:
        """Return the initial seating, with one table for every dish that has customers."""
        seating, customers = [], self._arrivals
        for level in reversed(self._levels):
            seating.insert(0, np.minimum(customers, 1))
            customers = arrays.sum_by_label(level.parent, seating[0], 0)
        return seating

    def common_counts(self, seating: Seating) -> np.ndarray:
        """Return this shard's partial counts for `common_keys`. Root table counts are left at 0."""
        root_customers = arrays.sum_by_label(
            self._levels[0].parent, seating[0], self.root_size
        )
        parts = [np.stack([root_customers, np.zeros_like(root_customers)])]
        for level, (dishes, restaurants) in zip(
            self._levels, self._own_counts(seating)
        ):
            parts += [
                restaurants[:, level.common_restaurants],
                dishes[:, level.common_dishes],
            ]
        return np.concatenate(parts, axis=1)

    def probabilities(
        self,
        seating: Seating,
        remote_counts: np.ndarray,
        root_probs: np.ndarray,
        priors: tuple[Prior, ...],
    ) -> np.ndarray:
        """Return the probability of every dish in the longest contexts, given `root_probs`.

        `remote_counts` is the other shards' contribution to the common counts.
        """
        return self._predictions(
            self._all_counts(seating, remote_counts), root_probs, priors
        )[-1]

    def sweep(
        self,
        seating: Seating,
        remote_counts: np.ndarray,
        root_probs: np.ndarray,
        priors: tuple[Prior, ...],
        rng: np.random.Generator,
    ) -> Seating:
        """Run one Gibbs sweep, resampling each level given its parent's predictions, deepest first."""
        counts = self._all_counts(seating, remote_counts)
        level_probs = self._predictions(counts[:-1], root_probs, priors)
        new_seating, customers = [], self._arrivals
        for depth, level in reversed(list(enumerate(self._levels))):
            prior, (_, tables) = priors[depth + 1], counts[depth].restaurants
            weights = prior.new_table_weights(tables, rng)[level.restaurant]
            weights *= level_probs[depth][level.parent]
            new_seating.insert(
                0, sample_table_counts(customers, weights, prior.discount, rng)
            )
            customers = arrays.sum_by_label(level.parent, new_seating[0], 0)
        return new_seating

    def _predictions(
        self, counts: list[_Counts], root_probs: np.ndarray, priors: tuple[Prior, ...]
    ) -> list[np.ndarray]:
        level_probs = [root_probs]
        for level, prior, (dishes, restaurants) in zip(
            self._levels, priors[1:], counts
        ):
            restaurant_counts = restaurants.take(level.restaurant, axis=1)
            level_probs.append(
                prior.predict(dishes, restaurant_counts, level_probs[-1][level.parent])
            )
        return level_probs

    def _all_counts(self, seating: Seating, remote_counts: np.ndarray) -> list[_Counts]:
        remote_sections = iter(np.split(remote_counts, self._sections, axis=1)[1:])
        counts = self._own_counts(seating)
        for level, (dishes, restaurants) in zip(self._levels, counts):
            restaurants[:, level.common_restaurants] += next(remote_sections)
            dishes[:, level.common_dishes] += next(remote_sections)
        return counts

    def _own_counts(self, seating: Seating) -> list[_Counts]:
        """Return the shard-local dish and restaurant counts for each level."""
        counts = []
        for depth, level in enumerate(self._levels, 1):
            if depth < len(self._levels):
                customers = arrays.sum_by_label(
                    self._levels[depth].parent, seating[depth], 0
                )
            else:
                customers = self._arrivals
            dishes = np.stack([customers, seating[depth - 1]])
            restaurants = arrays.sum_by_label(
                level.restaurant, dishes, level.restaurant_count
            )
            counts.append(_Counts(dishes, restaurants))
        return counts
