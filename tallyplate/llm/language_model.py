"""Score every text with a hierarchical Pitman-Yor n-gram model trained on the same corpus.

The model is as large as the corpus, so it is never collected. N-grams are shuffled once, sharded
by the last word of their context, and are sampled and scored within that shard. After that, only
counts shared by several shards are exchanged: each is sent to a reducer, which sums it and samples
the root restaurant's table counts.

To limit skew, hot contexts are split by the following word. Tokens of a hot bigram are trained in
one shard from pre-aggregated counts, and are salted across the shards for scoring.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    nullif,
    sort_array,
    struct,
)

from tallyplate.llm import arrays, parcels, tasks
from tallyplate.llm.hashing import extend_hashes, compute_salt, avalanche, assign_shards
from tallyplate.llm.parcels import Records, Route
from tallyplate.llm.pitman_yor import (
    Prior,
    SamplerConfig,
    sample_table_counts_shared_weight,
)
from tallyplate.llm.restaurants import RestaurantHierarchy, Seating
from tallyplate.llm.tasks import Columns
from tallyplate.llm.words import Words
from tallyplate.operators.planning import get_shuffle_partitions

# Sentinel hash for the end-of-text token and for the padding before the first word.
_BOUNDARY_HASH = np.uint64(0x5BD1E9955BD1E995)
_NULL_ID = -(1 << 63)

# A context or bigram is a hot key when it would fill this fraction of a shard.
_FREQUENT_SHARE = 1 / 8

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_unknown bigint, train_tokens bigint, base_score double, "
    "score double"
)


def score_with_language_model(
    documents: DataFrame,
    learn_from: Column,
    sampler: SamplerConfig = SamplerConfig(),
    shard_tokens: int = 1_500_000,
) -> DataFrame:
    """Train on the rows where `learn_from` is true, and score the full text of every row.

    Tokens are the words, with A-Z lower-cased, plus an end-of-text token, which is the only token
    of a null or empty text. Returns one row per `doc_id` with `n_tokens`, `n_known` (how many of
    them occur among the `train_tokens`), the log10 probability as `score`, and `perplexity`. As a
    baseline, `base_score` is the log10 probability under an add-one smoothed unigram model. Rows
    with the same id, including null, are summed as texts of one document. No other columns are read
    or returned, and an empty input returns no rows.

    Each shard holds about `shard_tokens` tokens, at roughly 150 bytes each, and there is at least
    one task per shard. Tokens of a very long text are distributed across shards like any others.
    """
    spark = documents.sparkSession
    rows = documents.select(
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID)).alias("doc_id"),
        coalesce(learn_from, lit(False)).alias("learn"),
        "text",
    )
    threshold = math.ceil(shard_tokens * _FREQUENT_SHARE)
    hot_keys = tasks.find_frequent_keys(
        rows.select("text"), _hash_contexts_and_bigrams, threshold
    )
    num_shards = max(math.ceil(hot_keys.total / 2 / shard_tokens), 1)
    routes = Route.to(num_shards, _compress_ngrams, _decompress_ngrams), Route.to(
        num_shards
    )
    job = _Job(sampler, num_shards, *routes, spark.sparkContext.broadcast(hot_keys))

    # All steps form one query plan, so Spark shuffles the n-grams once and reuses the exchange.
    routed_df = tasks.map_blocks(
        rows, job.deal, parcels.MESSAGE_SCHEMA, tasks.LARGE_BLOCK_BYTES
    )
    ngrams_df = job.gram_route.deliver(routed_df)
    if num_shards > get_shuffle_partitions(ngrams_df):
        ngrams_df = ngrams_df.repartition(num_shards, "shard")
    messages_df = tasks.map_groups(
        ngrams_df, ["shard"], job.open, parcels.MESSAGE_SCHEMA
    )
    for cycle in range(sampler.cycles + 1):
        step = partial(job.reseat, cycle) if cycle < sampler.cycles else job.score
        messages_df = tasks.map_cogroups(
            ngrams_df,
            _compute_owner_replies(job, cycle, messages_df),
            "shard",
            step,
            parcels.MESSAGE_SCHEMA,
        )

    return tasks.map_groups(
        job.route.deliver(messages_df), ["shard"], _sum_partial_scores, _SCORES_SCHEMA
    ).select(
        nullif("doc_id", lit(_NULL_ID)).alias("doc_id"),
        "n_tokens",
        (col("n_tokens") - col("n_unknown")).alias("n_known"),
        "train_tokens",
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _compute_owner_replies(
    job: "_Job", cycle: int, messages_df: DataFrame
) -> DataFrame:
    """Return the reducers' replies to the shards, each with the root restaurant's global `totals`."""
    messages_df = job.route.deliver(messages_df)
    partial_sums_df = tasks.map_groups(
        messages_df, ["shard"], partial(job.total, cycle), "place int, part long"
    )
    sums_df = partial_sums_df.groupBy("place").agg(F.sum("part").alias("total"))
    totals = sums_df.agg(
        sort_array(collect_list(struct("place", "total")))["total"]
    ).scalar()
    replies_df = tasks.map_groups(
        messages_df, ["shard"], partial(job.answer, cycle), parcels.MESSAGE_SCHEMA
    )
    return job.route.deliver(replies_df).withColumn("totals", totals)


@dataclass(frozen=True)
class _ShardState:
    """A shard's restaurant hierarchy. `docs`, `trained` and `scored` have one entry per n-gram."""

    number: int
    restaurants: RestaurantHierarchy
    doc_ids: np.ndarray
    docs: np.ndarray
    trained: np.ndarray
    scored: np.ndarray


@dataclass(frozen=True)
class _ShardUpdate:
    """State a shard receives from the reducers. The last three fields have one entry per sample."""

    word_counts: np.ndarray
    train_tokens: int
    vocabulary: int
    seatings: list[Seating]
    elsewhere: list[np.ndarray]
    root: list[np.ndarray]


@dataclass(frozen=True)
class _Job:
    """The job's steps, in execution order. Each depends only on its input rows, not their order."""

    sampler: SamplerConfig
    shards: int
    gram_route: Route
    route: Route
    frequent: Broadcast

    def deal(self, block: pa.RecordBatch) -> Iterator[Columns]:
        """Extract a block's n-grams and route each to its shard."""
        ngrams, doc_indices = _extract_ngrams(block["text"], len(self.sampler.priors))
        doc_ids = block["doc_id"].to_numpy()
        get_hot_counts = self.frequent.value.counts_of
        train_counts = (
            block["learn"].to_numpy(zero_copy_only=False)[doc_indices].astype(np.int32)
        )
        bigrams = extend_hashes(ngrams[1], ngrams[0])
        is_hot_context = get_hot_counts(ngrams[1]) > 0
        shard_keys = np.where(
            is_hot_context,
            np.where(get_hot_counts(ngrams[0]) > 0, bigrams, ngrams[0]),
            ngrams[1],
        )

        hot_indices = np.flatnonzero(is_hot_context & (get_hot_counts(bigrams) > 0))
        hot_train_ngrams = np.vstack([ngrams[:, hot_indices], shard_keys[hot_indices]])[
            :, train_counts[hot_indices] > 0
        ]
        distinct_ngrams, ngram_counts = np.unique(
            hot_train_ngrams, axis=1, return_counts=True
        )
        positions = hot_indices - np.searchsorted(doc_indices, doc_indices[hot_indices])
        shard_keys[hot_indices] = avalanche(
            bigrams[hot_indices]
            + compute_salt(doc_ids[doc_indices[hot_indices]], positions)
        )
        train_counts[hot_indices] = 0

        records = {
            "grams": np.hstack([ngrams, distinct_ngrams[:-1]]),
            "doc_id": doc_ids[np.append(doc_indices, np.zeros_like(ngram_counts))],
            "trained": np.append(train_counts, ngram_counts),
            "scored": np.arange(len(doc_indices) + len(ngram_counts))
            < len(doc_indices),
        }
        yield self.gram_route.parcels(
            assign_shards(np.append(shard_keys, distinct_ngrams[-1]), self.shards),
            records,
        )

    def open(self, ngram_messages: pa.Table) -> Columns:
        """Emit the shared counts for the Markov chain's initial seating."""
        shard = self._shard(ngram_messages)
        return self._reports(shard, [shard.restaurants.first_seating()])

    def total(self, cycle: int, messages: pa.Table) -> Columns:
        """Return a reducer's number of known words and the sum of each row of their counts."""
        if not (batches := parcels.unpack_parcels(messages)):
            return []
        counts, _ = self._settled(
            cycle, messages["shard"][0].as_py(), parcels.concat_records(batches)
        )
        partial_sums = np.append(
            np.count_nonzero(counts[0]), counts[:, counts[0] > 0].sum(axis=1)
        )
        return {"place": np.arange(len(partial_sums)), "part": partial_sums}

    def answer(self, cycle: int, messages: pa.Table) -> Columns:
        """Reply to each shard with the aggregated counts for the keys it sent to this reducer."""
        if not (records := parcels.unpack_parcels(messages)):
            return parcels.extract_memos(messages)
        records = parcels.concat_records(records)
        counts, key_indices = self._settled(
            cycle, messages["shard"][0].as_py(), records
        )
        replies = {"place": records["place"], "counts": counts[:, key_indices]}
        return self.route.parcels(records["sender"], replies) + parcels.extract_memos(
            messages
        )

    def reseat(
        self, cycle: int, ngram_messages: pa.Table, replies: pa.Table
    ) -> Columns:
        """Run one cycle of Gibbs sweeps over a shard, and emit the seatings retained as samples."""
        shard = self._shard(ngram_messages)
        sampler = self.sampler
        update = self._news(shard.restaurants, replies)
        rng = np.random.default_rng([sampler.seed, cycle, shard.number, 1])
        sweep_args = (update.elsewhere[-1], update.root[-1], sampler.priors, rng)
        samples = deque(update.seatings, maxlen=sampler.samples)
        for _ in range(sampler.burn_in + sampler.samples):
            samples.append(shard.restaurants.sweep(samples[-1], *sweep_args))
        return self._reports(shard, list(samples))

    def score(self, ngram_messages: pa.Table, replies: pa.Table) -> Columns:
        """Score a shard's tokens by their mean probability over samples, and sum per document."""
        shard = self._shard(ngram_messages)
        restaurants = shard.restaurants
        doc_ids = shard.doc_ids
        update = self._news(restaurants, replies)
        mean_probs = sum(
            restaurants.probabilities(*sample, self.sampler.priors)
            / len(update.seatings)
            for sample in zip(update.seatings, update.elsewhere, update.root)
        )
        unigram_probs = (update.word_counts + 1) / (
            update.train_tokens + update.vocabulary + 1
        )

        def sum_per_document(values: np.ndarray | int) -> np.ndarray:
            return arrays.sum_by_label(shard.docs, shard.scored * values, len(doc_ids))

        partial_scores = {
            "doc_id": doc_ids,
            "train_tokens": np.full(len(doc_ids), update.train_tokens),
            "n_tokens": sum_per_document(1),
            "n_unknown": sum_per_document(
                (update.word_counts == 0)[restaurants.root_dish]
            ),
            "base_score": sum_per_document(
                np.log10(unigram_probs)[restaurants.root_dish]
            ),
            "score": sum_per_document(
                np.log10(mean_probs)[restaurants.longest_dish]
            ).astype(np.float32),
        }
        return self.route.parcels(
            assign_shards(avalanche(doc_ids), self.shards), partial_scores
        )

    def _shard(self, ngram_messages: pa.Table) -> _ShardState:
        records = parcels.concat_records(
            parcels.unpack_parcels(ngram_messages),
            token="words",
            context="words",
            docs="doc_ids",
        )
        words, word_indices = arrays.distinct(records["words"])
        ngrams = word_indices[np.vstack([records.pop("token"), records.pop("context")])]
        restaurants = RestaurantHierarchy(
            words, ngrams, records["trained"], self.frequent.value
        )
        doc_ids, doc_indices = arrays.distinct(records["doc_ids"])
        ngram_columns = (
            doc_indices[records["docs"]],
            records["trained"],
            records["scored"],
        )
        return _ShardState(
            ngram_messages["shard"][0].as_py(), restaurants, doc_ids, *ngram_columns
        )

    def _reports(self, shard: _ShardState, seatings: list[Seating]) -> Columns:
        """Build the shared-count messages for the reducers, plus a row saving the shard's seatings."""
        restaurants = shard.restaurants
        keys = shard.restaurants.common_keys
        word_counts = arrays.sum_by_label(
            restaurants.root_dish, shard.trained, len(keys)
        )
        records = {
            "key": keys,
            "counts": np.vstack(
                [word_counts, *map(restaurants.common_counts, seatings)]
            ),
            "sender": np.full(len(keys), shard.number),
            "place": np.arange(len(keys)),
        }
        tables_by_depth = {
            str(depth): np.stack(tables) for depth, tables in enumerate(zip(*seatings))
        }
        reducer_messages = self.route.parcels(assign_shards(keys, self.shards), records)
        return [
            *reducer_messages,
            parcels.build_memo_row(shard.number, tables_by_depth),
        ]

    def _settled(
        self, cycle: int, reducer_id: int, records: Records
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the counts by key and sample the root's table counts.

        Returns a matrix with one column per key, and each record's column index. The first row
        holds a word's token count, followed by customer and table counts for each sample.
        """
        keys, key_indices = arrays.distinct(records["key"])
        counts = arrays.sum_by_label(key_indices, records["counts"], len(keys))
        word_indices = np.flatnonzero(counts[0])
        rng = np.random.default_rng([self.sampler.seed, cycle, reducer_id, 0])
        for customers, tables in zip(counts[1::2], counts[2::2]):
            tables[word_indices] = self._seat_root(customers[word_indices], rng)
        return counts, key_indices

    def _news(
        self, restaurants: RestaurantHierarchy, replies: pa.Table
    ) -> _ShardUpdate:
        [state_row] = parcels.extract_memos(replies)
        seatings = list(map(list, zip(*parcels.unpack_contents(state_row).values())))
        vocab_size, *totals = state_row["totals"]
        records = parcels.concat_records(parcels.unpack_parcels(replies))
        counts = np.empty_like(records["counts"])
        counts[:, records["place"]] = records["counts"]
        word_columns = slice(restaurants.root_size)
        prior = self.sampler.priors[0]
        remote_counts, root_probs = [], []
        for row, seating in zip(range(1, len(totals), 2), seatings):
            sample_rows = slice(row, row + 2)
            remote_counts.append(
                counts[sample_rows] - restaurants.common_counts(seating)
            )
            root_probs.append(
                prior.predict(
                    counts[sample_rows, word_columns],
                    totals[sample_rows],
                    1 / (vocab_size + 1),
                )
            )
        return _ShardUpdate(
            counts[0, word_columns],
            totals[0],
            vocab_size,
            seatings,
            remote_counts,
            root_probs,
        )

    def _seat_root(self, customers: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample root table counts, scaling the prior to the reducer's random fraction of words."""
        discount, strength = self.sampler.priors[0]
        scaled_prior = Prior(discount, strength / self.shards)
        tables = np.ones_like(customers)
        for _ in range(self.sampler.burn_in + 1):
            weight = scaled_prior.new_table_weights(tables.sum(), rng) / (
                len(customers) + 1
            )
            tables = sample_table_counts_shared_weight(customers, weight, discount, rng)
        return tables


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes, where row k is the token k positions back, and their text indices."""
    words = Words.split(pc.ascii_lower(texts))
    padded = np.full(len(words) + order * len(texts), _BOUNDARY_HASH)
    padded[np.arange(len(words)) + order * words.owners + order - 1] = words.hashes()
    doc_indices = np.repeat(np.arange(len(texts)), words.counts + 1)
    positions = np.arange(len(doc_indices)) + (order - 1) * (doc_indices + 1)
    return np.stack([padded[positions - lag] for lag in range(order)]), doc_indices


def _hash_contexts_and_bigrams(block: pa.RecordBatch) -> np.ndarray:
    (tokens, prev_tokens), _ = _extract_ngrams(block["text"], 2)
    return np.append(prev_tokens, extend_hashes(prev_tokens, tokens))


def _compress_ngrams(records: Records) -> Records:
    """Dictionary-encode word hashes and document ids, and sort the n-grams to compress better."""
    words, ngrams = arrays.distinct(records.pop("grams"))
    doc_ids, doc_indices = arrays.distinct(records.pop("doc_id"))
    sort_order = arrays.stable_argsort(ngrams[0] * len(words) + ngrams[1])
    columns = records | {"token": ngrams[0], "context": ngrams[1:], "docs": doc_indices}
    sorted_columns = {
        name: values.take(sort_order, axis=-1) for name, values in columns.items()
    }
    return {"words": words, "doc_ids": doc_ids, **sorted_columns}


def _decompress_ngrams(shrunk: Records) -> Records:
    ngrams = shrunk.pop("words")[
        np.vstack([shrunk.pop("token"), shrunk.pop("context")])
    ]
    doc_ids = shrunk.pop("doc_ids")[shrunk.pop("docs")]
    return shrunk | {"grams": ngrams, "doc_id": doc_ids}


def _sum_partial_scores(rows: pa.Table) -> Columns:
    partial_scores = parcels.concat_records(parcels.unpack_parcels(rows))
    doc_ids, doc_indices = arrays.distinct(partial_scores.pop("doc_id"))
    base_columns = {
        "doc_id": doc_ids,
        "train_tokens": partial_scores.pop("train_tokens")[: len(doc_ids)],
    }
    return base_columns | {
        name: arrays.sum_by_label(doc_indices, values, len(doc_ids))
        for name, values in partial_scores.items()
    }
