"""A hybrid recommender for implicit feedback, trained with WARP ranking loss (Weston et al., 2011; Kula, 2015).

An item's embedding and bias are the mean (or weighted sum, if weights are given) of those of its features: its ID
and any metadata tokens. With IDs alone, this reduces to plain matrix factorization. Features are keyed by 62-bit
hashes, so there is no need to build or join a user or item index first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
)

from factorloom.functions.draws import uniform_int, row_hash
from factorloom.models.descent import Schedule
from factorloom.models.embeddings import (
    SQUARED_GRADIENTS,
    TABLE,
    TableLearner,
    TableModel,
)
from factorloom.models.exchange import fit_on_shards, keyed_noise
from factorloom.plans.batches import Arrays, Batch, matrix, column_to_numpy, sum_by_row
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import pin
from factorloom.plans.shards import SHARD_COLUMN, Shards, sharded
from factorloom.sources.model_store import StoredModel

_ITEM_FEATURE_OFFSET = 2**62
_NEGATIVE_SAMPLES = 10
_PAIRS_PER_GROUP = 16
_INIT_SCALE = 0.05
# Biases have much larger gradients than small factors and would dominate at the same learning rate.
_BIAS_RATE_FACTOR = 0.1
_INITIAL_ACCUMULATOR = 1e-3
_MIN_POOL_SIZE = 2000
_HASH_FILTER_BITS = 24
# Variants are trained together as long as one shard's embedding rows fit within this size.
_SHARD_TABLE_BYTES = 160 * 2**20
# Shards share a task as long as their embedding rows, for variants that must train together, fit within this size.
_TEAM_TABLE_BYTES = 256 * 2**20
_MIN_TASKS = 8
TASKS_SETTING = "spark.factorloom.recommenderTasks"
BATCH_SIZE = 512
PAIRS_PER_SHARD = 500_000


class Hyperparameters(NamedTuple):
    """One configuration in the hyperparameter search."""

    dimension: int
    learning_rate: float


def _variant_slices(variants: Sequence[Hyperparameters]) -> list[slice]:
    """Return each variant's slice of an embedding row: its factors followed by its bias."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            accumulate((variant.dimension + 1 for variant in variants), initial=0)
        )
    ]


def _row_bytes(variant: Hyperparameters) -> int:
    """Return the bytes per row for a variant's factors, bias and AdaGrad accumulator."""
    return 4 * (variant.dimension + 2)


def _group_variants_by_memory(
    variants: Sequence[Hyperparameters], rows: int
) -> list[list[int]]:
    """Bin-pack variant indices (first-fit decreasing) into groups for which `rows` embedding rows fit in a task."""
    sizes = [rows * _row_bytes(variant) for variant in variants]
    groups: list[list[int]] = []
    for idx in sorted(range(len(variants)), key=lambda i: -sizes[i]):
        candidates = (
            group
            for group in groups
            if sum(sizes[i] for i in group) + sizes[idx] <= _SHARD_TABLE_BYTES
        )
        if group := next(candidates, None):
            group.append(idx)
        else:
            groups.append([idx])
    return [sorted(group) for group in groups]


def user_feature(user: str) -> Column:
    return shiftrightunsigned(row_hash("user", user), 2)


def hashed_item_feature_nos(item: str, tokens: Mapping[str, Column]) -> Column:
    """Return hashed feature IDs for the item's identity followed by its tokens, using -1 for null tokens."""
    hashed = (
        when(
            token.isNotNull(),
            shiftrightunsigned(row_hash(namespace, token), 2) + _ITEM_FEATURE_OFFSET,
        ).otherwise(-1)
        for namespace, token in {"identity": col(item), **tokens}.items()
    )
    return array(*hashed)


def indexed_item_feature_nos(indices: Column, most: int) -> Column:
    """Like `hashed_item_feature_nos`, but from an array of up to `most` vocabulary indices, padded with -1."""
    keys = transform(indices, lambda idx: idx + _ITEM_FEATURE_OFFSET)
    return concat(keys, array_repeat(lit(-1).cast("bigint"), most - size(indices)))


def _with_feature_weights(items: DataFrame) -> DataFrame:
    """Add uniform `feature_weights` unless the column already exists."""
    if "feature_weights" in items.columns:
        return items
    uniform_weight = 1 / size(array_remove("feature_nos", -1))
    feature_weights = transform(
        "feature_nos",
        lambda feature_no: when(feature_no >= 0, uniform_weight).otherwise(0),
    )
    return items.withColumn("feature_weights", feature_weights)


def rank_weights(catalogue_size: int) -> np.ndarray:
    """Return WARP weights by trial. A first violation at trial t suggests about 1/t of items outrank the positive."""
    return np.log(
        np.maximum(2, (catalogue_size - 1) // np.arange(1, _NEGATIVE_SAMPLES + 1))
    )


def pools_per_item(pairs: int, items: int, n_shards: int) -> int:
    """Return the replication factor that gives each shard's negative pool one item per two pairs, or the whole catalogue."""
    return min(
        n_shards, max(pairs // 2, _MIN_POOL_SIZE * n_shards) // max(items, 1) + 1
    )


class _PairBatch(NamedTuple):
    """User-item pairs grouped to share negative samples, so that scoring a group is one small matrix product."""

    # Embedding table slots, indexed by (group, pair).
    users: np.ndarray
    # Embedding table slots and feature weights, indexed by (group, item, feature). Negatives follow the positives.
    features: np.ndarray
    shares: np.ndarray
    # Indexed by (group, pair, negative): the trial priority (higher is earlier; 0 if the user has rated the item)
    # and the loss weight applied if it is the first to violate the margin.
    priorities: np.ndarray
    stakes: np.ndarray


class _KeySet:
    """An integer set with a single-hash Bloom filter that skips the binary search for most non-members."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(keys)
        self.bits = min(_HASH_FILTER_BITS, len(keys).bit_length() + 4)
        self.sieve = np.zeros(2**self.bits, bool)
        self.sieve[self._hashes(keys)] = True

    def _hashes(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = self.sieve.take(self._hashes(keys))
        candidates = keys[found]
        found[found.copy()] = (
            self.keys.take(np.searchsorted(self.keys, candidates), mode="clip")
            == candidates
        )
        return found


def _sample_batches(
    rows: pa.Table, batch_size: int, trial_weights: np.ndarray, rng: np.random.Generator
) -> Iterator[_PairBatch]:
    item_nos, item_idx = np.unique(
        column_to_numpy(rows, "item_no"), return_inverse=True
    )
    slots = matrix(rows, "slots", np.int32)
    feature_weights = matrix(rows, "feature_weights", np.float32)
    user_slots = slots[:, 0].astype(np.int64)
    feature_slots = slots[:, 1:]
    sample_weights = column_to_numpy(rows, "weight")
    positives = np.flatnonzero(user_slots >= 0)
    pool = np.flatnonzero(user_slots < 0)
    if not len(positives) or not len(pool):
        return
    positive_keys = _KeySet(user_slots[positives] * len(item_nos) + item_idx[positives])
    # Pad the last group with a row from the negative pool, which has no user and is masked out.
    shuffled = np.append(
        rng.permutation(positives), np.full(-len(positives) % _PAIRS_PER_GROUP, pool[0])
    ).reshape(-1, _PAIRS_PER_GROUP)
    for pairs in np.array_split(
        shuffled, math.ceil(len(positives) / max(batch_size, _PAIRS_PER_GROUP))
    ):
        negatives = rng.choice(pool, size=(len(pairs), _NEGATIVE_SAMPLES))
        trial_idx = (
            rng.integers(_NEGATIVE_SAMPLES, size=(*pairs.shape, 1))
            + np.arange(_NEGATIVE_SAMPLES)
        ) % _NEGATIVE_SAMPLES
        candidate_keys = (
            user_slots[pairs, None] * len(item_nos) + item_idx[negatives][:, None]
        )
        is_valid = ~positive_keys.holds(candidate_keys) & (user_slots[pairs, None] >= 0)
        priorities = ((_NEGATIVE_SAMPLES - trial_idx) * is_valid).astype(np.uint8)
        loss_weights = (sample_weights[pairs, None] * trial_weights[trial_idx]).astype(
            np.float32
        )
        item_rows = np.column_stack([pairs, negatives])
        yield _PairBatch(
            user_slots[pairs],
            feature_slots[item_rows],
            feature_weights[item_rows],
            priorities,
            loss_weights,
        )


def _compute_warp_updates(
    users: np.ndarray, items: np.ndarray, batch: _PairBatch
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return one variant's negative gradients for the user and item embeddings, and its WARP loss.

    Each positive is updated to outrank the first sampled negative that violates the margin of 1.
    """
    users = users.copy()
    positives, negatives = np.split(items, [_PAIRS_PER_GROUP], axis=1)
    users[..., -1] = 1
    violations = (
        1
        + users @ negatives.mT
        - np.einsum("gpk,gpk->gp", users, positives)[:, :, None]
    )
    priorities = batch.priorities * (violations > 0)
    neg_weights = batch.stakes * (
        priorities == priorities.max(axis=2, keepdims=True, initial=1)
    )
    pos_weights = neg_weights @ np.ones((_NEGATIVE_SAMPLES, 1), neg_weights.dtype)
    user_updates = pos_weights * positives - neg_weights @ negatives
    user_updates[..., -1] = 0
    return (
        user_updates,
        np.concatenate([pos_weights * users, -neg_weights.mT @ users], axis=1),
        np.vdot(neg_weights, violations),
    )


class RankingLearner(TableLearner):
    """Trains several variants together so that they share every scan, shuffle and negative sample.

    Each example has a `weight` and lists its user feature followed by its item features. Examples without a user form
    the shard's negative pool, which is sampled uniformly. User biases cancel out of every comparison and stay 0.
    """

    # Most occurrences of an item don't violate the margin and produce no update.
    settling_uses = 500

    def __init__(self, variants: Sequence[Hyperparameters], catalogue_size: int):
        self.variants = variants
        self.spans = _variant_slices(variants)
        self.width = self.spans[-1].stop
        self.rank_weights = rank_weights(catalogue_size)

    @property
    def squares_width(self):
        return len(self.variants)

    def initial_spread(self):
        return np.concatenate(
            [
                np.r_[np.full(variant.dimension, _INIT_SCALE), 0.0]
                for variant in self.variants
            ]
        )

    def blank_measures(self):
        return {"loss": np.zeros(())}

    def train(
        self,
        weights: Arrays,
        rows: pa.Table,
        schedule: Schedule,
        epoch: int,
        shard: int,
    ) -> Arrays:
        """Update `weights` in place with AdaGrad, using one accumulator per embedding row and variant."""
        table = weights[TABLE]
        accumulators = weights[SQUARED_GRADIENTS]
        loss = 0.0
        # These matrices average squared gradients per variant, and expand each variant's step size back to its columns.
        to_variants, to_columns = np.zeros(
            (2, len(self.variants), self.width), np.float32
        )
        for idx, ((dimension, rate), span) in enumerate(zip(self.variants, self.spans)):
            to_variants[idx, span] = [1 / dimension] * dimension + [0]
            to_columns[idx, span] = [rate] * dimension + [rate * _BIAS_RATE_FACTOR]

        for batch in _sample_batches(
            rows, schedule.batch_size, self.rank_weights, schedule.rng(epoch, shard)
        ):
            users = table.take(batch.users, axis=0)
            items = (batch.shares[:, :, None] @ table.take(batch.features, axis=0))[
                :, :, 0
            ]
            # Overwrite the embeddings in `users` and `items` with their negative gradients.
            for span in self.spans:
                users[..., span], items[..., span], variant_loss = (
                    _compute_warp_updates(users[..., span], items[..., span], batch)
                )
                loss += float(variant_loss) / len(self.spans)
            features = zip(
                np.unstack(batch.features, axis=2), np.unstack(batch.shares, axis=2)
            )
            feature_updates = (
                (slots, feature_weight[:, :, None] * items)
                for slots, feature_weight in features
            )
            for slots, updates in chain([(batch.users, users)], feature_updates):
                updated_slots, delta = sum_by_row(
                    slots.ravel(), updates.reshape(-1, self.width)
                )
                accumulators[updated_slots] = sum_squares = (
                    accumulators.take(updated_slots, axis=0)
                    + (delta * delta) @ to_variants.T
                )
                delta *= 1 / np.sqrt(_INITIAL_ACCUMULATOR + sum_squares) @ to_columns
                table[updated_slots] = table.take(updated_slots, axis=0) + delta
        return {"loss": np.array(loss)}


def _estimate_max_group_rows(shard_features: DataFrame, groups: int) -> int:
    """Estimate the largest distinct `feature_no` count per group when shards are assigned round-robin to `groups` groups."""
    feature_counts = shard_features.groupBy(col(SHARD_COLUMN) % groups).agg(
        approx_count_distinct("feature_no").alias("n")
    )
    return feature_counts.agg(F.max("n")).first()[0] or 0


def _choose_task_count(
    users: DataFrame, items: DataFrame, n_shards: int, row_bytes: int
) -> int:
    """Return the fewest tasks that keep all cores busy, with memory in each for all item embeddings plus its users'.

    Every shard uses much of the catalogue, so each extra task adds a round trip of most item embeddings per epoch.
    """
    spark = users.sparkSession
    n_cores = int(
        spark.conf.get(
            TASKS_SETTING, str(max(_MIN_TASKS, spark.sparkContext.defaultParallelism))
        )
    )
    if n_shards <= n_cores:
        return n_shards
    features = items.select(explode("feature_nos"))
    n_users, n_features = (
        df.agg(approx_count_distinct(df[0], 0.02)).first()[0]
        for df in (users, features)
    )
    user_capacity = _TEAM_TABLE_BYTES // row_bytes - n_features
    return (
        min(n_shards, n_cores * (n_users // (n_cores * user_capacity) + 1))
        if user_capacity > 0
        else n_shards
    )


@contextmanager
def _shard_training_pairs(
    pairs: DataFrame,
    user: str,
    item: str,
    items: DataFrame | None,
    schedule: Schedule,
    row_bytes: int,
) -> Iterator[tuple[Shards, int]]:
    """Yield the training pairs and negative pools as cached shards, along with the catalogue size."""
    if items is None:
        items = pin(pairs.select(item).distinct()).withColumn(
            "feature_nos", hashed_item_feature_nos(item, {})
        )
    items = _with_feature_weights(items).select(item, "feature_nos", "feature_weights")
    n_pairs, n_items = pairs.count(), items.count()
    n_shards = schedule.shards(n_pairs)

    def build_examples(
        rows: DataFrame, user_no: Column, weight: Column, shard: Column
    ) -> DataFrame:
        return rows.select(
            user_no.alias("user_no"),
            row_hash("item", item).alias("item_no"),
            weight.cast("double").alias("weight"),
            concat(array(user_no), "feature_nos").alias("feature_nos"),
            col("feature_weights").cast("array<float>"),
            shard.alias(SHARD_COLUMN),
        )

    salt_buckets = ceil(count("*") * 10 / schedule.rows_per_shard).alias("ways")
    skewed_users = pin(pairs.groupBy(user).agg(salt_buckets).filter(col("ways") > 1))
    enriched_pairs = join_lookup(
        join_lookup(pairs, items, [item], "inner"), skewed_users, [user]
    )
    shard_id = uniform_int(
        n_shards, "shard", user, uniform_int(coalesce("ways", lit(1)), "part", item)
    )
    pool_offsets = sequence(lit(1), lit(pools_per_item(n_pairs, n_items, n_shards)))
    pool_items = items.withColumn("pool", explode(pool_offsets))
    positives = build_examples(
        enriched_pairs, user_feature(user), col("weight"), shard_id
    )
    negatives = build_examples(
        pool_items,
        lit(-1),
        lit(0),
        (uniform_int(n_shards, "pool", item) + col("pool")) % n_shards,
    )
    n_tasks = _choose_task_count(pairs.select(user), items, n_shards, row_bytes)
    with sharded(
        positives.union(negatives), ["user_no", "item_no"], n_shards, n_tasks
    ) as shards:
        yield shards, n_items


class Recommender(NamedTuple):
    """Trained user and item-feature embeddings, with one or more variants concatenated in each row."""

    parameters: TableModel
    variants: Sequence[Hyperparameters]
    columns: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        user: str,
        item: str,
        variants: Sequence[Hyperparameters],
        epochs: int,
        items: DataFrame | None = None,
        batch_size: int = BATCH_SIZE,
        rows_per_shard: int = PAIRS_PER_SHARD,
    ) -> Recommender:
        """Train on distinct (user, item, weight) rows.

        `items` is the catalogue, with each item's `feature_nos` and optional `feature_weights`. It defaults to the rated
        items with ID features only, and is distributed evenly across the shards' negative pools so that every item is
        equally likely to be sampled. Pairs are sharded by user, with salting for users who exceed a tenth of a shard.
        """
        schedule = Schedule(epochs, batch_size, rate=0.0, rows_per_shard=rows_per_shard)
        with _shard_training_pairs(
            pairs, user, item, items, schedule, sum(map(_row_bytes, variants))
        ) as (shards, n_items):
            return cls(
                fit_on_shards(shards, RankingLearner(variants, n_items), schedule),
                variants,
            )

    @classmethod
    def fit_in_turns(
        cls,
        pairs: DataFrame,
        user: str,
        item: str,
        variants: Sequence[Hyperparameters],
        epochs: int,
        items: DataFrame | None = None,
        batch_size: int = BATCH_SIZE,
        rows_per_shard: int = PAIRS_PER_SHARD,
    ) -> Iterator[tuple[list[int], Recommender]]:
        """Like `fit`, but train variants in groups that fit in task memory, yielding each group's indices and model.

        Each variant gets the same initial values and negative samples as it would if all were trained together.
        """
        schedule = Schedule(epochs, batch_size, rate=0.0, rows_per_shard=rows_per_shard)
        spans = _variant_slices(variants)
        with _shard_training_pairs(
            pairs, user, item, items, schedule, max(map(_row_bytes, variants))
        ) as (shards, n_items):
            shard_features = shards.rows.select(
                SHARD_COLUMN, explode("feature_nos").alias("feature_no")
            )
            max_rows = _estimate_max_group_rows(shard_features, shards.count)
            if shards.addresses < shards.count:
                max_rows = max(
                    max_rows,
                    _estimate_max_group_rows(shard_features, shards.addresses)
                    * _SHARD_TABLE_BYTES
                    // _TEAM_TABLE_BYTES,
                )
            for indices in _group_variants_by_memory(variants, max_rows):
                learner = RankingLearner([variants[idx] for idx in indices], n_items)
                learner.columns = np.concatenate([np.r_[spans[idx]] for idx in indices])
                yield indices, cls(
                    fit_on_shards(shards, learner, schedule),
                    learner.variants,
                    learner.columns,
                )

    def users(self, df: DataFrame, user: str) -> DataFrame:
        """Look up embeddings (`vals`) for a DataFrame of distinct users. Unseen users get zeros and are flagged `is_new_user`."""
        keyed = df.select(user, user_feature(user).alias("feature_no"))
        embedding = coalesce(
            col("vals").cast("array<double>"),
            array_repeat(lit(0.0), self.parameters.width),
        )
        joined = keyed.join(self.parameters.table, "feature_no", "left")
        return joined.select(
            user, isnull("vals").alias("is_new_user"), embedding.alias("vals")
        )

    def items(self, df: DataFrame, item: str, trained_only: bool = False) -> DataFrame:
        """Compute each item's embedding (`vals`) from its `feature_nos` and optional `feature_weights`.

        Features unseen in training use their initial values. With `trained_only` they are skipped instead: the
        embedding is the mean of the item's trained features, and items with none are dropped.
        """
        learner = RankingLearner(self.variants, catalogue_size=0)
        learner.columns = self.columns

        def embed_items(weights: Arrays, batch: Batch) -> Arrays:
            feature_nos = matrix(batch, "feature_nos", np.int64)
            slots = matrix(batch, "slots", np.intp)
            embeddings = weights[TABLE][slots]
            n_trained = (slots >= 0).sum(axis=1)
            if trained_only:
                return {
                    "vals": embeddings.sum(axis=1) / np.maximum(n_trained, 1)[:, None],
                    "n_features": n_trained,
                }
            is_untrained = (slots < 0) & (feature_nos >= 0)
            noise = keyed_noise(
                feature_nos[is_untrained], learner.width, 0, learner.columns
            )
            embeddings[is_untrained] = noise * learner.initial_spread()
            return {
                "vals": (matrix(batch, "feature_weights")[:, None] @ embeddings)[:, 0],
                "n_features": n_trained,
            }

        item_table = self.parameters.table.filter(
            col("feature_no") >= _ITEM_FEATURE_OFFSET
        )
        item_model = self.parameters._replace(table=item_table)
        item_features = _with_feature_weights(df).select(
            item, "feature_nos", "feature_weights"
        )
        item_embeddings = item_model.apply(
            item_features, embed_items, [item], "vals array<double>, n_features bigint"
        )
        return (
            item_embeddings.filter(col("n_features") > 0)
            if trained_only
            else item_embeddings
        )

    @property
    def spans(self) -> list[slice]:
        return _variant_slices(self.variants)

    def as_queries(self, users: DataFrame, user: str) -> DataFrame:
        """Build user query vectors with each bias set to 1, so the dot product with an item over a variant's span is its score."""
        variant_factors = (
            F.slice("vals", span.start + 1, span.stop - span.start - 1)
            for span in self.spans
        )
        vector = concat(*(array_append(factors, 1.0) for factors in variant_factors))
        return users.select(col(user).alias("query_id"), vector.alias("vector"))

    def variant(self, rows: DataFrame, variant_idx: int = 0) -> DataFrame:
        """Replace the `vals` column of users or items with one variant's `factors` and `bias`."""
        span = self.spans[variant_idx]
        factors = F.slice("vals", span.start + 1, self.variants[variant_idx].dimension)
        return rows.withColumns(
            {"factors": factors, "bias": col("vals")[span.stop - 1]}
        ).drop("vals")

    def stored(self) -> StoredModel:
        return self.parameters.stored(
            variants=[variant._asdict() for variant in self.variants]
        )

    @classmethod
    def from_stored(cls, model: StoredModel) -> Recommender:
        return cls(
            TableModel.from_stored(model),
            [Hyperparameters(**variant) for variant in model.settings["variants"]],
        )
