"""Hierarchical Pitman-Yor bigram language model for scoring documents, fitted to a full corpus by Gibbs sampling.

Follows Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes" (2006). In Chinese restaurant
process terms, each context word has a restaurant whose customers are the tokens that follow it and whose dishes are
words, so a dish corresponds to a distinct bigram. Every table sends a customer to a shared parent restaurant, whose
base distribution is uniform over the vocabulary plus one unknown word.

No pruning is applied. Dishes are sharded by a hash of (context, word), which avoids skew from frequent contexts such
as "the". Each sweep resamples all dishes in parallel, conditioned on the previous sweep's table totals, then
aggregates the table counts per word and resamples the parent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    ifnull,
    lit,
    log10,
    pmod,
    struct,
    zeroifnull,
)

from lotline.llm.arrays import find_sorted, hash_rows
from lotline.llm.corpus import (
    column_to_numpy,
    stage_and_clean_shuffles,
    settled,
    broadcast_model,
    iter_text_chunks,
)
from lotline.llm.seating import RestaurantParams
from lotline.llm.shards import (
    RecordBatches,
    RecordKind,
    Shards,
    shard_records,
    estimate_word_count,
    pack_records,
    compute_shard_bits,
    sum_by_hash,
    total,
)
from lotline.llm.weight_tables import (
    Source,
    WeightTable,
    entry_kind,
    frequency_level,
    most_frequent,
)
from lotline.llm.words import split_words
from lotline.operators.joins import join_null_safe

# Words are stored as negative hashes, which reserves small non-negative integers as compact codes for frequent words.
_SIGN_BIT = np.uint64(2**63)
_END_TOKEN = -1

_WORD_COUNT = RecordKind(
    "word",
    np.dtype([("word", "i8"), ("count", "i8")]),
    lambda records: hash_rows(records["word"]),
)
_PAIR_COUNT = RecordKind(
    "pair",
    np.dtype([("context", "i8"), ("word", "i8"), ("count", "i8")]),
    lambda records: hash_rows(records["context"], records["word"]),
)
_TABLE_COUNT = RecordKind(
    "tally",
    np.dtype([("word", "i8"), ("tables", "i8"), ("sent_up", "i8")]),
    lambda records: hash_rows(records["word"]),
)
# In a stored dish block, codes above the frequent-word range index into the block's ``rare`` word list.
_DISH = RecordKind(
    "dish",
    np.dtype(
        [
            ("context", "i4"),
            ("word", "i4"),
            ("customers", "i8"),
            ("tables", "i8"),
            ("sampled_tables", "i8"),
        ]
    ),
    _PAIR_COUNT.route,
)
_DISH_BLOCK_SCHEMA = "block_id long, repeated boolean, rare array<long>, block binary"

# Convert dishes to weights in this many passes, so that only one pass's join uses disk space at a time.
_N_WEIGHT_PARTS = 2
_WORD_WEIGHT = entry_kind(log_count="f8", word_weight="f8")
_PAIR_WEIGHT = entry_kind(pair_weight="f4")


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: the priors for both levels and the number of burn-in and sampling sweeps."""

    contexts: RestaurantParams = RestaurantParams(discount=0.8, strength=1.0)
    parent: RestaurantParams = RestaurantParams(discount=0.7, strength=1.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "burn_in must not be negative, and there must be at least one sample"
            )


@dataclass(frozen=True)
class PitmanYorModel:
    """Averaged predictive probabilities, factored so that a log probability is a sum of word and bigram weights.

    A word's weight is the log of its parent probability plus the log of its backoff weight as a context.
    An observed bigram's weight is the log ratio of its full probability to its backoff-only probability.
    """

    words: WeightTable
    pairs: WeightTable
    n_tokens: int
    n_types: int
    unknown_probability: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``base_score`` for each ``doc_id``.

        ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the text including its
        end token, and ``base_score`` is the same under a unigram model with add-one smoothing. A null text is treated
        as empty, so it has only the end token. Rows that share a ``doc_id``, including null, are scored as parts of
        one document. Other columns are ignored.
        """
        word_sums = stage_and_clean_shuffles(self.words.sum_over(docs, _hash_words))
        pair_sums = stage_and_clean_shuffles(
            self.pairs.sum_over(docs, _hash_bigrams).select("doc_id", "pair_weight")
        )
        n_tokens = col("n_keys")
        n_unknown = col("n_keys") - col("n_found")
        score = (
            col("word_weight")
            + col("pair_weight")
            + n_unknown * math.log10(self.unknown_probability)
        )
        return join_null_safe(word_sums, pair_sums, ["doc_id"], "inner").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            col("n_found").alias("n_known"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
            (
                col("log_count")
                - n_tokens * math.log10(self.n_tokens + self.n_types + 1)
            ).alias("base_score"),
        )


def fit_pitman_yor(
    docs: DataFrame,
    config: SamplerConfig = SamplerConfig(),
    broadcast_words: int = 2**19,
    broadcast_pairs: int = 2**21,
) -> PitmanYorModel:
    """Fit the model to the ``text`` column of ``docs``, tokenized as ASCII-lowercased words plus an end token.

    The end token is also the context of each text's first word. Null texts are treated as empty, and rows are not
    deduplicated. If ``docs`` is empty, every token is unknown and has probability 1. ``broadcast_words`` and
    ``broadcast_pairs`` limit how many of the most frequent words and bigrams are broadcast; the rest are joined, so
    the limits only affect performance. The same texts and seed give the same model regardless of partitioning.
    """
    texts = docs.selectExpr("string(text)")
    bits = compute_shard_bits(estimate_word_count(texts))
    with ExitStack() as stack:
        vocabulary = stack.enter_context(settled(_count_words(texts, bits)))
        n_types, n_tokens = vocabulary.agg(
            F.count("*"), zeroifnull(F.sum("count"))
        ).first()
        frequent = (
            most_frequent(vocabulary.filter("count > 1"), broadcast_words)
            .toArrow()
            .sort_by("word")
        )
        codes = _WordCodes(
            broadcast_model(docs.sparkSession, column_to_numpy(frequent, "word")),
            pc.min(frequent["count"]).as_py(),
            bits,
        )
        dishes = stack.enter_context(settled(_count_dishes(texts, codes)))
        seating = _run_sampler(dishes, vocabulary, n_types, codes, config, stack)
        pair_weights = _build_pair_weights(seating, codes, config, broadcast_pairs)
        word_weights = _build_word_weights(
            seating.words, n_types, config, broadcast_words
        )
        return PitmanYorModel(
            word_weights, pair_weights, n_tokens, n_types, seating.unknown_probability
        )


@dataclass(frozen=True)
class _WordCodes:
    """Dictionary encoding of words that occur at least ``least_count`` times. A word's code is its sorted index."""

    frequent: Broadcast[np.ndarray]
    least_count: int | None
    bits: int

    @contextmanager
    def with_values(
        self, dishes: DataFrame, words: DataFrame, columns: Sequence[str]
    ) -> Iterator[tuple[DataFrame, Broadcast]]:
        """Look up ``columns`` of ``words`` for each block, by join for rare words and broadcast for frequent ones."""
        is_frequent = ifnull(col("count") >= self.least_count, lit(False))
        frequent_table = (
            words.filter(is_frequent).select("word", *columns).toArrow().sort_by("word")
        )
        frequent_values = broadcast_model(
            words.sparkSession,
            {name: column_to_numpy(frequent_table, name) for name in columns},
        )
        rare_keys = dishes.select("block_id", explode("rare").alias("word"))
        rare_by_block = rare_keys.join(
            words.filter(~is_frequent).hint("shuffle_hash"), "word"
        ).groupBy("block_id")
        with settled(
            rare_by_block.agg(
                collect_list(struct("word", *columns)).alias("rare_values")
            )
        ) as rare_values:
            yield dishes.drop("rare").join(
                rare_values, "block_id", "left"
            ), frequent_values

    def open(
        self, batches: RecordBatches, frequent_values: Broadcast
    ) -> Iterator[_DishBlock]:
        """Deserialize the blocks produced by ``with_values``."""
        frequent = {"word": self.frequent.value, **frequent_values.value}
        for batch in batches:
            for row in range(len(batch)):
                rare_values = (
                    batch["rare_values"][row : row + 1].flatten().sort(by="word")
                )
                rare = {name: rare_values.field(name).to_numpy() for name in frequent}
                dishes = _DISH.unpack([batch["block"][row].as_py()])
                yield _DishBlock(batch["block_id"][row].as_py(), dishes, frequent, rare)


@dataclass(frozen=True)
class _DishBlock:
    """A block of dishes with lookup columns, including ``word``, for the ``frequent`` words and its ``rare`` words."""

    block_id: int
    dishes: np.ndarray
    frequent: Mapping[str, np.ndarray]
    rare: Mapping[str, np.ndarray]

    def of(self, key_field: str, column: str) -> np.ndarray:
        """Look up ``column`` for each dish by ``key_field``, which is either "context" or "word"."""
        codes = self.dishes[key_field]
        n_frequent = len(self.frequent[column])
        values = np.empty(len(codes), self.frequent[column].dtype)
        is_rare = codes >= n_frequent
        values[~is_rare] = self.frequent[column][codes[~is_rare]]
        values[is_rare] = self.rare[column][codes[is_rare] - n_frequent]
        return values


@dataclass(frozen=True)
class _SeatingAverages:
    """Sampler output: summed ``sampled_tables`` per dish, and ``mean_tables`` and ``mean_parent`` per word."""

    dishes: DataFrame
    n_dishes: int
    words: DataFrame
    unknown_probability: float


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return words.ended((words.hashes | _SIGN_BIT).view(np.int64), _END_TOKEN)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets = _tokenize(texts)
    return hash_rows(tokens), offsets


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets = _tokenize(texts)
    return hash_rows(np.roll(tokens, 1), tokens), offsets


def _sum_by_word(shards: Shards) -> DataFrame:
    """Group by word and sum the remaining fields."""
    (kind,) = shards.kinds

    def aggregate_shard(chunks: Iterator[np.ndarray]) -> RecordBatches:
        records = total(chunks, kind, kind.dtype.names[1:])
        yield pa.record_batch({name: records[name].copy() for name in kind.dtype.names})

    return shards.each(
        aggregate_shard, ", ".join(f"{name} long" for name in kind.dtype.names)
    )


def _count_words(texts: DataFrame, bits: int) -> DataFrame:
    def count_partition(batches: RecordBatches) -> Iterator[np.ndarray]:
        tokens = (_tokenize(chunk["text"])[0] for chunk in iter_text_chunks(batches))
        return sum_by_hash(
            (_WORD_COUNT.of(*np.unique(t, return_counts=True)) for t in tokens),
            _WORD_COUNT,
            ["count"],
        )

    return _sum_by_word(shard_records(texts, count_partition, [_WORD_COUNT], bits))


def _count_dishes(texts: DataFrame, codes: _WordCodes) -> DataFrame:
    """Count bigrams and initialize each with one table. Singletons need no resampling, so they get separate blocks."""

    def extract_pairs(chunk: pa.RecordBatch) -> np.ndarray:
        tokens, _ = _tokenize(chunk["text"])
        token_codes = find_sorted(codes.frequent.value, tokens)
        tokens = np.where(token_codes >= 0, token_codes, tokens)
        return _PAIR_COUNT.of(np.roll(tokens, 1), tokens, 1)

    def count_partition(batches: RecordBatches) -> Iterator[np.ndarray]:
        return sum_by_hash(
            map(extract_pairs, iter_text_chunks(batches)), _PAIR_COUNT, ["count"]
        )

    def build_blocks(chunks: Iterator[np.ndarray]) -> RecordBatches:
        pair_counts = total(chunks, _PAIR_COUNT, ["count"])
        for pairs in filter(
            len,
            (
                pair_counts[pair_counts["count"] == 1],
                pair_counts[pair_counts["count"] > 1],
            ),
        ):
            word_ids = np.concatenate([pairs["context"], pairs["word"]])
            rare, rare_idx = np.unique(word_ids[word_ids < 0], return_inverse=True)
            word_ids[word_ids < 0] = len(codes.frequent.value) + rare_idx
            block_id = _PAIR_COUNT.route(pairs[:1]).view(np.int64)[0]
            yield _pack_dish_block(
                block_id, _DISH.of(*np.split(word_ids, 2), pairs["count"], 1, 0), rare
            )

    return shard_records(texts, count_partition, [_PAIR_COUNT], codes.bits).each(
        build_blocks, _DISH_BLOCK_SCHEMA
    )


def _pack_dish_block(
    block_id: int, dishes: np.ndarray, rare: np.ndarray
) -> pa.RecordBatch:
    is_repeated = bool(dishes["customers"][0] > 1)
    rare_list = pa.ListArray.from_arrays([0, len(rare)], rare)
    return pa.record_batch(
        {
            "block_id": [block_id],
            "repeated": [is_repeated],
            "rare": rare_list,
            "block": [pack_records(dishes)],
        }
    )


def _count_tables(dishes: DataFrame, codes: _WordCodes, beyond: int) -> DataFrame:
    """Count the tables in each word's restaurant (``tables``) and the tables that serve the word (``sent_up``).

    The first ``beyond`` tables of each dish are excluded.
    """

    def to_nonzero_records(words: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return _TABLE_COUNT.of(words, *sums)[sums.any(axis=0)]

    def count_partition(batches: RecordBatches) -> Iterator[np.ndarray]:
        n_frequent = len(codes.frequent.value)
        frequent_sums = np.zeros((2, n_frequent), np.int64)
        for batch in batches:
            for rare, block in zip(batch["rare"], batch["block"], strict=True):
                records = _DISH.unpack([block.as_py()])
                rare_sums = np.zeros((2, len(rare)), np.int64)
                for field_idx, code in enumerate((records["context"], records["word"])):
                    is_rare = code >= n_frequent
                    tables = records["tables"] - beyond
                    np.add.at(
                        frequent_sums[field_idx], code[~is_rare], tables[~is_rare]
                    )
                    np.add.at(
                        rare_sums[field_idx],
                        code[is_rare] - n_frequent,
                        tables[is_rare],
                    )
                yield to_nonzero_records(rare.values.to_numpy(), rare_sums)
        yield to_nonzero_records(codes.frequent.value, frequent_sums)

    return _sum_by_word(
        shard_records(
            dishes.select("rare", "block"), count_partition, [_TABLE_COUNT], codes.bits
        )
    )


def _run_sampler(
    dishes: DataFrame,
    vocabulary: DataFrame,
    n_types: int,
    codes: _WordCodes,
    config: SamplerConfig,
    stack: ExitStack,
) -> _SeatingAverages:
    """Run Gibbs sweeps starting from one table per dish. Each sweep materializes its state and frees the previous one.

    Singleton words always have one table in their own restaurant and one in the parent. They make up most of the
    vocabulary, so they are included in the totals but left out of the per-sweep state.
    """
    sweep_stack = stack.enter_context(ExitStack())
    singletons = vocabulary.filter("count = 1")
    initial_counts = _count_tables(dishes, codes, beyond=0).toDF(
        "word", "first_tables", "first_sent_up"
    )
    words = vocabulary.filter("count > 1").join(initial_counts, "word")
    words = words.selectExpr(
        "*",
        "first_tables AS tables",
        "first_sent_up AS sent_up",
        "0D AS mean_tables",
        "0D AS mean_parent",
    )
    repeated = dishes.filter("repeated")
    parent_tables = n_types
    n_singletons = singletons.count()
    unknown_probability = singleton_probability = 0.0
    for sweep in range(config.burn_in + config.samples + 1):
        with sweep_stack.pop_all():
            if sweep:
                with codes.with_values(repeated, words, ["tables", "parent"]) as inputs:
                    repeated = sweep_stack.enter_context(
                        settled(_resample_seating(*inputs, codes, config, sweep))
                    )
                words = _with_table_counts(
                    words, _count_tables(repeated, codes, beyond=1)
                )
            parent_sample = _sample_parent_tables(config, sweep, parent_tables, n_types)
            words = sweep_stack.enter_context(
                settled(words.withColumn("parent_tables", parent_sample))
            )
        sums = (
            zeroifnull(F.sum(name)) + n_singletons
            for name in ("first_tables", "sent_up", "parent_tables")
        )
        n_dishes, parent_customers, parent_tables = words.agg(*sums).first()
        scale = 1 / (config.parent.strength + parent_customers)
        uniform_term = (
            scale * config.parent.new_table_weight(parent_tables) / (n_types + 1)
        )
        count_term = scale * (
            col("sent_up") - config.parent.discount * col("parent_tables")
        )
        words = words.withColumn("parent", count_term + uniform_term)
        if sweep > config.burn_in:
            means = {
                f"mean_{c}": col(f"mean_{c}") + col(c) / config.samples
                for c in ("tables", "parent")
            }
            words = words.withColumns(means)
            unknown_probability += uniform_term / config.samples
            singleton_probability += (
                scale * (1 - config.parent.discount) + uniform_term
            ) / config.samples
    singletons = singletons.withColumns(
        {"mean_tables": lit(1.0), "mean_parent": lit(singleton_probability)}
    )
    words = words.select(*singletons.columns).union(singletons)
    return _SeatingAverages(
        dishes.filter("NOT repeated").union(repeated),
        n_dishes,
        words,
        unknown_probability,
    )


def _with_table_counts(words: DataFrame, extra_counts: DataFrame) -> DataFrame:
    totals = {
        name: col(f"first_{name}") + zeroifnull(name) for name in ("tables", "sent_up")
    }
    return (
        words.drop(*totals, "parent")
        .join(extra_counts.hint("shuffle_hash"), "word", "left")
        .withColumns(totals)
    )


def _resample_seating(
    blocks: DataFrame,
    frequent_values: Broadcast,
    codes: _WordCodes,
    config: SamplerConfig,
    sweep: int,
) -> DataFrame:
    def resample_partition(batches: RecordBatches) -> RecordBatches:
        for block in codes.open(batches, frequent_values):
            dishes = block.dishes
            noise = _generate_noise(
                config, sweep, block.of("context", "word"), block.of("word", "word")
            )
            other_tables = block.of("context", "tables") - dishes["tables"]
            parent_probs = block.of("word", "parent")
            dishes["tables"] = config.contexts.draw_tables(
                dishes["customers"], other_tables, parent_probs, noise
            )
            if sweep > config.burn_in:
                dishes["sampled_tables"] += dishes["tables"]
            yield _pack_dish_block(block.block_id, dishes, block.rare["word"])

    return blocks.mapInArrow(resample_partition, _DISH_BLOCK_SCHEMA)


def _sample_parent_tables(
    config: SamplerConfig, sweep: int, total_tables: int, n_types: int
) -> Column:
    def sample_tables(
        word: pa.Array, customers: pa.Array, other_tables: pa.Array
    ) -> pa.Array:
        base_probs = np.full(len(word), 1 / (n_types + 1))
        noise = _generate_noise(config, sweep, word.to_numpy())
        return pa.array(
            config.parent.draw_tables(
                customers.to_numpy(), other_tables.to_numpy(), base_probs, noise
            )
        )

    word_tables = col("parent_tables") if sweep else lit(1)
    return arrow_udf(sample_tables, "long")(
        "word", "sent_up", lit(total_tables).cast("long") - word_tables
    )


def _generate_noise(
    config: SamplerConfig, sweep: int, *words: np.ndarray
) -> np.ndarray:
    return hash_rows(
        hash_rows(*words) ^ hash_rows(np.array([config.seed]), np.array([sweep]))
    )


def _build_pair_weights(
    seating: _SeatingAverages,
    codes: _WordCodes,
    config: SamplerConfig,
    max_frequent: int,
) -> WeightTable:
    def compute_weights(
        frequent_values: Broadcast, batches: RecordBatches
    ) -> Iterator[np.ndarray]:
        for block in codes.open(batches, frequent_values):
            customers = block.dishes["customers"]
            tables = block.dishes["sampled_tables"] / config.samples
            discounted_count = customers - config.contexts.discount * tables.clip(min=1)
            new_table_weight = config.contexts.new_table_weight(
                block.of("context", "mean_tables")
            )
            log_ratio = np.log10(
                1
                + discounted_count
                / (new_table_weight * block.of("word", "mean_parent"))
            )
            key = hash_rows(block.of("context", "word"), block.of("word", "word"))
            yield _PAIR_WEIGHT.of(key, frequency_level(customers), log_ratio)

    def iter_sources() -> Iterator[Source]:
        for part in range(_N_WEIGHT_PARTS):
            dishes = seating.dishes.filter(
                pmod("block_id", lit(_N_WEIGHT_PARTS)) == part
            )
            with codes.with_values(
                dishes, seating.words, ["mean_tables", "mean_parent"]
            ) as (blocks, frequent_values):
                yield blocks, partial(compute_weights, frequent_values)

    return WeightTable.store(
        iter_sources(), _PAIR_WEIGHT, seating.n_dishes, max_frequent
    )


def _build_word_weights(
    words: DataFrame, n_types: int, config: SamplerConfig, max_frequent: int
) -> WeightTable:
    backoff = config.contexts.new_table_weight(col("mean_tables")) / (
        config.contexts.strength + col("count")
    )
    word_weights = words.select(
        "word", "count", log10(backoff * col("mean_parent")).alias("weight")
    )

    def to_entries(batches: RecordBatches) -> Iterator[np.ndarray]:
        for batch in batches:
            word, count, weight = (
                column_to_numpy(batch, name) for name in batch.column_names
            )
            yield _WORD_WEIGHT.of(
                hash_rows(word), frequency_level(count), np.log10(count + 1), weight
            )

    return WeightTable.store(
        [(word_weights, to_entries)], _WORD_WEIGHT, n_types, max_frequent
    )
