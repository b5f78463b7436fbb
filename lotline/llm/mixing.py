"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source is shuffled, concatenated for up to the allowed number of epochs, and split into blocks of equal word
count. The mix is a sequence of slots. Each slot is assigned to the source whose cumulative weight interval contains
the slot's van der Corput point, and the n-th slot of a source gets its n-th block. The full mix therefore meets the
targets to the nearest word and, unlike with random sampling, any contiguous range of slots is within a few blocks.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftleft,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from lotline.llm.words import WORD_PATTERN
from lotline.operators.joins import broadcast_if_small, join_null_safe
from lotline.operators.ordered import running_sum
from lotline.sources.scratch import stage

# Bin size used to turn the range join between points and source intervals into an equi-join.
_CELL_POINTS = 1024


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. ``row`` is a surrogate key that distinguishes duplicate ids, valid only in this plan."""

    documents: DataFrame
    """``row``, ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` for every input row."""
    pieces: DataFrame
    """Document spans of ``n_words`` from ``first_word``, with their ``epoch``, ``slot`` and slot offset ``place``."""

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        totals = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(totals, "row", "left").fillna(0, "taken").drop("row")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, allocated by the ``weight`` of each ``source``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources by weight. Each source contributes its target rounded to whole words, so its last document may be
    truncated. The plan is deterministic for a given input and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights
    for a source are summed. Null or blank texts have size 0 and are never sampled. Duplicate rows count as separate
    documents, other columns are ignored, and empty input yields an empty plan.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_words must be at least 1"
        )
    word_count = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    doc_sizes = stage(
        docs.select(
            monotonically_increasing_id().alias("row"), "doc_id", "source", word_count
        )
    )
    targets = stage(_compute_source_targets(doc_sizes, weights, budget, max_epochs))
    documents = join_null_safe(
        doc_sizes, broadcast_if_small(targets), ["source"], "inner"
    )
    spans = join_null_safe(
        _blocks(documents, block_words, seed),
        _assign_slots(targets, block_words),
        ["source", "block"],
        "inner",
    )
    return MixPlan(
        documents.drop("quota"),
        spans.select(
            "slot", "place", "source", "row", "doc_id", "epoch", "first_word", "n_words"
        ),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources of ``docs``, in code point order with null last."""
    sources = stage(docs.select("source", lit(1).alias("one")).distinct())
    ranked = running_sum(sources, [], [asc_nulls_last("source")], "one", "rank")
    weight = lit([float(value) for value in pattern])[
        ((col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def van_der_corput(index: Column, bits: int) -> Column:
    """Reverse the lowest ``bits`` bits of ``index`` to get its van der Corput point, scaled by ``2**bits``."""
    reversed_bits = (
        shiftleft(shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    return reduce(operator.add, reversed_bits, lit(0).cast("long"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    positive = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(
        join_null_safe(source_sizes, positive, ["source"], "left").fillna(0, "weight")
    )
    max_words = col("source_size") * max_epochs
    weight = col("weight").cast("double")
    scale = 0.0
    while True:
        is_capped = max_words <= weight * scale
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale or math.isclose(next_scale, scale, rel_tol=1e-13):
            break
        scale = next_scale
    target = least(max_words, weight * scale)
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    )


def _blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split the first ``quota`` words of each source into numbered blocks, reshuffling the documents every epoch."""
    doc_epochs = documents.filter("size > 0 AND quota > 0").selectExpr(
        "row",
        "doc_id",
        "source",
        "size",
        "quota",
        "explode(sequence(0, int((quota - 1) div source_size))) AS epoch",
    )
    shuffled = doc_epochs.withColumn("ticket", xxhash64(lit(seed), "epoch", "doc_id"))
    return (
        running_sum(
            shuffled,
            ["source"],
            ["epoch", "ticket", "doc_id", "size", "row"],
            "size",
            "reached",
        )
        .selectExpr("*", "reached - size AS start", "least(reached, quota) AS stop")
        .filter("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(start, block * {block_words}) AS cut")
        .selectExpr(
            *("source", "block", "row", "doc_id", "epoch"),
            f"cut % {block_words} AS place",
            "cut - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - cut AS n_words",
        )
    )


def _assign_slots(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block``, its zero-based rank among the slots of that source.

    The slot count is rounded up to a power of two. The points then form a uniform grid, so each source gets at
    least as many slots as it has blocks. A source's surplus slots come last and stay empty.
    """
    block_counts = targets.filter("quota > 0").selectExpr(
        "source", f"(quota - 1) div {block_words} + 1 AS n_blocks"
    )
    total_blocks = block_counts.agg(F.sum("n_blocks")).first()[0] or 1
    bits = (total_blocks - 1).bit_length()
    intervals = (
        running_sum(block_counts, [], ["source"], "n_blocks", "reached")
        .selectExpr(
            "source",
            f"CAST(reached - n_blocks AS decimal(19)) * {2**bits} div {total_blocks} AS low",
            f"CAST(reached AS decimal(19)) * {2**bits} div {total_blocks} AS high",
        )
        .selectExpr(
            "*",
            f"explode(sequence(low div {_CELL_POINTS}, (high - 1) div {_CELL_POINTS})) AS cell",
        )
    )
    points = (
        targets.sparkSession.range(2**bits)
        .select(col("id").alias("slot"), van_der_corput(col("id"), bits).alias("point"))
        .selectExpr("*", f"point div {_CELL_POINTS} AS cell")
    )
    assignments = points.join(intervals, "cell").filter("low <= point AND point < high")
    ranked = running_sum(
        assignments.selectExpr("source", "slot", "1 AS one"),
        ["source"],
        ["slot"],
        "one",
        "rank",
    )
    return ranked.selectExpr("source", "slot", "rank - 1 AS block")
