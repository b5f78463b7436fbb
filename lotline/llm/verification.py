"""Verify candidate sets by exact Jaccard similarity, in tiles of bounded size, without materializing candidate pairs.

Candidates are grouped into cells. A cell is identified by one of its sets, the anchor, and its probe sets are
compared with all of its sets. A tile holds one block from each side and computes all their intersections with one
matrix product, so a set is shuffled once per tile rather than once per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from lotline.llm.arrays import sort_into_runs
from lotline.llm.corpus import column_to_numpy, stage_and_clean_shuffles
from lotline.llm.shingles import ShingleSets
from lotline.operators.joins import lookup

BLOCK_TOKENS = 2**18

# Each set counts as at least this many tokens, which also bounds the number of sets per block.
_MIN_WEIGHT = 256
_MATRIX_CELLS = 2**20
_LINKS_SCHEMA = "cell long, doc_id long, other_id long"


@dataclass(frozen=True)
class JaccardVerifier:
    """Links sets that meet the Jaccard ``threshold``: either all such pairs, or just enough to connect them."""

    threshold: Fraction
    every_link: bool

    def links(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the verified links as ``doc_id`` and ``other_id``. The result may contain duplicates.

        ``members`` has ``cell``, ``doc_id`` and ``probes``, and ``sets`` has ``doc_id``, ``size`` and ``tokens``.
        The first pass compares each block with itself and the anchor, which fully covers single-block cells. In a
        large group of near-duplicates, this attaches most sets to the anchor, so they need not be compared with each
        other. The second pass compares the unattached sets with all sets in the cell.
        """
        sized_members = lookup(
            members, sets.select("doc_id", "size"), "doc_id"
        ).withColumn("part", lit(0))
        blocked = stage_and_clean_shuffles(_assign_blocks(sized_members, ["cell"]))
        anchors = blocked.filter("doc_id = cell").withColumn(
            "block", expr("explode(sequence(0, n_blocks - 1))")
        )
        diagonal = blocked.filter("doc_id != cell").unionByName(anchors)
        tiles = diagonal.selectExpr(
            "*",
            "block AS left_block",
            "block AS right_block",
            "true AS left",
            "true AS right",
        )
        within_block_links = stage_and_clean_shuffles(self._verified(tiles, sets))

        multi_block_members = blocked.filter("n_blocks > 1").drop(
            "part", "block", "n_blocks"
        )
        if multi_block_members.isEmpty():
            return within_block_links.drop("cell")
        anchor_links = within_block_links.filter(
            f"other_id = cell AND {not self.every_link}"
        )
        flagged_members = multi_block_members.join(
            anchor_links.selectExpr("cell", "doc_id", "true AS attached"),
            ["cell", "doc_id"],
            "left",
        )
        cross_block_links = self._verified(
            _unattached_tiles(flagged_members.fillna(False, "attached")), sets
        )
        return within_block_links.union(cross_block_links).drop("cell")

    def _verified(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        tile_key = ["cell", "part", "left_block", "right_block"]
        with_tokens = lookup(
            tiles.select(*tile_key, "doc_id", "left", "right"),
            sets.select("doc_id", "tokens"),
            "doc_id",
        )
        return with_tokens.groupBy(*tile_key).applyInArrow(
            lambda tile: self._verify(tile), _LINKS_SCHEMA
        )

    def _verify(self, tile: pa.Table) -> pa.Table:
        sets = ShingleSets.of_binary(tile["tokens"].combine_chunks())
        cell = tile["cell"][0].as_py()
        ids, (left, right) = column_to_numpy(tile, "doc_id"), (
            np.flatnonzero(column_to_numpy(tile, side)) for side in ("left", "right")
        )
        adjacency = zip(left, self._partners(sets, left, right), strict=True)
        if self.every_link:
            pairs = [
                np.column_stack([np.full(len(matches), node), matches])
                for node, matches in adjacency
            ]
            src, dst = np.concatenate([np.empty((0, 2), np.int64), *pairs]).T
        else:
            src = np.arange(len(ids))
            dst = _component_roots(len(ids), adjacency, np.flatnonzero(ids == cell)[:1])
        not_self_link = ids[src] != ids[dst]
        return pa.table(
            {"cell": np.full(len(src), cell), "doc_id": ids[src], "other_id": ids[dst]}
        ).filter(not_self_link)

    def _partners(
        self, sets: ShingleSets, left: np.ndarray, right: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each ``left`` set in order, yield the ``right`` sets that meet the Jaccard threshold."""
        right_sizes = sets.sizes[right]
        for size, counts in zip(
            sets.sizes[left], intersection_sizes(sets, left, right), strict=True
        ):
            overlap = counts.astype(np.int64)
            yield right[
                self.threshold.denominator * overlap
                >= self.threshold.numerator * (size + right_sizes - overlap)
            ]


def intersection_sizes(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the tokens each ``left`` set shares with each ``right`` set. Not valid for a set paired with itself."""
    order, offsets = sort_into_runs(sets.tokens)
    doc_freq = np.diff(offsets)
    set_idx = _run_indices(sets.sizes)[order[np.repeat(doc_freq > 1, doc_freq)]]
    token_idx = _run_indices(doc_freq[doc_freq > 1])
    overlap = np.zeros((len(left), len(right)), np.int32)
    n_tokens = np.count_nonzero(doc_freq > 1)
    step = max(_MATRIX_CELLS // len(sets.sizes), 1)
    for start in range(0, n_tokens, step):
        chunk = slice(*np.searchsorted(token_idx, [start, start + step]))
        incidence = np.zeros((len(sets.sizes), min(step, n_tokens - start)), np.float32)
        incidence[set_idx[chunk], token_idx[chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlap


def _run_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def _component_roots(
    n_nodes: int,
    adjacency: Iterable[tuple[int, np.ndarray]],
    preferred_roots: np.ndarray,
) -> np.ndarray:
    """Return the root of each node's connected component, using a node from ``preferred_roots`` if it has one."""
    roots = np.arange(n_nodes)
    for node, matches in adjacency:
        should_merge = np.zeros(n_nodes, bool)
        should_merge[roots[matches]] = True
        roots[should_merge[roots]] = roots[node]
    for node in preferred_roots:
        roots[roots == roots[node]] = node
    return roots


def _assign_blocks(members: DataFrame, by: list[str]) -> DataFrame:
    """Add each group's ``n_blocks``, targeting ``BLOCK_TOKENS`` per block, and hash each member to a ``block``."""
    n_blocks = least(
        ceil(F.sum(greatest("size", lit(_MIN_WEIGHT))) / BLOCK_TOKENS), count("*")
    )
    with_block_counts = lookup(
        members, members.groupBy(*by).agg(n_blocks.alias("n_blocks")), by
    )
    return with_block_counts.withColumn(
        "block", pmod(xxhash64("cell", "doc_id"), col("n_blocks"))
    )


def _unattached_tiles(members: DataFrame) -> DataFrame:
    """Build tiles of unattached probes against all sets (part 1) and attached probes against unattached sets (part 2)."""
    sides = members.selectExpr(
        *("cell", "doc_id", "size"),
        """stack(4, 1, true, probes AND NOT attached, 1, false, true,
                    2, true, probes AND attached, 2, false, NOT attached) AS (part, left, belongs)""",
    )
    blocked = stage_and_clean_shuffles(
        _assign_blocks(sides.filter("belongs"), ["cell", "part", "left"])
    )
    opposite_block_counts = blocked.selectExpr(
        "cell", "part", "NOT left AS left", "n_blocks AS n_opposite"
    ).distinct()
    paired = lookup(blocked, opposite_block_counts, ["cell", "part", "left"])
    return paired.selectExpr(
        "*", "explode(sequence(0, n_opposite - 1)) AS facing"
    ).selectExpr(
        "*",
        "NOT left AS right",
        "if(left, block, facing) AS left_block",
        "if(left, facing, block) AS right_block",
    )
