"""Exact Jaccard similarity self-join on word shingles, using partition-based candidate filtering.

The filter follows Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Similar sets differ in at most ``h`` shingles. Shingles are hashed into segments, and a set probes each segment at
depth 0 (skip), depth 1 (exact match) or depth 2 (up to one differing shingle, found by a deletion on either side).
If the depths sum to more than ``h``, every similar set is found by at least one probe. Each set allocates its
depths to the segments with the shortest posting lists, which avoids probing boilerplate.

1. Deduplicate identical sets, so exact duplicates add no further cost.
2. Index the segments of all sets. A set with more than ``h`` unshared segments has a zero-cost allocation and
   therefore no match. This prunes most of a corpus.
3. Reindex the remaining sets with their one-deletion neighbourhoods, and allocate probe depths by cost.
4. Verify the candidates in the probed posting lists against the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, dense_rank, desc, expr, max_by

from lotline.llm.arrays import (
    find_run_offsets,
    hash_rows,
    split_by_weight,
    sort_into_runs,
    expand_runs,
)
from lotline.llm.corpus import (
    column_to_numpy,
    map_texts,
    stage_and_clean_shuffles,
    settled,
    iter_text_chunks,
)
from lotline.llm.shards import (
    SHARD_RECORDS,
    RecordBatches,
    RecordKind,
    shard_records,
    compute_shard_bits,
)
from lotline.llm.shingles import PartitionScheme, ShingleSets
from lotline.llm.verification import JaccardVerifier
from lotline.operators.components import component_roots
from lotline.operators.joins import lookup, lookup_small
from lotline.sources.scratch import stage

_SET_KEY = ["n_shingles", "print_a", "print_b"]
_NO_GUEST_SENTINEL = 2**40
# Maximum number of postings per key that a task sends to the signature's shard from each batch.
_WITNESSES = 4


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Result of a similarity join. Documents with identical shingle sets are represented by their minimum id."""

    members: DataFrame
    """Each ``doc_id`` with its ``n_shingles`` and ``representative``."""
    links: DataFrame
    """Edges from ``doc_id`` to a smaller ``other_id``, between directly or transitively similar representatives."""

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the connected component."""
        roots = component_roots(self.links, "doc_id", "other_id").withColumnRenamed(
            "node", "representative"
        )
        with_roots = lookup(self.members, roots, "representative", "left")
        return with_roots.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, representative) AS component_id"
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    every_link: bool = False,
) -> SimilarityJoinResult:
    """Link documents whose sets of ``shingle_words``-word shingles have Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. The threshold is inclusive and is checked
    with integer arithmetic. Shingles are compared by 64-bit hashes and full sets by 128-bit fingerprints. With
    ``every_link``, all similar pairs of representatives are returned, which is quadratic in the size of a
    near-duplicate cluster. Otherwise, only enough links to preserve the connected components are returned.

    A text with fewer than ``shingle_words`` words forms one shingle. Null or blank texts have no shingles and are
    never linked, nor are rows with a null ``doc_id``. A duplicate id yields one row, for its text with the most
    shingles. Other columns are ignored.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not Fraction(1, 100) <= ratio <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and the threshold must lie between 0.01 and 1"
        )
    texts = docs.selectExpr("bigint(doc_id)", "string(text)")
    scheme = PartitionScheme(ratio)
    profiles = stage(_build_set_profiles(texts, shingle_words, scheme))
    valid = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sets = stage(
        valid.groupBy(*_SET_KEY, "home_excess", "guest_excess").agg(
            F.min("doc_id").alias("doc_id")
        )
    )

    candidates = stage_and_clean_shuffles(
        _find_candidate_sets(texts, unique_sets, shingle_words, scheme)
    )
    with settled(_build_shingle_sets(texts, candidates, shingle_words)) as sets:
        with settled(_build_postings(sets, scheme)) as postings, settled(
            _with_posting_list_sizes(postings)
        ) as index:
            cells = stage_and_clean_shuffles(_assign_cells(index))
        verified = JaccardVerifier(ratio, every_link).links(cells, sets)
        ordered = verified.selectExpr(
            "greatest(doc_id, other_id) AS doc_id",
            "least(doc_id, other_id) AS other_id",
        )
        links = stage_and_clean_shuffles(ordered.distinct())

    members = lookup(
        profiles,
        unique_sets.select(*_SET_KEY, col("doc_id").alias("first")),
        _SET_KEY,
        "left",
    )
    representative = (
        "if(doc_id IS NULL, NULL, coalesce(first, doc_id)) AS representative"
    )
    return SimilarityJoinResult(
        members.selectExpr("doc_id", "n_shingles", representative), links
    )


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, scheme: PartitionScheme
) -> DataFrame:
    """Compute each document's set key and the minimum number of non-empty segments a match must share with it."""

    def compute_profiles(chunk: pa.Array) -> tuple[np.ndarray, ...]:
        sets = ShingleSets.of_texts(chunk, shingle_words)
        min_shared = np.full((2, len(chunk)), _NO_GUEST_SENTINEL)
        for guest, mask in (
            (False, sets.sizes > 0),
            (True, scheme.is_guest(sets.sizes)),
        ):
            segments = scheme.segments(sets.take(mask), guest)
            n_non_empty = np.bincount(segments.set_of[segments.sizes > 0])
            min_shared[int(guest), mask] = n_non_empty - scheme.reach(
                sets.sizes[mask], guest
            )
        return (
            sets.sizes,
            sets.fingerprints(salt=0),
            sets.fingerprints(salt=1),
            *min_shared,
        )

    ddl = "n_shingles long, print_a long, print_b long, home_excess long, guest_excess long"
    profiles = texts.select("doc_id", map_texts(compute_profiles, ddl).alias("profile"))
    return (
        profiles.groupBy("doc_id")
        .agg(F.max("profile").alias("profile"))
        .select("doc_id", "profile.*")
    )


def _find_candidate_sets(
    texts: DataFrame,
    unique_sets: DataFrame,
    shingle_words: int,
    scheme: PartitionScheme,
) -> DataFrame:
    """Return the distinct sets that share enough segments to have a match in the ``at_home`` or ``as_guest`` role.

    Postings identify a set by fingerprint rather than id, so the texts need not be deduplicated first. Shared
    segments of duplicates may be overcounted, which can only add false-positive candidates.
    """
    dtype = np.dtype([("key", "u8"), ("owner", "i8")])

    def emit_postings(batches: RecordBatches) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            sets = ShingleSets.of_texts(chunk["text"], shingle_words)
            fingerprints = sets.fingerprints(salt=0)
            is_first = np.zeros(len(chunk), bool)
            is_first[np.unique(fingerprints, return_index=True)[1]] = True
            for guest, mask in (
                (False, is_first),
                (True, is_first & scheme.is_guest(sets.sizes)),
            ):
                segments = scheme.segments(sets.take(mask), guest)
                non_empty = segments.sizes > 0
                owners = (fingerprints[mask] & -2 | guest)[segments.set_of[non_empty]]
                yield np.rec.fromarrays(
                    [segments.signatures[non_empty] << 1, owners], dtype
                ).view(dtype, np.ndarray)

    n_shingles = unique_sets.agg(F.sum("n_shingles")).first()[0] or 0
    ordered = texts.sortWithinPartitions("doc_id", "text").select("text")
    shared = _filter_matching_postings(
        ordered, emit_postings, dtype, n_shingles * min(3 * (1 - scheme.threshold), 2)
    )
    counts = shared.groupBy(expr("owner & -2 AS owner")).agg(
        expr("count_if(owner & 1 = 0) AS home_shared"),
        expr("count_if(owner & 1 = 1) AS guest_shared"),
    )
    return (
        unique_sets.withColumn("owner", expr("print_a & -2"))
        .join(counts, "owner", "left")
        .fillna(0, ["home_shared", "guest_shared"])
        .selectExpr(
            *("doc_id", "print_a"),
            "home_shared >= home_excess AS at_home",
            "guest_shared >= guest_excess AS as_guest",
            "int(least(1000 * home_shared / n_shingles, 1e6)) AS centrality",
        )
        .filter("at_home OR as_guest")
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    def compute_shingles(chunk: pa.Array) -> tuple:
        sets = ShingleSets.of_texts(chunk, shingle_words)
        return sets.fingerprints(salt=0), sets.sizes, sets.to_binary()

    set_col = map_texts(compute_shingles, "print long, size long, tokens binary").alias(
        "set"
    )
    sets = lookup_small(texts, candidates, "doc_id").select(
        *candidates.columns, set_col
    )
    # Deduplicate by doc_id, keeping the row whose fingerprint matches the profile.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(expr("set.print != print_a"))
    )
    deduplicated = sets.withColumn("place", row_number).filter("place = 1")
    return deduplicated.select(
        "doc_id", "at_home", "as_guest", "centrality", "set.size", "set.tokens"
    )


def _build_postings(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Build postings for the segments and one-deletion neighbours of ``sets`` that match those of another set.

    Only sets in the home role probe. Their postings include the ``segment`` number and ``spare``, the probe depth
    that the set may leave unallocated.
    """
    dtype = np.dtype(
        [
            ("key", "u8"),
            ("owner", "i8"),
            ("segment", "i4"),
            ("spare", "i4"),
            ("centrality", "i4"),
        ]
    )

    def build_batch_postings(rows: pa.RecordBatch, guest: bool) -> np.ndarray:
        decoded = ShingleSets.of_binary(rows["tokens"])
        segments = scheme.segments(decoded, guest)
        segment_idx = np.concatenate(
            [np.arange(len(segments.sizes)), expand_runs(segments.sizes)[0]]
        )
        deletions = np.repeat(segments.signatures, segments.sizes) - decoded.tokens
        slack = (
            2 * scheme.n_segments(decoded.sizes, guest)
            - scheme.max_distance(decoded.sizes, decoded.sizes)
            - 1
        )
        set_idx = segments.set_of[segment_idx]
        columns = [
            np.concatenate([segments.signatures << 1, deletions << 1 | 1]),
            column_to_numpy(rows, "doc_id")[set_idx],
            np.full(len(segment_idx), -1) if guest else segments.number[segment_idx],
            slack[set_idx],
            column_to_numpy(rows, "centrality")[set_idx],
        ]
        return np.rec.fromarrays(columns, dtype).view(dtype, np.ndarray)

    def emit_postings(batches: RecordBatches) -> Iterator[np.ndarray]:
        for batch in batches:
            for guest, rows in (
                (False, batch.filter(batch["at_home"])),
                (True, batch.filter(batch["as_guest"])),
            ):
                for row_slice in split_by_weight(
                    column_to_numpy(rows, "size"), SHARD_RECORDS // 8
                ):
                    yield build_batch_postings(rows[row_slice], guest)

    n_postings = 2 * (sets.agg(F.sum("size")).first()[0] or 0)
    return _filter_matching_postings(sets, emit_postings, dtype, n_postings).selectExpr(
        "shiftright(key, 1) AS signature",
        "key & 1 = 0 AS whole",
        "owner AS doc_id",
        "segment",
        "spare",
        "centrality",
    )


def _filter_matching_postings(
    df: DataFrame,
    emit_postings: Callable[[RecordBatches], Iterable[np.ndarray]],
    dtype: np.dtype,
    n_postings: float,
) -> DataFrame:
    """Return postings whose signature has multiple owners and is a full segment of at least one of them.

    The result may include false positives. A posting's ``key`` is its signature followed by a deletion flag bit.
    When a task has many postings for one key, a small sample goes to the signature's shard for matching and the
    rest pass through arbitrary shards unfiltered. This avoids skew even if a signature occurs in a third of all
    sets. The row order of ``df`` must be deterministic, or a retried task could route a posting differently.
    """
    keyed = RecordKind("asked", dtype, lambda records: records["key"])
    bypass_fields = [(f"passed_{name}", dtype[name]) for name in dtype.names]
    bypass = RecordKind(
        "passed",
        np.dtype(bypass_fields),
        lambda r: hash_rows(r["passed_key"], r["passed_owner"]),
    )

    def route_postings(batches: RecordBatches) -> Iterator[np.ndarray]:
        for records in emit_postings(batches):
            order, offsets = sort_into_runs(records["key"])
            is_sampled = expand_runs(np.diff(offsets))[1] < _WITNESSES
            yield records.take(order[is_sampled])
            yield records.take(order[~is_sampled]).view(bypass.dtype)

    def to_record_batch(records: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {name: records[name].astype(np.int64) for name in dtype.names}
        )

    def filter_shard(chunks: Iterator[np.ndarray]) -> RecordBatches:
        buffered = [np.empty(0, dtype)]
        for records in chunks:
            if records.dtype == dtype:
                buffered.append(records)
            else:
                yield to_record_batch(records.view(dtype))
        records = np.concatenate(buffered)
        order = np.argsort(records["key"])
        keys = records["key"][order]
        owners = records["owner"][order]
        offsets = find_run_offsets(keys >> 1)
        starts = offsets[:-1]
        matched = (keys[starts] & 1 == 0) & (
            np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
        )
        yield to_record_batch(records.take(order[np.repeat(matched, np.diff(offsets))]))

    # Postings are buffered in memory rather than aggregated, so use smaller shards, especially for wide records.
    shards = shard_records(
        df,
        route_postings,
        [keyed, bypass],
        compute_shard_bits(n_postings * dtype.itemsize / 8),
    )
    return shards.each(filter_shard, ", ".join(f"{name} long" for name in dtype.names))


def _with_posting_list_sizes(postings: DataFrame) -> DataFrame:
    """Add the sizes of each signature's two posting lists, and the id of their most central set as ``cell``.

    The posting lists of a near-duplicate cluster usually share their most central set, so they map to few cells.
    """
    priority = expr(
        "shiftleft(centrality, 40) + shiftrightunsigned(xxhash64(doc_id), 24)"
    )
    list_stats = postings.groupBy("signature").agg(
        count_if("whole").alias("n_whole"),
        count_if(~col("whole")).alias("n_deleted"),
        max_by("doc_id", priority).alias("cell"),
    )
    return lookup(postings, list_stats.filter("n_whole > 0"), "signature").drop(
        "centrality"
    )


def _assign_cells(postings: DataFrame) -> DataFrame:
    """Allocate each set's probe depths and return the probing and probed sets in each ``cell``.

    Depth 1 reads the full segments with the same signature. Depth 2 also reads the deletions with that signature,
    and the full segments that equal one of the set's own deletions. Each set skips its ``spare`` most expensive
    steps. The second step requires the first, so if it is cheaper, both are assigned their mean cost.
    """
    home_postings = postings.filter("segment >= 0").repartition("doc_id")
    segment_window = Window.partitionBy("doc_id", "segment")
    first_cost = F.sum(expr("if(whole, n_whole - 1, 0)")).over(segment_window)
    second_cost = F.sum(expr("if(whole, n_deleted, n_whole)")).over(segment_window)
    steps = (
        home_postings.withColumns({"first": first_cost, "second": second_cost})
        .selectExpr(
            *("doc_id", "segment", "spare", "signature", "cell"),
            """stack(2, 1, least(2 * first, first + second), true, whole AND n_whole > 1,
                        2, greatest(2 * second, first + second), NOT whole, NOT whole OR n_deleted > 0)
               AS (depth, cost, whole, finds)""",
        )
        .filter("cost > 0")
    )
    cost_window = Window.partitionBy("doc_id").orderBy(
        desc("cost"), "segment", desc("depth")
    )
    selected_steps = steps.withColumn("rank", dense_rank().over(cost_window)).filter(
        "rank > spare AND finds"
    )
    probes = stage(selected_steps.select("cell", "doc_id", "signature", "whole"))

    probed = lookup(
        postings,
        probes.select("signature", "whole").distinct(),
        ["signature", "whole"],
        "left_semi",
    )
    roles = (
        probes.selectExpr(
            "cell", "stack(2, doc_id, true, cell, false) AS (doc_id, probes)"
        )
        .union(probed.selectExpr("cell", "doc_id", "false"))
        .groupBy("cell", "doc_id")
    )
    return roles.agg(F.max("probes").alias("probes"))
