"""Tests for tokenisation over Arrow buffers and the helpers shared by the operators."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from lotline.llm import shards
from lotline.llm.arrays import hash_rows, split_by_weight
from lotline.llm.corpus import (
    filter_by_ids,
    collect_labelled_sample,
    column_to_numpy,
    map_texts,
)
from lotline.llm.shards import RecordKind, shard_records, total
from lotline.llm.words import ALPHANUMERIC, CHUNK_BYTES, split_words
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text, words_of

TEXTS = st.lists(
    st.none() | st.text("ab \n\x00é漢", max_size=40) | st.text(max_size=20), max_size=8
)


def decode_words(words) -> list[list[str]]:
    vocabulary, ids = words.encoded()
    decoded = [word.decode() for word in vocabulary.take(ids).to_pylist()]
    return [
        decoded[start:stop]
        for start, stop in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_on_sliced_array(texts):
    sliced = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    assert decode_words(split_words(sliced)) == [words_of(text) for text in texts]
    alphanumeric = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text or "") for text in texts
    ]
    assert decode_words(split_words(sliced, ALPHANUMERIC)) == alphanumeric


def test_hashes_are_equal_iff_words_are_equal():
    one_byte_apart = [
        f"{'a' * n_before}{c}{'a' * n_after}"
        for n_before in range(20)
        for n_after in range(20)
        for c in "abc\x00"
    ]
    words = split_words(
        pa.array(
            [
                *EDGE_CASE_TEXTS,
                " ".join(one_byte_apart),
                random_text(random.Random(1), 20_000),
            ]
        )
    )
    _, ids = words.encoded()
    assert (
        len(set(zip(ids, words.hashes, strict=True)))
        == len(set(ids))
        == len(set(words.hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_long_words_split_losslessly_at_character_boundaries(texts):
    pieces = decode_words(split_words(pa.array(texts, pa.string())).in_pieces(4))
    assert ["".join(parts) for parts in pieces] == [
        "".join(words_of(text)) for text in texts
    ]
    assert all(0 < len(piece.encode()) < 8 for parts in pieces for piece in parts)


def test_ngrams_do_not_cross_text_boundaries():
    words = split_words(pa.array(["a b c", "", "d", "a b"]))
    starts, hashes = words.ngrams(2, words.hashes)
    assert starts.tolist() == [0, 1, 4]
    assert hashes[0] == hashes[2] != hashes[1]
    assert not len(words.ngrams(9, words.hashes)[0])


def test_split_by_weight_respects_limit_without_splitting_elements():
    slices = list(split_by_weight(np.array([3, 3, 9, 0, 1, 5]), 6))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 6)]


def test_text_larger_than_chunk_size_is_not_split(spark):
    texts = ["a b", "word " * (CHUNK_BYTES // 4), None, "c"]
    counts_col = map_texts(lambda chunk: [split_words(chunk).counts], "n long")
    counts_df = documents(spark, texts).select("doc_id", counts_col["n"])
    assert values(counts_df) == list(enumerate([2, CHUNK_BYTES // 4, 0, 1]))


def test_multi_stage_shuffle_routes_each_key_to_one_shard(spark, monkeypatch):
    monkeypatch.setattr(shards, "_FAN_OUT_BITS", 2)
    monkeypatch.setattr(shards, "SHARD_RECORDS", 50)
    kind = RecordKind(
        "count",
        np.dtype([("key", "i8"), ("n", "i8")]),
        lambda records: hash_rows(records["key"]),
    )

    def sum_by_key(chunks):
        records = total(chunks, kind, ["n"])
        yield pa.record_batch({"key": records["key"].copy(), "n": records["n"].copy()})

    keys_df = spark.range(5000, numPartitions=4).selectExpr("id * id % 997 AS key")
    sharded = shard_records(
        keys_df,
        lambda batches: (kind.of(column_to_numpy(b, "key"), 1) for b in batches),
        [kind],
        bits=5,
    )
    counts_df = sharded.each(sum_by_key, "key long, n long")
    assert values(counts_df) == sorted(
        Counter(n * n % 997 for n in range(5000)).items()
    )


def test_labelled_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    texts = [
        *(random_text(rng, 50) for _ in range(300)),
        *["a popular text " * 20] * 300,
        None,
        "long " * 5000,
    ]
    docs = documents(spark, texts)
    labels = docs.select(
        "doc_id", when(col("doc_id") % 9 > 0, col("doc_id") % 2).alias("label")
    )
    sample = collect_labelled_sample(docs, labels, 20_000).to_pylist()
    for label in (0, 1):
        class_texts = [row["text"] for row in sample if row["label"] == label]
        assert 9_000 < sum(map(len, class_texts)) <= 10_000
        assert len(set(class_texts)) == len(class_texts)
    assert (
        collect_labelled_sample(docs.repartition(7), labels, 20_000).to_pylist()
        == sample
    )


def test_filter_by_ids_is_null_safe(spark, at_either_size):
    docs = literal_rows(
        spark, [(1, "a"), (2, "b"), (2, "b"), (None, "c")], "doc_id long, text string"
    )
    ids_df = docs.filter("text != 'a'")
    assert values(filter_by_ids(docs, ids_df, "left_semi"), "text") == ["b", "b", "c"]
    assert values(filter_by_ids(docs, ids_df, "left_anti"), "text") == ["a"]
