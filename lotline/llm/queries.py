"""Queries that run the corpus operators with production settings over the full tables in a directory.

The directory contains ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url). Queries that train a model exclude one fold of the
documents from training and flag it as ``held_out``, so their output can also be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from lotline.llm.corpus import filter_by_ids, in_fold
from lotline.llm.decontamination import find_contamination
from lotline.llm.host_quality import evaluate_quality_by_host
from lotline.llm.importance import (
    fit_log_ratios,
    gumbel_top_k,
    compute_importance_weights,
)
from lotline.llm.jaccard_join import jaccard_join
from lotline.llm.language_id import fit_language_model, identify_languages
from lotline.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from lotline.llm.pitman_yor import fit_pitman_yor
from lotline.llm.toxicity import fit_toxicity_model, score_toxicity
from lotline.llm.url_filter import apply_url_rules
from lotline.sources.literals import literal_rows

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
SELECTED_SHARE = 0.85


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix by ``SOURCE_WEIGHTS`` with a budget of 1.5x the corpus word count and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's host, path, deciding rule from ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules = literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, tables_dir, "pages"), rules)


def similarity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join(
        read_table(spark, tables_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's size, source size, source target and amount taken by ``plan_production_mix``, in words."""
    allocations = plan_production_mix(
        read_table(spark, tables_dir, "documents")
    ).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with ``predicted`` set to 1 at or above ``TOXICITY_THRESHOLD``."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity_model(
        docs, read_table(spark, tables_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "ordinary_log_likelihood",
        "toxic_log_likelihood",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality signals and ``kept`` flag. Documents have no URL, so ``source`` is the host."""
    return evaluate_quality_by_host(
        read_table(spark, tables_dir, "documents"), "source"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("any_failed", "host", "host_rate", "host_passed"),
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and whether it meets the acceptance threshold."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under the Pitman-Yor model, plus a unigram baseline."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(7, 2)
    model = fit_pitman_yor(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, with the count and digest of those items."""
    hits = find_contamination(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return hits.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is resampled, targeting those labelled high quality."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(4, 2)
    target_labels = read_table(spark, tables_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    weighted_docs = compute_importance_weights(
        docs, fit_log_ratios(filter_by_ids(docs, target_labels, "left_semi"), docs)
    )
    ranked_docs = gumbel_top_k(weighted_docs, SELECTED_SHARE)
    return ranked_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_features",
        "log_weight",
        "rank",
        "selected",
    )
