"""Check queries with production settings on the supplied tables, against equivalent SQL or else on held-out rows."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from lotline.llm import queries
from lotline.llm.crosscheck import get_corpus_sql
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def tables_dir(supplied_dir):
    return supplied_dir("sf0.01")


def join_held_out(spark, tables_dir, result_df, table_name):
    assert (
        result_df.count() == queries.read_table(spark, tables_dir, "documents").count()
    )
    return result_df.filter("held_out").join(
        queries.read_table(spark, tables_dir, table_name), "doc_id"
    )


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.similarity_components, queries.benchmark_overlap],
)
def test_exact_queries_match_reference_sql(spark, tables_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, tables_dir),
            pa.table(connection.sql(get_corpus_sql(query.__name__))),
        )


def test_toxicity_on_held_out_labels(spark, tables_dir):
    labelled_df = join_held_out(
        spark, tables_dir, queries.toxicity_scores(spark, tables_dir), "labels"
    )
    assert fraction_matching(labelled_df.filter("toxic = 1"), "predicted = 1") >= 0.75
    assert fraction_matching(labelled_df.filter("toxic = 0"), "predicted = 1") <= 0.02


def test_language_id_on_held_out_documents(spark, tables_dir):
    labelled_df = join_held_out(
        spark, tables_dir, queries.language_predictions(spark, tables_dir), "documents"
    )
    assert fraction_matching(labelled_df, "accepted AND lang_pred = lang") >= 0.98


def test_quality_selection_on_held_out_labels(spark, tables_dir):
    labelled_df = join_held_out(
        spark, tables_dir, queries.quality_selection(spark, tables_dir), "labels"
    )
    assert fraction_matching(labelled_df, "selected = (quality = 1)") >= 0.93


def test_quality_rules_flag_documents_labelled_low_quality(spark, tables_dir):
    labels = queries.read_table(spark, tables_dir, "labels")
    labelled_df = queries.quality_verdicts(spark, tables_dir).join(labels, "doc_id")
    assert (
        fraction_matching(
            labelled_df.filter("n_words >= 50"), "any_failed = (quality = 0)"
        )
        >= 0.98
    )
    assert fraction_matching(labelled_df, "kept != base_failed") == 1


def test_language_model_beats_baseline_on_held_out_documents(spark, tables_dir):
    grouped = queries.language_model_scores(spark, tables_dir).groupBy(
        "held_out", "train_tokens"
    )
    training, held_out = sorted(
        grouped.agg(
            *(F.sum(c).alias(c) for c in ("n_tokens", "score", "base_score"))
        ).collect()
    )
    assert training.train_tokens == training.n_tokens
    assert (
        held_out.score / held_out.n_tokens
        > held_out.base_score / held_out.n_tokens + 0.2
    )


def test_source_mix_upsamples_corpus_by_50_percent(spark, tables_dir):
    corpus_words, sampled_words = (
        queries.source_mix(spark, tables_dir).agg(F.sum("size"), F.sum("taken")).first()
    )
    assert sampled_words == pytest.approx(1.5 * corpus_words, abs=10)
