"""Build a training mix from raw documents: drop toxic, unknown-language, duplicate and contaminated texts, then mix.

Every stage takes a session, the previous stage's output, and the directory containing ``labels`` and ``benchmark``.
The filters return input rows unchanged, including extra columns, and empty input produces empty output.
The only session config they set is the size of the Arrow batches that Spark sends to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct, to_json

from lotline.llm.corpus import filter_by_ids, stage_and_clean_shuffles
from lotline.llm.decontamination import find_contamination
from lotline.llm.jaccard_join import jaccard_join
from lotline.llm.language_id import fit_language_model
from lotline.llm.queries import TOXICITY_THRESHOLD, plan_production_mix, read_table
from lotline.llm.toxicity import fit_toxicity_model
from lotline.operators.joins import join_null_safe

# Each running task holds several copies of a batch off-heap, and larger batches bring no benefit.
ARROW_BATCH_BYTES = 4 * 1024**2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labels and drop documents scoring at least ``TOXICITY_THRESHOLD``. Null texts are kept."""
    _limit_arrow_batch_size(spark)
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.column(spark)["score"] < TOXICITY_THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently identified as one of the languages in the ``lang`` column of ``docs``.

    Null texts and texts without letters are dropped. A document's own ``lang`` is not checked and may be null.
    """
    _limit_arrow_batch_size(spark)
    return docs.filter(fit_language_model(docs).column(spark)["accepted"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component at 80% Jaccard similarity on five-word shingles.

    Texts without words match nothing and are kept. Rows sharing an id, including a null id, are deduplicated.
    """
    _limit_arrow_batch_size(spark)
    components = jaccard_join(docs, shingle_words=5, threshold=0.8).components()
    return _deduplicate_by_id(
        filter_by_ids(docs, components.filter("doc_id != component_id"), "left_anti")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop ids whose text contains a word 10-gram of a benchmark item, or all of a shorter one. Null texts are kept."""
    _limit_arrow_batch_size(spark)
    matches = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_by_ids(docs, matches.filter("contaminated"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row of ``doc_id``, ``source`` and ``text`` per ``epoch`` that uses the document.

    ``taken`` is the number of words used; only the last document of a source may be truncated. Training reads the
    rows ordered by ``slot`` and ``place``, which give each row's start position. Documents without words are
    excluded, and rows are deduplicated by id.
    """
    unique_docs = _deduplicate_by_id(docs.select("doc_id", "source", "text"))
    grouped_pieces = plan_production_mix(unique_docs).pieces.groupBy("doc_id", "epoch")
    schedule = grouped_pieces.agg(
        F.sum("n_words").alias("taken"),
        *(min_by(name, "first_word").alias(name) for name in ("slot", "place")),
    )
    return join_null_safe(
        unique_docs, schedule.hint("shuffle_hash"), ["doc_id"], "inner"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents`` in ``sf_dir``. Each result is written to shared storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_and_clean_shuffles(stage_fn(spark, docs, sf_dir))
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each id. Only rows with duplicate ids are shuffled."""
    dup_ids = stage_and_clean_shuffles(
        docs.groupBy("doc_id").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    if dup_ids.isEmpty():
        return docs
    dup_groups = filter_by_ids(docs, dup_ids, "left_semi").groupBy("doc_id")
    deduplicated = dup_groups.agg(
        max_by(struct("*"), struct("text", to_json(struct("*")))).alias("row")
    )
    return filter_by_ids(docs, dup_ids, "left_anti").union(deduplicated.select("row.*"))
