"""Detect the licence of every file in a directory tree, using only DataFrame operations.

A passage matches a licence if its TF-IDF vector is similar to that of a template. Every line and paragraph of a
file is a passage, regardless of position, as is the full text of a licence file. A file with no match inherits
from the licence file in its nearest enclosing directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from lotline.llm.license_templates import TEMPLATES
from lotline.operators.joins import lookup, lookup_small
from lotline.sources.literals import literal_rows
from lotline.sources.scratch import stage

LICENSE_FILE_PATTERN = r"(?i)(^|/)((UN)?LICEN[CS]E|COPYING)(-[^/.]*)?(\.(txt|md|rst))?$"

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return the ``license`` and its provenance for each row of ``files`` (``doc_id``, ``path``, ``text``).

    ``own_license`` is the licence detected in the file itself, with its cosine ``similarity``. If several passages
    match, the one matching the most template text is used, so a licence takes precedence over an "All rights
    reserved" line above it. Ties resolve to the last licence by name. If ``license`` is inherited instead,
    ``inherited_from`` is the path of the licence file. A licence file that matches no template blocks inheritance
    from parent directories, since its terms are unknown.

    Null or blank texts never match. Paths use "/" as the separator and are not normalized; a null path inherits
    nothing. Duplicate rows are all returned and all count towards the term weights. Other columns are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    n_files = files.count()
    terms = files.select(
        explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )
    doc_freqs = stage(terms.groupBy("term").agg(count("*").alias("n_files")))

    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = literal_rows(
        files.sparkSession, template_rows, "template int, license string, text string"
    )
    templates_df = templates_df.select(
        "template", "license", _extract_terms(col("text")).alias("terms")
    )
    unit_vectors = stage(
        _normalize_vectors(
            _compute_tfidf(templates_df, ["template", "license"], doc_freqs, n_files)
        )
    )

    passages_col = _extract_passages(
        _select_keywords(unit_vectors, min_similarity)
    ).alias("passages")
    scanned = stage(
        files.select(
            monotonically_increasing_id().alias("row"), "doc_id", "path", passages_col
        )
    )
    passages = scanned.select("row", explode("passages").alias("terms"))
    passages = passages.withColumn("passage", unhex(md5(array_join("terms", " "))))
    vectors = stage(
        _compute_tfidf(
            passages.select("passage", "terms").distinct(),
            ["passage"],
            doc_freqs,
            n_files,
        )
    )
    matches = _match_templates(vectors, unit_vectors, min_similarity)
    file_matches = (
        lookup(passages, matches, "passage")
        .groupBy("row")
        .agg(F.max("statement").alias("statement"))
    )
    return _inherit_directory_licenses(
        stage(scanned.drop("passages").join(file_matches, "row", "left"))
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _compute_tfidf(
    texts: DataFrame, key_cols: Sequence[str], doc_freqs: DataFrame, n_files: int
) -> DataFrame:
    """Compute sparse TF-IDF vectors, one row per ``term``, using logarithmic term frequency and smoothed IDF."""
    counts = (
        texts.select(*key_cols, explode("terms").alias("term"))
        .groupBy(*key_cols, "term")
        .count()
    )
    idf = 1 + log((1 + n_files) / (1 + zeroifnull("n_files")))
    weight = ((1 + log("count")) * idf).alias("weight")
    return lookup(counts, doc_freqs, "term", "left").select(*key_cols, "term", weight)


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    norm = sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy("template")))
    return vectors.select(
        "template",
        "license",
        "term",
        norm.alias("wording"),
        (col("weight") / norm).alias("unit"),
    )


def _select_keywords(template_vectors: DataFrame, min_similarity: float) -> list[str]:
    """Return prefilter terms, omitting each template's lowest-weight terms that cannot reach the threshold alone."""
    weight_window = Window.partitionBy("template").orderBy("unit", "term")
    cumulative_norms = template_vectors.withColumn(
        "reach", sqrt(F.sum(F.pow("unit", 2)).over(weight_window))
    )
    keywords = cumulative_norms.filter(col("reach") >= min_similarity - 1e-8)
    return [row.term for row in keywords.select("term").distinct().collect()]


def _extract_passages(keywords: Sequence[str]) -> Column:
    """Return the terms of each passage that contains a keyword. Most files contain none and are never split."""
    text = col("text").cast("string")
    keywords_col = lit(list(keywords)).cast("array<string>")
    full_text = array_compact(
        array(when(col("path").rlike(LICENSE_FILE_PATTERN), text))
    )
    passages = array_distinct(
        concat(split(text, "\n"), split(text, _BLANK_LINE_PATTERN), full_text)
    )
    candidates = F.filter(
        transform(passages, _extract_terms),
        lambda terms: arrays_overlap(terms, keywords_col),
    )
    return when(arrays_overlap(_extract_terms(text), keywords_col), candidates)


def _match_templates(
    vectors: DataFrame, template_vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best template for each matching passage, as a ``statement`` struct that sorts by matched weight."""
    norms = vectors.groupBy("passage").agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("norm")
    )
    pairs = lookup_small(vectors, template_vectors, "term").groupBy(
        "passage", "template", "license", "wording"
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    similarity = F.round(col("product") / col("norm"), 9).alias("similarity")
    matches = (
        pairs.agg(F.sum(col("weight") * col("unit")).alias("product"))
        .join(norms, "passage")
        .select(
            "passage",
            similarity,
            F.round(similarity * col("wording"), 6).alias("matched"),
            "license",
        )
        .filter(col("similarity") >= min_similarity)
    )
    best = matches.groupBy("passage").agg(
        F.max(struct("similarity", "license", "matched")).alias("best")
    )
    return best.select(
        "passage",
        struct("best.matched", "best.license", "best.similarity").alias("statement"),
    )


def _inherit_directory_licenses(file_matches: DataFrame) -> DataFrame:
    """Resolve the nearest ancestor licence once per distinct directory, then join the result back to the files."""
    files = file_matches.withColumn(
        "directory", regexp_extract("path", r"(?s)^(.*/)?", 0)
    )
    licenses = (
        files.filter(col("path").rlike(LICENSE_FILE_PATTERN))
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.max(struct("statement", "path")).alias("grant"))
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .selectExpr(
            "directory", "explode(sequence(0, regexp_count(directory, '/'))) AS depth"
        )
        .selectExpr(
            "*",
            "if(depth = 0, '', substring_index(directory, '/', depth) || '/') AS ancestor",
        )
    )
    nearest = (
        lookup(ancestors, licenses, "ancestor")
        .groupBy("directory")
        .agg(max_by("grant", "depth").alias("grant"))
    )
    is_inherited = isnull("statement") & isnotnull("grant.statement")
    return lookup(files, nearest, "directory", "left").select(
        "doc_id",
        "path",
        coalesce("statement.license", "grant.statement.license").alias("license"),
        col("statement.license").alias("own_license"),
        "statement.similarity",
        when(is_inherited, col("grant.path")).alias("inherited_from"),
    )
