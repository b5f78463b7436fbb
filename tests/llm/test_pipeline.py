"""Tests for the corpus pipeline, using a synthetic corpus with documents for each filter stage to remove."""

import random

import pytest

import corpus_pipeline
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "north": ("ka", "lo", "sk", "ør", "tj"),
    "south": ("mi", "nu", "ña", "que", "os"),
    "west": ("th", "ing"),
}
CLEAN, TOXIC = range(200), range(200, 260)
UNIDENTIFIED = range(260, 263)
COPIES = range(263, 266)
CONTAMINATED = range(266, 267)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    languages = rng.choices(list(SYLLABLES), k=TOXIC.stop)
    texts = [random_text(rng, 80, SYLLABLES[lang]).split() for lang in languages]
    for words in texts[TOXIC.start :]:
        # "blorg" is an insult made up for the test.
        words[::20] = ["blorg"] * 4
    texts, benchmark_text = [" ".join(words) for words in texts], random_text(
        rng, 30, SYLLABLES["north"]
    )
    texts += [
        None,
        "12 34",
        "другое письмо",
        texts[0],
        texts[1].replace(" ", "\n"),
        f"{texts[2]} {texts[2][:9]}",
    ]
    texts.append(f"{random_text(rng, 80, SYLLABLES['north'])} {benchmark_text}")
    rows = [
        (n, text, dict(enumerate(languages)).get(n), f"s{n % 2}")
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n in TOXIC)) for n in range(0, TOXIC.stop, 2)]
    tables = {
        "documents": literal_rows(spark, rows, DOCUMENTS_SCHEMA),
        "labels": literal_rows(spark, labels, "doc_id long, toxic int"),
        "benchmark": literal_rows(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents_from_previous_output(
    spark, corpus_dir, monkeypatch
):
    input_ids = []

    def record_inputs(step):
        def wrapper(session, docs, data_dir):
            input_ids.append(set(values(docs, "doc_id")))
            assert docs.columns == ["doc_id", "text", "lang", "source"]
            return step(session, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(step)) for name, step in corpus_pipeline.STAGES],
    )
    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    removed_ids = [
        before - after for before, after in zip(input_ids, input_ids[1:], strict=False)
    ]
    assert removed_ids == [
        set(ids) for ids in (TOXIC, UNIDENTIFIED, COPIES, CONTAMINATED)
    ]
    assert set(values(mixed_df, "doc_id")) == set(CLEAN)
    assert values(mixed_df.groupBy("source").sum("taken")) == [
        ("s0", 2 * 100 * 80),
        ("s1", 100 * 80),
    ]
    assert (
        mixed_df.select("slot", "place").distinct().count() == mixed_df.count() == 300
    )


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir, name, step):
    rows = [(n, text, "north", None) for n, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    rows += [(None, "no id", None, "s"), *[(1, "sent twice", "north", "s")] * 2]
    docs = with_clashing_columns(
        literal_rows(spark, rows, DOCUMENTS_SCHEMA),
        "taken",
        "epoch",
        "component_id",
        "n_rows",
    )
    result = step(spark, docs, corpus_dir)
    blank_ids = [1000, 1001, 1002]
    nonblank_ids = list(range(1003, 1000 + len(EDGE_CASE_TEXTS)))
    expected = {
        "language_id": [None, 1, 1, *nonblank_ids],
        "near_duplicates": [
            None,
            1,
            *blank_ids,
            *(n for n in nonblank_ids if n != 1004),
        ],
        "source_mixing": [None, 1, *nonblank_ids],
    }
    first_epoch_df = result.filter("epoch = 0") if name == "source_mixing" else result
    assert values(first_epoch_df, "doc_id") == expected.get(
        name, [None, 1, 1, *blank_ids, *nonblank_ids]
    )
    assert name == "source_mixing" or result.columns == docs.columns
    assert step(spark, docs.limit(0), corpus_dir).isEmpty()
