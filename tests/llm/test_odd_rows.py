"""Every corpus operator and pipeline stage on rows with nulls, repeats, long texts and no rows at all."""

import os
import tempfile

import pytest

import corpus_pipeline
from meetflow.llm import (
    chat,
    decontamination,
    embedding_duplicates,
    html_text,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    queries,
    token_files,
    toxicity,
)

# Columns named as the operators' own, beside those of a table of documents.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, words array<string>, fingerprint long, probability double"
LONG = "A long text that goes on and on.\n" * 20_000
PASSAGE = " ".join(f"question{i}" for i in range(13))

# Made-up rows.
ROWS = [
    (1, "Some text of a document.", "en", "web", 24, 1, "r", ["w"], 5, 0.5),
    (1, "Some text of a document.", "en", "web", 24, 1, "r", ["w"], 5, 0.5),
    (2, None, None, None, None, None, None, None, None, None),
    (3, "", "", "", 0, 0, "", [], 0, 0.0),
    (4, " \t\n", "de", "web", 3, 1, "r", [None], 5, 0.5),
    (5, LONG, "en", "web", len(LONG), 1, "r", ["w"], 5, 0.5),
    (6, PASSAGE, "en", "web", len(PASSAGE), 1, "r", ["w"], 5, 0.5),
    (None, "A text without an id.", "fr", "books", 21, 1, "r", ["w"], 5, 0.5),
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, odd_documents):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    labelled = [(i, "you zorgle" if i % 2 else "a fine day") for i in range(100, 200)]  # "zorgle" stands for an insult
    tables = {
        "documents": spark.createDataFrame(labelled, "doc_id long, text string").unionByName(odd_documents, allowMissingColumns=True),
        "labels": spark.createDataFrame([(i, i % 2) for i, _ in labelled] + [(1, None), (None, 1)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, PASSAGE), (2, None), (None, "")], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def ids(frame, column="doc_id"):
    return sorted((r[0] for r in frame.select(column).collect()), key=lambda i: (i is None, i))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_clean_rows(spark, odd_documents, folder, name, stage):
    kept = stage(spark, odd_documents, folder)
    assert kept.columns == odd_documents.columns
    expected = {
        "toxicity": [1, 1, 2, 3, 4, 5, 6, None],
        "near-duplicates": [1, 1, 2, 5, 6, None],  # texts without words are copies of one another
        "decontamination": [1, 1, 2, 3, 4, 5, None],
    }
    if name in expected:
        assert ids(kept) == expected[name]
    else:
        assert set(ids(kept)) <= {1, 2, 3, 4, 5, 6, None}
    assert stage(spark, odd_documents.limit(0), folder).count() == 0


def test_last_stage_indexes_every_row(spark, odd_documents, folder):
    stage = corpus_pipeline.STAGES[-1][1]
    assert ids(stage(spark, odd_documents, folder)) == [1, 1, 2, 3, 4, 5, 6, None]
    assert stage(spark, odd_documents.limit(0), folder).count() == 0


def test_operators_return_every_document(spark, odd_documents):
    filters = language.train(odd_documents)
    for found in (
        near_duplicates.near_duplicate_groups(odd_documents),
        line_dedup.without_repeated_lines(odd_documents).select("document.doc_id"),
        language.identify(odd_documents, filters),
        toxicity.score(odd_documents, toxicity.Model([], [])),
        mixing.probabilities(odd_documents, mixing.text_form(odd_documents["text"]), queries.MIX).select("document.doc_id"),
    ):
        assert ids(found) == [1, 1, 2, 3, 4, 5, 6, None]


def test_no_rows_give_no_rows(spark, odd_documents):
    none = odd_documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    log = spark.createDataFrame([], "conv_id long, seq long, turn long, kind string, role string, text string")
    for found in (
        decontamination.contamination(none, benchmark),
        line_dedup.without_repeated_lines(none),
        language.identify(none, language.train(none)),
        embedding_duplicates.near_duplicate_vectors(vectors),
        html_text.extract(pages),
        chat.read_back(chat.render(chat.final_messages(log))),
    ):
        assert found.count() == 0
    # without a benchmark, every document is clean
    assert decontamination.contamination(odd_documents, benchmark).where("contaminated").count() == 0


def test_vectors_of_repeated_rows_and_odd_values(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, None], 1), (3, [float("inf"), 1.0], 1), (None, [0.0, 1.0], 1)]
    found = embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((r["vec_id"] or 0, r["n_links"]) for r in found.collect()) == [(0, 0), (1, 1), (1, 1), (2, 0), (3, 0)]
