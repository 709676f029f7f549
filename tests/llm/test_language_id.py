"""Test language identification on held-out text."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from strayfinder.llm import queries
from strayfinder.llm.language_id import fit_language_id_model, identify_languages
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    make_text,
    read_table_rows,
    with_edge_case_columns,
)

# Synthetic languages labelled with real language codes. The first three share most syllables.
NORDIC_SYLLABLES = "en er de og at til som den".split()
SYLLABLES = {
    "da": [*NORDIC_SYLLABLES, "æg", "øj"],
    "no": [*NORDIC_SYLLABLES, "kj", "øy"],
    "sv": [*NORDIC_SYLLABLES, "äc", "ök"],
    "it": "zio ne gli la chi to".split(),
    "xx": "语 言 文 字".split(),
}
LANGS = list(SYLLABLES)


def make_labelled_docs(spark, ids, n_words):
    docs = make_corpus_df(
        spark, [(i, make_text(i, n_words, SYLLABLES[LANGS[i % 5]])) for i in ids]
    )
    return docs.withColumn("lang", lit(LANGS)[(col("doc_id") % 5).cast("int")])


@pytest.fixture(scope="module")
def model(spark):
    unlabelled = make_corpus_df(spark, EDGE_CASE_ROWS).withColumn(
        "lang", lit(None).cast("string")
    )
    return fit_language_id_model(
        make_labelled_docs(spark, range(300), 40).union(unlabelled), sample_rows=40
    )


def test_within_family_classifiers_distinguish_related_languages(spark, model):
    assert model.families == [["da", "no", "sv"], ["it"], ["xx"]]
    assert [
        len(weights) for weights in (model.between_families, *model.within_family)
    ] == [3, 3, 0, 0]
    held_out_docs = make_labelled_docs(spark, range(1000, 1100), 25).union(
        make_labelled_docs(spark, [2001], 50_000)
    )
    rows = identify_languages(held_out_docs, model).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_edge_case_columns(
        make_corpus_df(spark, [*EDGE_CASE_ROWS, (1, "12 € 🙂"), (2, "ø")])
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    for row in rows:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (
            row.lang_pred in LANGS
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert_edge_case_columns_preserved(rows)
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize("ids, expected", [([], ("und", 0)), ([3], ("it", 1))])
def test_handles_zero_or_one_training_language(spark, ids, expected):
    model = fit_language_id_model(make_labelled_docs(spark, ids, 5))
    assert (
        identify_languages(make_corpus_df(spark, [(1, "text")]), model).first()[2:]
        == expected
    )


def test_query_is_accurate_on_held_out_documents(spark, typical):
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(typical, "documents")
    }
    rows = queries.document_languages(spark, typical).collect()
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_langs) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) >= 0.98 * len(is_correct)
