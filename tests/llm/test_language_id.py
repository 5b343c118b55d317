from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from acopio.llm import queries
from acopio.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    load_language_model,
    save_language_model,
    compute_spectra,
)
from acopio.sources.tables import local_table
from tests.llm.support import (
    make_documents,
    collect_texts,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string"
LABELLED = [
    (
        1,
        "the weather is what everybody talks about when there is nothing else to say",
        "en",
    ),
    (
        2,
        "she thought that the children would like their new house with the garden",
        "en",
    ),
    (3, "el tiempo es de lo que todos hablan cuando no queda nada más que decir", "es"),
    (4, "ella pensaba que a los niños les gustaría la casa nueva con su jardín", "es"),
    (5, "она думала что детям понравится новый дом с садом", "ru"),
    (6, "unlabelled", None),
    (7, None, "xx"),
    (8, "12345", "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_documents(spark, LABELLED * 2, SCHEMA))


def test_spectrum_dot_product_equals_normalised_shared_ngram_count():
    def extract_ngrams(text):
        padded = f" {text}    "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    a, b = "banana bread", "bandana"
    kernel = len(extract_ngrams(a) & extract_ngrams(b)) / math.sqrt(
        len(extract_ngrams(a)) * len(extract_ngrams(b))
    )
    spectra = compute_spectra([a, b])
    assert np.allclose(spectra @ spectra.T, [[1, kernel], [kernel, 1]])
    assert np.array_equal(compute_spectra([b])[0], spectra[1])


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    rows = read_sample_rows(data_root, "lang")
    holdout_ids = {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    predictions = collect_sorted_rows(queries.language_id(spark, f"{data_root}/sf0.01"))
    assert {row[0] for row in predictions if row[1]} == holdout_ids
    labels = {i: lang for i, _, lang in rows}
    assert (
        np.mean(
            [lang == labels[i] for i, is_holdout, lang, _ in predictions if is_holdout]
        )
        > 0.98
    )
    assert all(0 <= row[3] <= 1 for row in predictions)

    mislabelled = [
        (i, text, "zz" if i in holdout_ids else lang) for i, text, lang in rows
    ]
    local_table(spark, mislabelled, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_predictions = collect_sorted_rows(queries.language_id(spark, str(tmp_path)))
    assert [row[:3] for row in rerun_predictions] == [row[:3] for row in predictions]


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = "the house is there " * 300 + "la casa es de todos " * 30_000
    assert (
        identify_languages(make_documents(spark, [(1, text)]), model).first().lang_pred
        == "es"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ["en", "es", "ru"]
    rows = [*edge_case_rows(), (1, "12 + 3 = €🙂½"), (2, "漢"), (3, "1" * 5000 + "a")]
    has_letters = [(i, any(map(str.isalpha, text or ""))) for i, text in rows]
    predictions = identify_languages(make_documents(spark, rows), model).collect()
    identified = [(row.doc_id, row.lang_pred in model.languages) for row in predictions]
    assert_same_rows(identified, has_letters)
    assert {row[1:] for row in predictions if row.lang_pred not in model.languages} == {
        ("und", 0)
    }


def test_filter_drops_other_languages_and_texts_without_letters(shuffling, model):
    expected = [
        (1, "what would the children say"),
        (None, "новый дом"),
        (None, "новый дом"),
    ]
    excluded = [
        (2, "la casa de los niños"),
        (3, None),
        (4, "?!"),
        (5, "これは日本語で書かれた短い文章です"),
    ]
    docs = make_documents(shuffling, expected + excluded)
    assert_same_rows(
        collect_texts(filter_by_language(docs, model, ["en", "ru"]), docs), expected
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_language_model(spark, model, str(tmp_path), "languages")
    loaded = load_language_model(spark, f"{tmp_path}/languages")
    assert loaded.languages == model.languages
    assert np.array_equal(loaded.weights, model.weights)
    unlabelled_df = make_documents(spark, [(1, "la casa de los niños")])
    assert identify_languages(unlabelled_df, loaded).first().lang_pred == "es"


def test_predicts_undetermined_without_usable_training_data(spark):
    docs = make_documents(spark, [(1, "words", None), (2, "1", "en")], SCHEMA)
    model = fit_language_model(docs)
    assert collect_sorted_rows(identify_languages(docs, model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_texts(filter_by_language(docs, model), docs) == [(1, "words")]


def test_handles_empty_input(spark, model):
    docs = make_documents(spark, [], SCHEMA)
    assert fit_language_model(docs).languages == []
    assert (
        identify_languages(docs, model).collect()
        == filter_by_language(docs, model).collect()
        == []
    )
