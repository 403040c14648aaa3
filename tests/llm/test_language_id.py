"""Test n-gram language identification against a reference implementation and on held-out documents."""

import zlib
from collections import Counter

import pytest
import regex

from spokecast.llm import queries
from spokecast.llm.language_id import fit_profiles, identify_languages
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    prose,
    table,
    add_conflicting_columns,
)

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "日本語🙂𐐷"}
LABELLED_DOCUMENTS = [
    (seed, prose(seed, 80, letters), lang)
    for lang, letters in ALPHABETS.items()
    for seed in range(5)
]


def reference_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        padded = " ".join(["", *regex.findall(r"[\p{L}\p{M}]+", text.lower()), ""])
        counts.update(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(90, None, "dd"), (91, "123", "dd"), (92, "zzz", None)]
    return fit_profiles(
        add_conflicting_columns(
            table(spark, LABELLED_DOCUMENTS + invalid_rows, DOCUMENT_SCHEMA)
        ),
        size=100,
    )


def test_predictions_and_scores_match_reference(spark, profiles):
    texts = [
        prose(9, n_words, letters).title()
        for letters in (*ALPHABETS.values(), "cde")
        for n_words in (2, 30, 20_000)
    ]
    texts.append("qqq")
    lang_profiles = {
        lang: reference_ngram_profile(
            [row[1] for row in LABELLED_DOCUMENTS if row[2] == lang], 100
        )
        for lang in ALPHABETS
    }
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), profiles, document_grams=40)
    )
    for doc_id, text in enumerate(texts):
        doc_profile = reference_ngram_profile([text], 40)
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(ngram) - rank) if ngram in ngrams else 100
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in lang_profiles.items()
        )
        assert predictions[doc_id] == (
            doc_id,
            lang,
            pytest.approx(1 - distance / (100 * len(doc_profile))),
        )


def test_texts_without_letters_are_undetermined(spark, profiles):
    docs_df = table(
        spark, [(1, None), (1, None), (2, ""), (None, "12 - 🙂 ́")], DOCUMENT_SCHEMA
    )
    assert identify_languages(docs_df, profiles).collect() == [
        (doc_id, "und", 0) for doc_id in (1, 1, 2, None)
    ]


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_df = documents(spark, [])
    assert identify_languages(
        documents(spark, ["abc"]), fit_profiles(empty_df)
    ).collect() == [(0, "und", 0)]
    assert identify_languages(empty_df, profiles).count() == 0


def test_sample_corpus_held_out_accuracy(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents").collect()
    predictions = collect_by_id(queries.document_languages(spark, medium_dir))
    assert all(
        predictions[doc.doc_id].held_out == (zlib.crc32(b"%d" % doc.doc_id) % 3 == 1)
        for doc in docs
    )
    is_correct = [
        predictions[doc.doc_id].lang_pred == doc.lang
        for doc in docs
        if predictions[doc.doc_id].held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
