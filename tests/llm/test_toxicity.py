"""Tests for training the toxicity severity model and scoring held-out texts. All insults are synthetic."""

from functools import partial
from itertools import cycle, islice

import numpy as np
import pytest

from spokecast.llm import queries, toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    add_conflicting_columns,
)

INSULTS_BY_GRADE = {
    0: [""],
    1: ["dullwit", "mopface"],
    2: ["gravelmouth", "sludgeheart"],
    4: ["doomspawn"],
}


def make_labelled_texts(seeds):
    grades = [(0, 0, 0, 0, 1, 2, 4)[seed % 7] for seed in seeds]
    return [
        (
            f"{prose(n, 40, 'abcd')} {INSULTS_BY_GRADE[g][n % len(INSULTS_BY_GRADE[g])]}!",
            g,
        )
        for n, g in zip(seeds, grades)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_texts(range(700)), (None, 0), ("doomspawn", None)]
    return toxicity.fit_severity_model(
        add_conflicting_columns(table(spark, rows, "text string, grade int"))
    )


def test_ordinal_model_predicts_grades_of_unseen_texts(spark, model):
    texts, grades = zip(*make_labelled_texts(range(1000, 1140)))
    scores_by_id = collect_by_id(
        toxicity.score_toxicity(documents(spark, texts), model)
    )
    assert model.grades == (0, 1, 2, 4) and np.all(np.diff(model.thresholds) > 0)
    assert (
        model.weights["mopface"]
        < model.weights["gravelmouth"]
        < model.weights["doomspawn"]
    )
    for doc_id, grade in enumerate(grades):
        row = scores_by_id[doc_id]
        assert (row.grade, row.toxic) == (grade, grade > 0)
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, model.grades)
        )


def test_vocabulary_size_is_not_capped(spark):
    # Two-character words have no stems, so each one needs its own weight.
    words = [chr(0x4E00 + i // 200) + chr(0x4E00 + i % 200) for i in range(21_000)]
    rows = [(" ".join(words[offset::700]), 1) for offset in range(700)] * 4 + [
        ("fine", 0)
    ] * 30_000
    model = toxicity.fit_severity_model(table(spark, rows, "text string, grade int"))
    assert set(model.weights) == set(words)


def test_optimiser_matches_newton_method_and_raises_if_not_converged(monkeypatch):
    rng = np.random.default_rng(0)
    term_presence = rng.random((3000, 4)) < 0.3
    levels = np.digitize(
        term_presence @ [0.8, 1.5, 2.0, 3.0] + rng.logistic(size=3000), [1.5, 3.5]
    )

    def objective(params):
        cumulative_probs = 1 / (
            1 + np.exp((term_presence @ params[:4])[:, None] - [-50, *params[4:], 50])
        )
        return (
            np.log(np.diff(cumulative_probs)[np.arange(3000), levels]).sum()
            - 0.5 * params[:4].sum()
        )

    def gradient(func, params):
        return (
            np.array(
                [
                    func(params + step) - func(params - step)
                    for step in 1e-4 * np.identity(6)
                ]
            )
            / 2e-4
        )

    optimum = np.array([1.0, 1.0, 2.0, 2.0, 1.0, 3.0])
    for _ in range(8):
        optimum -= np.linalg.solve(
            gradient(partial(gradient, objective), optimum),
            gradient(objective, optimum),
        )
    solver_args = (
        np.nonzero(term_presence)[1],
        term_presence.sum(axis=1),
        levels,
        np.ones(3000),
        np.zeros(4),
        0.5,
    )
    assert np.concatenate(toxicity._maximise_likelihood(*solver_args)) == pytest.approx(
        optimum, abs=2e-3
    )
    monkeypatch.setattr(toxicity, "_MOST_STEPS", 5)
    with pytest.raises(ArithmeticError, match="not converged"):
        toxicity._maximise_likelihood(*solver_args)


def test_probability_ties_resolve_to_lowest_grade(spark):
    (row,) = toxicity.score_toxicity(
        documents(spark, ["x"]), toxicity.SeverityModel((0.0, 1.0), (0.0,), {})
    ).collect()
    assert (row.grade_probabilities, row.grade, row.toxic) == ([0.5, 0.5], 0, True)


def test_drop_toxic_keeps_edge_case_texts_and_drops_long_text_with_insult(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, prose(1, 200_000, "wxyz") + " DOOMSPAWN"]
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_by_id(filtered_df)) == list(range(len(EDGE_CASE_TEXTS)))


def test_stem_is_extracted_only_when_shared_by_enough_words():
    assert toxicity.extract_terms("Mopface, MOPPED mop!") == {
        "mopface",
        "mopped",
        "mop",
        "mop-",
    }
    assert toxicity.extract_terms("mopface mopface") == {"mopface"}
    filler = [str(i) for i in range(199)]
    assert "mop-" in toxicity.extract_terms(
        " ".join(["mopface", "mopped", *filler[1:]])
    )
    assert "mop-" not in toxicity.extract_terms(
        " ".join(["mopface", "mopped", *filler])
    )
    assert {"mop-", "dul-"} & toxicity.extract_terms(
        "mopface mopped dullwit dullard", {"dul"}
    ) == {"dul-"}


@pytest.mark.parametrize("start", [0, 299, 9_950, 19_850])
def test_stem_is_extracted_from_nearby_word_forms_at_any_offset(start):
    def extract_with_forms_at(*positions):
        forms = dict(zip(positions, ["mopface", "mopped", "mopping"]))
        return toxicity.extract_terms(
            " ".join(forms.get(position, str(position)) for position in range(20_050)),
            {"mop"},
        )

    assert "mop-" in extract_with_forms_at(start, start + 100, start + 199)
    assert "mop-" not in extract_with_forms_at(start, 5_000, 15_000)


def test_long_sample_corpus_texts_are_scored_by_passage(spark, medium_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    rows = docs_df.join(labels_df, "doc_id").orderBy("doc_id").collect()

    def take_words(lang, toxic):
        words = [
            word
            for row in rows
            if (row.lang, row.toxic) == (lang, toxic)
            for word in row.text.split()
        ]
        return list(islice(cycle(words), 20_000))

    texts = []
    for lang in ("de", "fr", "es"):
        clean_words = take_words(lang, 0)
        toxic_words = take_words(lang, 1)
        texts += [
            clean_words,
            toxic_words,
            [*clean_words[:9_000], *toxic_words[:400], *clean_words[9_000:]],
        ]
    scored_df = toxicity.score_toxicity(
        documents(spark, map(" ".join, texts)),
        queries.train_toxicity_model(spark, medium_dir),
    )
    assert [row.toxic for row in sorted(scored_df.collect())] == [False, True, True] * 3


def test_detects_insult_forms_absent_from_training_data(spark):
    def make_text(seed, num_forms):
        return " ".join(
            [
                prose(seed, 40, "abcd"),
                *(f"sludge{seed}x{form}" for form in range(num_forms)),
            ]
        )

    rows = [
        (make_text(seed, 3 * (seed % 5 == 0)), int(seed % 5 == 0))
        for seed in range(300)
    ]
    model = toxicity.fit_severity_model(table(spark, rows, "text string, grade int"))
    unseen_df = documents(
        spark,
        [
            make_text(1000, 0),
            make_text(1001, 1),
            make_text(1002, 2),
            make_text(1003, 5),
        ],
    )
    assert sorted(collect_by_id(toxicity.drop_toxic(unseen_df, model))) == [0, 1]


def test_scoring_handles_duplicate_rows_null_ids_and_empty_input(spark, model):
    docs_df = table(
        spark, [(1, "mopface"), (1, "mopface"), (None, "fine")], DOCUMENT_SCHEMA
    )
    scored_df = toxicity.score_toxicity(docs_df, model).select("doc_id", "toxic")
    assert scored_df.collect() == [(1, True), (1, True), (None, False)]
    assert toxicity.score_toxicity(docs_df.limit(0), model).count() == 0


def test_model_fitted_on_empty_data_flags_nothing(spark):
    empty_model = toxicity.fit_severity_model(
        table(spark, [], "text string, grade int")
    )
    assert (
        toxicity.drop_toxic(documents(spark, ["doomspawn", None]), empty_model).count()
        == 2
    )


def test_sampling_limits_size_and_uses_max_grade_per_document(spark):
    labels_df = table(
        spark,
        [(n, grade) for n in range(100) for grade in (0, 2, None)],
        "doc_id long, grade int",
    )
    examples_df = toxicity.sample_labelled_examples(
        documents(spark, ["a"] * 20), labels_df, 5
    )
    assert examples_df.collect() == [("a", 2.0)] * 5


def test_recall_and_false_positive_rate_on_held_out_sample_corpus(spark, medium_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    train_labels_df = labels_df.filter("doc_id % 4 > 0").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = toxicity.fit_severity_model(
        toxicity.sample_labelled_examples(docs_df, train_labels_df)
    )
    scores_by_id = collect_by_id(toxicity.score_toxicity(docs_df, model))
    held_out = labels_df.filter("doc_id % 4 = 0").collect()
    assert (
        np.mean([scores_by_id[row.doc_id].toxic for row in held_out if row.toxic]) > 0.5
    )
    assert (
        np.mean([scores_by_id[row.doc_id].toxic for row in held_out if not row.toxic])
        < 0.03
    )
