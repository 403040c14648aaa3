"""Test that sampling rates bring each domain's expected token count to its target."""

import random
from collections import Counter

import numpy as np
import pytest

from spokecast.llm import mixing, queries
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    add_conflicting_columns,
)


def make_memberships_df(spark, rows):
    """Build a DataFrame from (doc_id, n_tokens, posterior of domain ``a``) rows; ``b`` gets the remainder."""
    df = table(spark, rows, "doc_id long, n_tokens long, a double").coalesce(1)
    return df.selectExpr(
        "doc_id",
        "n_tokens",
        "IF(a IS NULL, NULL, map('a', a, 'b', 1 - a)) AS posteriors",
    )


def expected_tokens_by_domain(rows):
    return [
        sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        for domain in "ab"
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(doc_id, prose(doc_id, 200, "abc"), "first") for doc_id in range(30)]
    rows += [(doc_id, prose(doc_id, 200, "xyz"), "second") for doc_id in range(30, 39)]
    rows += [(39, None, "second"), (40, "abc", None)]
    return mixing.fit_domain_classifier(
        add_conflicting_columns(
            table(spark, rows, "doc_id long, text string, domain string")
        )
    )


def test_posteriors_reflect_vocabulary_and_fall_back_to_priors(spark, classifier):
    texts = [
        prose(100, 50, "abc"),
        prose(101, 50_000, "xyz"),
        "ab ca xy zx",
        *EDGE_CASE_TEXTS,
    ]
    posteriors_df = mixing.domain_posteriors(documents(spark, texts), classifier)
    plan = posteriors_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "MapInArrow" not in plan
    actual = collect_by_id(posteriors_df)
    assert (
        actual[0].posteriors["first"] > 0.99 and actual[1].posteriors["second"] > 0.99
    )
    assert 0.2 < actual[2].posteriors["first"] < 0.8
    assert (
        actual[3].posteriors
        == actual[4].posteriors
        == pytest.approx({"first": 0.75, "second": 0.25})
    )
    assert [actual[doc_id].n_tokens for doc_id in range(6)] == [50, 50_000, 4, 0, 0, 0]
    assert all(
        sum(row.posteriors.values()) == pytest.approx(1) for row in actual.values()
    )


def test_posteriors_match_reference_naive_bayes(spark):
    examples = [
        ("a", "sun sun sea sand"),
        ("a", "sun sky"),
        ("b", "snow sky ski ski sea"),
    ]
    labelled_df = table(
        spark,
        [(n, *row) for n, row in enumerate(examples)],
        "doc_id long, domain string, text string",
    )
    texts = ["sun sky", "sea sea ski unheard", "sand snow"]
    actual = collect_by_id(
        mixing.domain_posteriors(
            documents(spark, texts), mixing.fit_domain_classifier(labelled_df)
        )
    )
    domain_counts = [
        Counter(" ".join(text for label, text in examples if label == domain).split())
        for domain in "ab"
    ]
    for doc_id, words in enumerate(map(str.split, texts)):
        likelihoods = np.array(
            [
                [counts[word] / counts.total() for counts in domain_counts]
                for word in words
                if word != "unheard"
            ]
        )
        joint = (likelihoods + 0.1 * likelihoods.mean(axis=1, keepdims=True)).prod(
            axis=0
        ) * [2 / 3, 1 / 3]
        tempered = joint ** len(words) ** -0.5
        assert actual[doc_id].posteriors == pytest.approx(
            dict(zip("ab", tempered / tempered.sum()))
        )


def test_infeasible_targets_match_exact_solver_and_non_convergence_raises(spark):
    rows = [(0, 100, 0.9), (1, 60, 0.7), (2, 80, 0.3)]
    tokens = np.array(
        [
            [n_tokens * posterior, n_tokens * (1 - posterior)]
            for _, n_tokens, posterior in rows
        ]
    )
    targets = np.array([20, 180])
    scale = tokens.sum(axis=0) ** -0.5
    supports = [[0], [1], [2], [0, 1], [0, 2], [1, 2]]
    fits = [
        (
            np.linalg.lstsq((tokens[support] * scale).T, targets * scale)[0],
            tokens[support],
        )
        for support in supports
    ]
    feasible_totals = (
        rates @ support_tokens for rates, support_tokens in fits if min(rates) >= 0
    )
    best_totals = min(
        feasible_totals, key=lambda totals: np.linalg.norm((totals - targets) * scale)
    )
    args = (make_memberships_df(spark, rows), {"a": 1, "b": 9}, 200)
    assert expected_tokens_by_domain(
        mixing.fit_sampling_rates(*args).collect()
    ) == pytest.approx(best_totals, abs=0.4)
    with pytest.raises(ArithmeticError, match="not converged"):
        mixing.fit_sampling_rates(*args, max_steps=2)


def test_soft_memberships_meet_targets_with_nonnegative_rates(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.randint(1, 500), rng.betavariate(2, 1)) for doc_id in range(300)
    ]
    rate_rows = mixing.fit_sampling_rates(
        make_memberships_df(spark, rows),
        {"a": 1, "b": 1},
        total_tokens=50_000,
        tolerance=5e-3,
    ).collect()
    assert expected_tokens_by_domain(rate_rows) == pytest.approx(
        [25_000, 25_000], abs=250
    )
    assert min(row.rate for row in rate_rows) == 0


def test_max_rate_yields_largest_mixture_and_caps_rates_for_infeasible_targets(spark):
    hard_memberships_df = make_memberships_df(
        spark, [(1, 900, 1.0), (2, 100, 0.0), (3, None, None)]
    )
    rates = collect_by_id(
        mixing.fit_sampling_rates(
            hard_memberships_df, {"a": 3, "b": 1, "absent": 5}, max_rate=1
        )
    )
    assert [rates[1].rate, rates[2].rate] == pytest.approx([1 / 3, 1])
    rates = collect_by_id(
        mixing.fit_sampling_rates(
            hard_memberships_df, {"a": 1, "b": 1}, total_tokens=900, max_rate=2
        )
    )
    assert [rates[1].rate, rates[2].rate] == pytest.approx([0.5, 2])


def test_sample_counts_match_sampling_rates(spark):
    docs_df = add_conflicting_columns(
        table(
            spark,
            [*((doc_id, "a") for doc_id in range(2000)), (None, "a")],
            DOCUMENT_SCHEMA,
        )
    )
    sampled_df = mixing.sample_mixture(
        docs_df, docs_df.selectExpr("doc_id", "IF(doc_id < 1000, 0.25D, 2.5D) AS rate")
    )
    sample_counts = np.bincount(
        [row.doc_id for row in sampled_df.collect()], minlength=2000
    )
    assert sampled_df.columns == docs_df.columns
    assert (set(sample_counts[:1000]), set(sample_counts[1000:])) == ({0, 1}, {2, 3})
    assert [sample_counts[:1000].mean(), sample_counts[1000:].mean()] == pytest.approx(
        [0.25, 2.5], abs=0.05
    )


def test_duplicate_rows_are_aggregated_into_one_document(spark, classifier):
    docs_df = table(spark, [(1, "ab ca"), (1, "ab ca")], DOCUMENT_SCHEMA)
    assert [
        row.n_tokens for row in mixing.domain_posteriors(docs_df, classifier).collect()
    ] == [4]


def test_rates_default_to_one_without_labels_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, ["a b", None])
    untrained_classifier = mixing.fit_domain_classifier(
        docs_df.selectExpr("doc_id", "text", "lang AS domain")
    )
    for input_df, expected_rates in ((docs_df, [1, 1]), (docs_df.limit(0), [])):
        rates_df = mixing.fit_sampling_rates(
            mixing.domain_posteriors(input_df, untrained_classifier), {"a": 1}
        )
        assert [row.rate for row in rates_df.collect()] == expected_rates


def test_sample_corpus_true_language_shares_match_target_weights(spark, medium_dir):
    docs_df = queries.read_corpus_table(spark, medium_dir, "documents")
    rates_pdf = (
        queries.mixture_rates(spark, medium_dir).join(docs_df, "doc_id").toPandas()
    )
    shares = (rates_pdf.rate * rates_pdf.n_tokens).groupby(
        rates_pdf.lang
    ).sum() / rates_pdf.n_tokens.sum()
    assert len(rates_pdf) == docs_df.count()
    assert dict(shares) == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.005)
