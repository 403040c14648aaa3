"""Tests for whitening against exact arithmetic and LAPACK, including repeated and widely separated eigenvalues."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from spokecast.llm import exact_spectrum, queries
from spokecast.llm.whitening import fit_whitening, identity_error
from tests.llm.corpus import collect_by_id, table, add_conflicting_columns


def make_embeddings_df(spark, vectors):
    return add_conflicting_columns(
        table(spark, list(enumerate(vectors)), "vec_id long, embedding array<double>")
    )


def characteristic_polynomial(matrix):
    primes = exact_spectrum.select_prime_moduli(matrix)
    return exact_spectrum.chinese_remainder(
        {
            prime: exact_spectrum.characteristic_polynomial_mod(matrix, prime)
            for prime in primes
        }
    )


def reference_characteristic_polynomial(matrix):
    """Compute the coefficients with the Faddeev-LeVerrier algorithm in exact integer arithmetic."""
    coefficients, product = [1], 0 * matrix
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[0] * np.identity(len(matrix), object)
        )
        coefficients.insert(0, -product.trace() // step)
    return coefficients


@settings(deadline=None, max_examples=150)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 8), st.integers(1, 6)),
        elements=st.integers(-2, 2) | st.just(2**40),
    )
)
def test_characteristic_polynomial_is_exact_and_eigenvectors_are_orthonormal(rows):
    matrix = rows.astype(object).T @ rows.astype(object)
    coefficients = characteristic_polynomial(matrix)
    assert coefficients == reference_characteristic_polynomial(matrix)
    roots = exact_spectrum.largest_roots(coefficients, len(matrix))
    trailing_coefficient = next(
        abs(coefficient) for coefficient in coefficients if coefficient
    )
    assert (
        abs(
            math.prod(root**multiplicity for root, multiplicity in roots)
            / Fraction(trailing_coefficient)
            - 1
        )
        < 1e-18
    )
    eigenvectors = np.vstack(
        [
            np.empty((0, len(matrix))),
            *(exact_spectrum.null_space(matrix, *root) for root in roots),
        ]
    )
    eigenvalues = np.array(
        [float(root) for root, multiplicity in roots for _ in range(multiplicity)]
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.identity(len(eigenvalues)), abs=1e-14
    )
    assert eigenvectors.T * eigenvalues @ eigenvectors == pytest.approx(
        matrix.astype(float), abs=1e-14 * matrix.trace()
    )


def test_resolves_eigenvalues_indistinguishable_in_double_precision():
    matrix = np.array([[10**18, 1], [1, 10**18]], object)
    roots = exact_spectrum.largest_roots(characteristic_polynomial(matrix), 2)
    assert [(round(root), multiplicity) for root, multiplicity in roots] == [
        (10**18 + 1, 1),
        (10**18 - 1, 1),
    ]
    assert exact_spectrum.null_space(matrix, *roots[0])[0] == pytest.approx(
        [0.5**0.5] * 2, abs=1e-15
    )


def test_query_matches_lapack_on_sample_data(spark, small_dir):
    embeddings_pdf = (
        queries.read_corpus_table(spark, small_dir, "embeddings")
        .toPandas()
        .sort_values("vec_id")
    )
    x = (
        np.floor(64 * np.stack(embeddings_pdf.embedding).astype(float)).astype(np.int64)
        + 1_000_000
    )
    variances, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ eigenvectors / np.sqrt(variances))[:, :-33:-1]
    result_pdf = (
        queries.whitened_embeddings(spark, small_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = result_pdf.whitened.to_numpy().reshape(len(x), 32)
    assert (
        np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max()
        < 1e-9
    )
    assert list(result_pdf.deviation[::32]) == list(
        ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    )
    assert list(result_pdf.explained[:32]) == pytest.approx(
        variances[:-33:-1] / variances.sum(), rel=1e-12
    )
    assert list(result_pdf.component[:32]) == list(range(1, 33)) and set(
        result_pdf.n
    ) == {len(x)}
    assert 0 < result_pdf.identity_error.max() < 1e-12


def test_drops_invalid_vectors_keeps_duplicates_and_handles_repeated_eigenvalues(spark):
    valid_vectors = [
        [1.0, 0.0, 5.0],
        [-1.0, 0.0, 5.0],
        [0.0, 1.0, 5.0],
        [0.0, -1.0, 5.0],
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, -math.inf, 1.0],
        [1e30] * 3,
        [1.0, 2.0],
    ]
    embeddings_df = make_embeddings_df(spark, valid_vectors + invalid_vectors)
    model = fit_whitening(embeddings_df)
    assert (model.n, list(model.variances), model.explained) == (
        8,
        [2048, 2048],
        [0.5, 0.5],
    )
    rows_by_id = collect_by_id(model.apply(embeddings_df), "vec_id")
    assert sorted(rows_by_id) == list(range(8)) and {
        row.deviation for row in rows_by_id.values()
    } == {(8 * 64) ** 2}
    assert identity_error(model.apply(embeddings_df)) < 1e-14


def test_small_components_stay_precise_with_extreme_outlier_regardless_of_partitioning(
    spark,
):
    vectors = [
        *np.random.default_rng(1).normal(size=(40, 4)).tolist(),
        [1e16, 0.0, 0.0, 0.0],
    ]
    embeddings_df = make_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings_df)
    repartitioned_model = fit_whitening(embeddings_df.repartition(7))
    assert (
        np.array_equal(model.components, repartitioned_model.components)
        and model.variances[0] > 1e30 * model.variances[1]
    )
    assert identity_error(model.apply(embeddings_df)) < 1e-12
    x = np.array(
        [[math.floor(64 * entry) for entry in vector] for vector in vectors], object
    )
    expected = [
        deviation if deviation < 10**38 else None
        for deviation in ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ]
    assert [
        row.deviation
        for _, row in sorted(
            collect_by_id(model.apply(embeddings_df), "vec_id").items()
        )
    ] == expected


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]] * 3])
def test_input_without_variance_yields_no_components(spark, tmp_path, vectors):
    make_embeddings_df(spark, vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
