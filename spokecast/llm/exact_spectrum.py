"""Eigenvalues and eigenvectors of a positive semi-definite integer matrix, from its exact characteristic polynomial.

Matrices are NumPy arrays of Python integers, and polynomials are coefficient lists in ascending order of degree.
"""

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import pairwise

import numpy as np

# Roots are refined to this many significant bits. Roots that agree to half this precision are treated as equal.
_ROOT_BITS = 128
_GUARD_DIGITS = 60


def select_prime_moduli(matrix: np.ndarray) -> list[int]:
    """Return primes below 2 ** 31 whose product exceeds twice any coefficient of the characteristic polynomial.

    The coefficients are sums of principal minors, and each minor is bounded by the product of its diagonal.
    """
    remaining = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    primes = []
    candidate = 2**31 - 1
    divisors = np.arange(3, math.isqrt(2**31) + 1, 2)
    while remaining:
        if (candidate % divisors).all():
            primes.append(candidate)
            remaining //= candidate
        candidate -= 2
    return primes


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo a prime, using the Hessenberg leading-minor recurrence."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    minors = np.zeros((len(hessenberg) + 1, len(hessenberg) + 1), np.int64)
    minors[0, 0], subdiagonal_products = 1, np.empty(0, np.int64)
    for size in range(len(hessenberg)):
        # Products of the subdiagonal entries from each earlier column up to this one.
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[size, size - 1] % prime, 1
        )
        weights = subdiagonal_products * hessenberg[: size + 1, size] % prime
        lower_terms = (weights[:, None] * minors[: size + 1] % prime).sum(axis=0)
        minors[size + 1] = (np.roll(minors[size], 1) - lower_terms) % prime
    return minors[-1]


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero all entries below the first subdiagonal in place, using similarity transforms modulo ``prime``."""
    for row in range(1, len(matrix) - 1):
        pivots = np.flatnonzero(matrix[row:, row - 1]) + row
        if len(pivots):
            swap_idx = [row, pivots[0]]
            matrix[swap_idx] = matrix[swap_idx[::-1]]
            matrix[:, swap_idx] = matrix[:, swap_idx[::-1]]
            factors = (
                matrix[row + 1 :, row - 1]
                * pow(int(matrix[row, row - 1]), -1, prime)
                % prime
            )
            matrix[row + 1 :] = (
                matrix[row + 1 :] - factors[:, None] * matrix[row]
            ) % prime
            matrix[:, row] = (
                matrix[:, row] + (matrix[:, row + 1 :] * factors % prime).sum(axis=1)
            ) % prime
    return matrix


def chinese_remainder(residues: dict[int, Sequence[int]]) -> list[int]:
    """Reconstruct the integers of smallest absolute value that have the given residues modulo each prime."""
    modulus = math.prod(residues)
    weights = [
        modulus // prime * pow(modulus // prime, -1, prime) for prime in residues
    ]
    sums = (
        sum(weight * int(residue) for weight, residue in zip(weights, column))
        for column in zip(*residues.values())
    )
    return [(total + modulus // 2) % modulus - modulus // 2 for total in sums]


def largest_roots(polynomial: Sequence[int], count: int) -> list[tuple[Fraction, int]]:
    """Return the ``count`` largest positive roots in descending order, as (root, multiplicity) pairs.

    All roots of the polynomial must be real and non-negative.
    """
    roots = []
    for root, multiplicity in _iter_roots_descending(polynomial):
        if roots and roots[-1][0] - root <= root / 2 ** (_ROOT_BITS // 2):
            root, prev_multiplicity = roots.pop()
            multiplicity = multiplicity + prev_multiplicity
            count = count + prev_multiplicity
        roots.append((root, min(multiplicity, count)))
        if (count := count - multiplicity) <= 0:
            break
    return roots


def _iter_roots_descending(polynomial: Sequence[int]) -> Iterator[tuple[Fraction, int]]:
    """Yield the positive roots by scaling them onto an integer grid and bisecting with exact root counts and signs."""
    nonzero = [coefficient for coefficient in polynomial if coefficient]
    degree = len(nonzero) - 1
    if not degree:
        return
    # The reciprocals of the roots sum to the ratio of the two lowest-order coefficients, up to sign.
    shift = _ROOT_BITS + abs(nonzero[1] // nonzero[0]).bit_length() + 1
    scaled = [
        coefficient << shift * (degree - power)
        for power, coefficient in enumerate(nonzero)
    ]
    # Each entry holds an interval (low, high] and the number of roots above each endpoint.
    intervals = [(0, -scaled[-2], degree, 0)]
    while intervals:
        low, high, above_low, above_high = intervals.pop()
        if above_low == above_high:
            continue
        if high - low <= high >> _ROOT_BITS:
            yield Fraction(high, 2**shift), above_low - above_high
            continue
        middle = (low + high) // 2
        if above_low - above_high > 1:
            above_middle = _count_roots_above(scaled, middle)
        else:
            above_middle = (
                above_low
                if _evaluate_polynomial(scaled, middle) * (-1) ** above_low > 0
                else above_high
            )
        intervals += [
            (low, middle, above_low, above_middle),
            (middle, high, above_middle, above_high),
        ]


def _count_roots_above(polynomial: list[int], point: int) -> int:
    """Count roots above ``point`` using a Taylor shift and Descartes' rule of signs; exact if all roots are real."""
    shifted = list(polynomial)
    for min_power in range(len(shifted) - 1):
        for power in range(len(shifted) - 2, min_power - 1, -1):
            shifted[power] += point * shifted[power + 1]
    return sum(
        prev != curr
        for prev, curr in pairwise(
            coefficient > 0 for coefficient in shifted if coefficient
        )
    )


def _evaluate_polynomial(polynomial: list[int], point: int) -> int:
    value = 0
    for coefficient in reversed(polynomial):
        value = value * point + coefficient
    return value


def null_space(matrix: np.ndarray, root: Fraction, count: int) -> np.ndarray:
    """Return ``count`` orthonormal row vectors in the null space of ``matrix - root * I``.

    Each row's largest-magnitude entry is positive. Inverse iteration runs with enough decimal digits for the
    result to be accurate to double precision, however close together or far apart the eigenvalues are.
    """
    with localcontext(
        prec=_GUARD_DIGITS + math.ceil(math.log10(1 + matrix.trace() // root))
    ):
        eigenvalue = Decimal(root.numerator) / root.denominator
        shifted = matrix * Decimal(1) - np.identity(len(matrix), object) * eigenvalue
        lu, permutation = _lu_decompose(shifted, tiny=eigenvalue.scaleb(-_GUARD_DIGITS))
        vectors = (
            np.random.default_rng(0)
            .integers(-(2**30), 2**30, (len(matrix), count))
            .astype(object)
        )
        for _ in range(3):
            vectors = _orthonormalise(_lu_solve(lu, vectors[permutation]))
    basis = vectors.T.astype(float)
    return (
        basis * np.sign(basis[np.arange(count), np.abs(basis).argmax(axis=1)])[:, None]
    )


def _lu_decompose(lu: np.ndarray, tiny: Decimal) -> tuple[np.ndarray, np.ndarray]:
    """Compute the LU factors in place and return them with the row permutation. Near-zero pivots become ``tiny``."""
    permutation = np.arange(len(lu))
    for row in range(len(lu)):
        swap_idx = [row, row + np.abs(lu[row:, row]).argmax()]
        lu[swap_idx], permutation[swap_idx] = (
            lu[swap_idx[::-1]],
            permutation[swap_idx[::-1]],
        )
        if abs(lu[row, row]) < tiny:
            lu[row, row] = tiny
        lu[row + 1 :, row] /= lu[row, row]
        lu[row + 1 :, row + 1 :] -= np.outer(lu[row + 1 :, row], lu[row, row + 1 :])
    return lu, permutation


def _lu_solve(lu: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    for row in range(len(lu)):
        rhs[row + 1 :] -= np.outer(lu[row + 1 :, row], rhs[row])
    for row in reversed(range(len(lu))):
        rhs[row] /= lu[row, row]
        rhs[:row] -= np.outer(lu[:row, row], rhs[row])
    return rhs


def _orthonormalise(vectors: np.ndarray) -> np.ndarray:
    for column, vector in enumerate(vectors.T):
        vector /= (vector @ vector).sqrt()
        vectors[:, column + 1 :] -= np.outer(vector, vector @ vectors[:, column + 1 :])
    return vectors
