"""Leading eigenvectors of a symmetric matrix by contour integration (the FEAST method).

The integral of ``(z I - A)^-1`` along a circle around an interval of the real axis projects onto
the eigenvectors whose eigenvalues lie inside. A few quadrature nodes on the circle, each a
solve with a complex shift, approximate that projection; the Rayleigh-Ritz method extracts the
eigenpairs from the projected vectors, which then start the next pass. How many eigenvalues an interval
holds is known beforehand from the inertia of shifted matrices, which chooses the interval and
proves afterwards that no eigenpair was missed.
"""

from __future__ import annotations

import numpy as np

#: Quadrature nodes on the upper half of the circle; the lower half mirrors them.
NODES = 8

#: Eigenvalues nearer to each other than this share of the greatest are searched together.
GAP = 1e-6

#: Passes after which the search gives up.
PASSES = 60


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a positive semidefinite matrix, falling, and their
    unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out, so that fewer may come back. Where
    equal eigenvalues stand at the end, any vectors of their common space are returned.
    """
    scale = float(np.trace(matrix))
    if not scale > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    a = matrix / scale  # all eigenvalues now lie between 0 and 1
    diagonal, beside = tridiagonal(a)
    zero = len(a) * np.finfo(float).eps

    def above(bound: float) -> int:
        return len(a) - eigenvalues_below(diagonal, beside, bound)

    wanted = inside = min(wanted, above(zero))
    greatest, last = (_edge(above, n, zero / 2, 1 + zero)[0] for n in (1, inside))
    # The interval ends in the first gap below the wanted eigenvalues that rounding cannot close.
    while inside < len(a) and last - (following := _edge(above, inside + 1, -zero, last)[1]) < GAP * greatest:
        inside, last = max(inside + 1, above(following - zero)), following
    low = (last + following) / 2 if inside < len(a) else last / 2
    values, vectors = _eigenpairs_within(a, low, greatest + (greatest - low) / 8, inside)
    return values[:wanted] * scale, vectors[:, :wanted]


def _edge(above, count: int, low: float, high: float) -> tuple[float, float]:
    """Halve an interval down to rounding: ``count`` eigenvalues or more exceed its lower end and
    fewer its upper end."""
    while high - low > 4 * np.finfo(float).eps * max(high, 1e-9):
        middle = (low + high) / 2
        if above(middle) >= count:
            low = middle
        else:
            high = middle
    return low, high


def _eigenpairs_within(a: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    size = len(a)
    width = min(size, max(2 * inside, inside + 8))
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (points + 1)) * (high - low) / 2
    shifted = [np.linalg.inv(((low + high) / 2 + t) * np.eye(size) - a) for t in turn]
    filtered = sum((w / 2 * t * s).real for w, t, s in zip(weights, turn, shifted))
    vectors = np.random.default_rng(7).standard_normal((size, width))
    for _ in range(PASSES):
        basis = np.linalg.qr(filtered @ vectors)[0]
        values, mixed = np.linalg.eigh(basis.T @ a @ basis)
        vectors = basis @ mixed
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        off = a @ vectors[:, found] - vectors[:, found] * values[found]
        if len(found) == inside and np.abs(off).max() <= size * np.finfo(float).eps:
            return values[found], vectors[:, found]
    raise ArithmeticError(f"found {len(found)} of {inside} eigenpairs to full precision")


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of ``a``, by
    Householder reflections."""
    a = a.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, bound: float) -> int:
    """Inertia: the negative pivots in the elimination of the tridiagonal matrix less ``bound``
    count its eigenvalues below that."""
    count, pivot = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = d - bound - b * b / pivot
        if abs(pivot) < 1e-290:
            pivot = -1e-290
        count += pivot < 0
    return count
