"""Leading eigenvectors of a symmetric matrix by contour integration.

The integral of (zI - A)^-1 along a closed curve projects onto the eigenvectors whose
eigenvalues lie inside.  A few complex shifted solves approximate it; Rayleigh-Ritz on
the projected vectors gives the eigenpairs, and repeating both sharpens them.  How many
eigenvalues an interval holds follows from the inertia of the shifted matrices, so none
can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Solves on one half of the curve; the other half is its mirror image.
NODES = 8
# An interval with more eigenvalues is split while they can be told apart.
MOST_INSIDE = 16
# Eigenvalues below this share of the largest possible one count as zero.
ZERO = 1e-12
ROUNDS = 12


def positive_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive: those of its first
    block and those of what remains after eliminating it."""
    half = len(matrix) // 2
    if not half:
        return int(matrix[0, 0] > 0)
    first, cross = matrix[:half, :half], matrix[:half, half:]
    rest = matrix[half:, half:] - cross.T @ np.linalg.solve(first, cross)
    return positive_eigenvalues(first) + positive_eigenvalues((rest + rest.T) / 2)


def _count_above(matrix: np.ndarray, shift: float) -> tuple[float, int]:
    """A shift near the given one that lies clearly between eigenvalues, and how many are above it."""
    eye = np.eye(len(matrix))
    while True:
        try:
            counts = {positive_eigenvalues(matrix - s * eye) for s in (shift, shift * (1 - 1e-9), shift * (1 + 1e-9))}
            if len(counts) == 1:
                return shift, counts.pop()
        except np.linalg.LinAlgError:  # the shift is an eigenvalue of a block
            pass
        shift *= 1 + 1e-4


def leading_intervals(matrix: np.ndarray, count: int) -> Iterator[tuple[float, float, int]]:
    """(low, high, eigenvalues inside), from the top until ``count`` are covered."""
    top = float(np.abs(matrix).sum(1).max()) * 1.001
    if not top:
        return
    low, above = _count_above(matrix, ZERO * top)
    open_intervals, covered = [(low, above, top, 0)], 0
    while open_intervals and covered < count:
        low, above_low, high, above_high = open_intervals.pop()
        inside = above_low - above_high
        if inside and (high > 4 * low or inside > MOST_INSIDE and high > 1.001 * low):
            middle, above = _count_above(matrix, (low * high) ** 0.5)
            open_intervals += [(low, above_low, middle, above), (middle, above, high, above_high)]
        elif inside:
            covered += inside
            yield low, high, inside


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The ``inside`` unit eigenvectors with eigenvalues between ``low`` and ``high``, as columns."""
    size, rng = len(matrix), np.random.default_rng(0)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(0.5j * np.pi * (1 + nodes))
    exact = 1e-16 * size**0.5 * np.abs(matrix).sum(1).max()
    width = inside + max(8, inside // 2)
    while True:
        width = min(width, size)
        basis, error = rng.standard_normal((size, width)), np.inf
        for _ in range(ROUNDS):
            solved = (np.linalg.solve((centre + t) * np.eye(size) - matrix, basis) for t in turns)
            basis, _ = np.linalg.qr(sum(w / 2 * (t * s).real for w, t, s in zip(weights, turns, solved)))
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ turned
            within = (values > low) & (values < high)
            before, error = error, np.abs(matrix @ basis[:, within] - basis[:, within] * values[within]).max(initial=0)
            if within.sum() == inside and (error <= exact or before <= 2 * error < 1e4 * exact):
                return basis[:, within]
        if width == size:
            raise ArithmeticError(f"{within.sum()} of {inside} eigenvalues found between {low} and {high}")
        width *= 2


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns): ``count``, or as many as are
    above zero."""
    found = [eigenvectors_between(matrix, *interval) for interval in leading_intervals(matrix, count)]
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # Once more on all of them, so that vectors of different intervals are orthogonal too.
    basis, _ = np.linalg.qr(np.hstack(found))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:count], (basis @ turned)[:, ::-1][:, :count]
