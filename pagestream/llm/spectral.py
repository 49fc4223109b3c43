"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``A - s I`` is 1 on the eigenvectors above ``s`` and -1 on
those below.  It gives a projector onto either group, whose bases cut ``A`` in
two smaller matrices, until each holds a single eigenvalue.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Where to cut, in standard deviations of the eigenvalues from their mean.
_CUTS = (0.0, 0.21, -0.21, 0.47, -0.47, 0.83, -0.83)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition, by dynamically weighted Halley steps.

    Each step uses one QR decomposition and no inverse.  The weights follow a
    lower bound of the singular values, which reaches 1 in about six steps.
    """
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = _EPS
    while 1 - low > 4 * _EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(low * (a + b * square) / (1 + c * square), 1.0)
    return x


def _split(matrix: np.ndarray, mean: float, deviation: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a cut that no eigenvalue is on."""
    size = len(matrix)
    for cut in _CUTS:
        projector = (polar_factor(matrix - (mean + cut * deviation) * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.abs(projector @ projector - projector).max() < 1e-8:
            start = np.random.default_rng(0).standard_normal((size, above))
            start, _ = np.linalg.qr(projector @ start)
            basis, _ = np.linalg.qr(projector @ start, mode="complete")
            return basis[:, :above], basis[:, above:]
    return None


def largest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    The part above a cut is taken apart first, and parts below the last
    component asked for are not.  Equal eigenvalues get an orthonormal basis of
    their subspace.
    """
    scale = np.linalg.norm(matrix)
    parts = [(matrix, np.eye(len(matrix)))]
    values: list[float] = []
    vectors: list[np.ndarray] = []
    while parts and len(values) < count:
        part, basis = parts.pop()
        size = len(part)
        mean = np.trace(part) / size
        deviation = np.linalg.norm(part - mean * np.eye(size)) / np.sqrt(size)
        halves = _split(part, mean, deviation) if size > 1 and deviation > 4 * _EPS * scale else None
        if halves is None:
            order = np.argsort(-np.diag(part), kind="stable")
            values += np.diag(part)[order].tolist()
            vectors += list(basis.T[order])
            continue
        for half in reversed(halves):
            inner = half.T @ part @ half
            parts.append(((inner + inner.T) / 2, basis @ half))
    rows = np.array(vectors[:count]).reshape(-1, len(matrix))
    return np.array(values[:count]), rows
