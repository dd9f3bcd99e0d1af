"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the matrix, shifted into its spectrum, is 1 on all eigenvectors above the shift and -1
on those below. So it gives a projector on either part; each part is split again until single vectors are left.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps with QR."""
    size, eye = len(a), np.eye(len(a))
    x, low = a / np.linalg.norm(a), EPS  # singular values lie between low and 1
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        r = np.sqrt(1 + d)
        p = r + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * r)) / 2
        q = (p - 1) ** 2 / 4
        s = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(s) * x, eye]))[0]
        new = q / s * x + (p - q / s) / np.sqrt(s) * basis[:size] @ basis[size:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + s * low**2))
        if low > 1 - 10 * EPS and np.linalg.norm(new - x) < size * 10 * EPS:
            return new
        if low == 1 and np.linalg.norm(new - x) < 1e-5:  # steps converge cubically: the next one changes nothing
            return new
        x = new


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces: the one with the larger eigenvalues, and the other."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / size
    start = np.random.default_rng(size).standard_normal((size, size))
    for step in (0, 0.31, -0.31, 0.17, -0.17, 0.47, -0.47):  # another shift if one hits an eigenvalue
        projector = (polar(a - (mean + step * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    upper = np.linalg.qr(projector @ start[:, :rank])[0]
    basis = np.linalg.qr(projector @ upper, mode="complete")[0]
    return basis[:, :rank], basis[:, rank:]


def leading(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale, found = np.linalg.norm(a), []
    parts = [np.eye(len(a))]  # bases of subspaces, largest eigenvalues last
    while parts and len(found) < count:
        basis = parts.pop()
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        size = len(inner)
        if size == 1 or np.linalg.norm(inner - np.trace(inner) / size * np.eye(size)) <= 4 * size * EPS * scale:
            found += list(basis.T)  # one vector, or equal eigenvalues, for which any basis does
            continue
        upper, lower = split(inner)
        parts += [basis @ lower, basis @ upper]
    vectors = np.array(found[:count]).reshape(-1, len(a)).T
    return np.einsum("ij,ij->j", vectors, a @ vectors), vectors
