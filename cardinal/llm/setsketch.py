"""SetSketch registers of shingle sets: exponentially spaced, truncated minima.

Register i of a set is ``floor(1 - log_b(min over elements of h_i))``, clipped to 16 bits, where the
``h_i`` are independent exponential hash values. Registers of a union are the larger of the two
registers, so sketches merge. Two sets agree in a register with a probability that follows their
Jaccard similarity (for a base near 1 nearly equal to it), so groups of registers serve as keys for
candidate search, and the counts of larger, smaller and equal registers give the likelihood of any
similarity once both set sizes are known.
"""

from __future__ import annotations

import numpy as np

from cardinal.llm.texts import mix

BASE = 1.02
RATE = 20.0
REGISTERS = 128
BAND = 4  # registers in a band: a pair of similarity 0.75 shares none of 32 bands once in 250,000 times
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = np.random.Generator(np.random.PCG64(8)).integers(1, 2**63, REGISTERS, dtype=np.uint64)


def sketch(elements: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for k in range(0, len(elements), 512):
        np.minimum(least, (elements[k:k + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    shares = (least.astype(np.float64) + 1) / 2.0**64
    waits = -np.log1p(-np.minimum(shares, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, 65535).astype(np.uint16)


def bands(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers; equal keys make two sets candidates."""
    words = np.ascontiguousarray(registers).view(np.uint64)  # four 16-bit registers each
    return mix(mix(words) + np.arange(1, len(words) + 1, dtype=np.uint64) * _FACTORS[0]).view(np.int64)


_GRID = np.linspace(0.0, 1.0, 101)


def _more(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def rejects(left: np.ndarray, right: np.ndarray, sizes: tuple[np.ndarray, np.ndarray], least: float,
            margin: float = 12.0) -> np.ndarray:
    """Pairs of sketches whose similarity is certainly below ``least``.

    ``left`` and ``right`` hold a row of registers for each pair. With u and v the sets' shares of
    the summed sizes, a register of the first is larger with probability p(u - vJ), smaller with
    p(v - uJ). A pair is rejected if its best similarity is below ``least`` and more likely than
    every similarity from there on by a factor of e**margin (an error of about one in a million).
    """
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    u = (sizes[0] / (sizes[0] + sizes[1]))[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    grid = _GRID[None, :] * most
    p = np.maximum(_more(u - v * grid), 1e-9)
    q = np.maximum(_more(v - u * grid), 1e-9)
    same = np.maximum(1 - p - q, 1e-9)
    fit = above[:, None] * np.log(p) + below[:, None] * np.log(q) \
        + (left.shape[1] - above - below)[:, None] * np.log(same)
    allowed = np.where(grid >= least, fit, -np.inf).max(axis=1)
    return (most[:, 0] < least) | (fit.max(axis=1) - allowed > margin)
