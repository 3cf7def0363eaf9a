"""Fixed-size vectors of hashed character sequences, counted over whole texts."""

from __future__ import annotations

import numpy as np

CHARS_AT_ONCE = 1 << 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def gram_counts(points: np.ndarray, length: int, size: int) -> np.ndarray:
    """How often each of ``size`` hash values occurs among the runs of ``length`` code points."""
    counts = np.zeros(size, dtype=np.int64)
    for i in range(0, max(0, len(points) - length + 1), CHARS_AT_ONCE):
        part = points[i:i + CHARS_AT_ONCE + length - 1]
        width = len(part) - length + 1
        mixed = np.zeros(width, dtype=np.uint32)
        for k in range(length):
            mixed = (mixed ^ part[k:k + width]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed % np.uint32(size), minlength=size)
    return counts


def gathered(flat: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists with the numbers ``at``, one after the other, and where each ends; list i is ``flat[ends[i]:ends[i + 1]]``."""
    sizes = ends[at + 1] - ends[at]
    done = np.concatenate(([0], np.cumsum(sizes)))
    return flat[np.repeat(ends[at] - done[:-1], sizes) + np.arange(done[-1])], done
