"""Keep only the best results of every search while a task reads its rows."""

from __future__ import annotations

import numpy as np


def best_rows(search: np.ndarray, score: np.ndarray, found: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each ``search`` number with the highest scores, ties by the
    smaller ``found``; sorted in that order."""
    order = np.lexsort((found, -score, search))
    search, score, found = search[order], score[order], found[order]
    kept = np.arange(len(search)) - np.searchsorted(search, search) < top
    return search[kept], score[kept], found[kept]


def raise_floors(floors: np.ndarray, search: np.ndarray, score: np.ndarray, top: int) -> None:
    """Set the floor of every search with ``top`` results to its lowest score. The rows
    are sorted as ``best_rows`` returns them."""
    full = np.flatnonzero(np.bincount(search, minlength=len(floors)) >= top)
    floors[full] = score[np.searchsorted(search, full, side="right") - 1]
