"""Sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pandas as pd

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words in ``text``.

    Words are what white space separates; A-Z count as a-z. A text with fewer
    words is one shingle; a text without any, or null, has the empty set.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)
    size = min(words, len(hashes))
    runs = len(hashes) - size + 1
    rolled = np.full(runs, size, np.uint64)
    for k in range(size):
        rolled = (rolled ^ hashes[k : k + runs]) * MULTIPLIER
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)
