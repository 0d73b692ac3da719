"""Vectorised word hashes of whole texts."""

from __future__ import annotations

import numpy as np

STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)
# ASCII letters and digits and all bytes of other scripts belong to words.
IN_WORD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_powers = [np.ones(1, "u8"), np.ones(1, "u8")]


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((STEP, STEP_INVERSE)):
            steps = np.full(max(n, 1 << 20), base, "u8")
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def split_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes of all texts, where each word begins, its size, and each text's first word.

    The last array has one entry more than there are texts.
    """
    parts = [(t or "").lower().encode("utf-8", "surrogatepass").translate(IN_WORD) for t in texts]
    ends = np.cumsum([0] + [len(p) + 1 for p in parts])
    raw = np.frombuffer(b" " + b" ".join(parts) + b" ", "u1")
    borders = np.flatnonzero((raw[1:] != 32) != (raw[:-1] != 32)) + 1
    first = borders[::2]
    return raw, first, borders[1::2] - first, np.searchsorted(first, ends + 1)


def hashes_at(raw: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each word that begins at the given places."""
    if not len(first):
        return np.zeros(0, "u8")
    up, down = _powers_up_to(len(raw))
    value = np.where(raw != 32, raw, 0).astype("u8")
    value *= up[:len(raw)]
    return mixed(np.add.reduceat(value, first) * down[first])


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's begin, with the end of the last."""
    raw, first, _, starts = split_words(texts)
    return hashes_at(raw, first), starts


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    n = max(len(words) - size + 1, 1)
    total = np.zeros(n, "u8")
    for j in range(min(size, len(words))):
        total = (total + words[j:j + n]) * np.uint64(STEP)
    return mixed(total)
