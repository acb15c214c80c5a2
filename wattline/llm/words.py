"""Words of whole texts as stable 64-bit hashes, for work on word sequences."""

from __future__ import annotations

import numpy as np

KEPT_WORDS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word in turn: A-Z in lower case, words separated by ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the word sequences of length ``size``; none in fewer words."""
    if len(words) < size:
        return words[:0]
    hashed = words[:len(words) - size + 1]
    for i in range(1, size):
        hashed = (hashed ^ (hashed >> np.uint64(29))) * _MIX + words[i:len(words) - size + 1 + i]
    hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ (hashed >> np.uint64(32))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``size`` words; a text with fewer words has its
    whole sequence as the only one, and one without words has none."""
    words = word_hashes(text)
    return np.unique(sequence_hashes(words, max(1, min(size, len(words)))))
