"""Words of a text and their 64-bit hashes, shared by the operators that compare or count words.

A word is a longest run of bytes other than ASCII white space, with A-Z lower-cased; other
letters stay as they are.
"""

from __future__ import annotations

import numpy as np
import xxhash

from roadtrace.llm.memo import Memo

CACHED = 250_000


def split_words(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8; a null text has none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


WORD_HASHES = Memo(xxhash.xxh3_64_intdigest, CACHED)


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    WORD_HASHES.trim()
    return np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
