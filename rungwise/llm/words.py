"""Process text of any length in chunks, without materializing all words as Python objects."""

import re
from collections.abc import Iterator
from itertools import chain
from typing import AnyStr

import numpy as np
from xxhash import xxh3_64_intdigest

_WHITE_SPACE = re.compile(rb"\s")


def split_chunks(
    text: AnyStr, boundary: re.Pattern, size: int = 1 << 18
) -> Iterator[AnyStr]:
    """Yield chunks that end just before the first ``boundary`` match after ``size`` characters."""
    start = 0
    while start < len(text):
        match = boundary.search(text, start + size)
        end = match.start() if match else len(text)
        yield text[start:end]
        start = end


def split_words(text: bytes) -> Iterator[bytes]:
    """Lazily split text into words on ASCII whitespace."""
    return chain.from_iterable(map(bytes.split, split_chunks(text, _WHITE_SPACE)))


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word after ASCII lowercasing."""
    return np.fromiter(map(xxh3_64_intdigest, split_words(text.lower())), np.uint64)
