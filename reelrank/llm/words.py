"""Words of Arrow text columns and 64-bit hashes of them.

A word is a run of characters other than space and the controls from tab
to carriage return.  bytes.split() cuts at exactly those six characters,
so words come as UTF-8 bytes and other Unicode blanks stay inside words.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(kind).to_pylist()]


def hashes(words: Iterable[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, count)


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Random odd 64-bit factors, the same in every process for one seed."""
    draws = np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, count, dtype=np.uint64)
    return draws * np.uint64(2) + np.uint64(1)


def run_hashes(word_hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A hash for every run of len(factors) consecutive words (multilinear, modulo 2**64)."""
    runs = len(word_hashes) - len(factors) + 1
    if runs <= 0:
        return np.empty(0, np.uint64)
    total = word_hashes[:runs] * factors[0]
    for k in range(1, len(factors)):
        total += word_hashes[k:k + runs] * factors[k]
    return total ^ (total >> np.uint64(32))
