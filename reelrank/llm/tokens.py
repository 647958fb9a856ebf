"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

The tokenizer must drop white space and letter case, as word BPE does: then
words can't influence each other, and each distinct word needs to be encoded
only once in a Python process.  New words are encoded many at a time, with a
zero byte as a word of its own between them.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

REMEMBERED_WORDS = 1_000_000
WORDS_AT_ONCE = 200


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's file as a broadcast, so that only the driver needs the path."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordEncoder:
    """Encodes words and remembers their ids as little-endian 32-bit numbers."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are the unit of parallel work
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.between, = self.tokenizer.encode("\0", add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words; those with a zero byte inside go one by one."""
        plain = [word for word in words if b"\0" not in word]
        groups = [plain[at:at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)]
        groups += [[word] for word in words if b"\0" in word]
        encoded = self.tokenizer.encode_batch_fast(
            [b" \0 ".join(group).decode("utf-8", "replace") for group in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded):
            ids = np.array(found.ids, "<u4")
            raw = ids.tobytes()
            ends = [*(4 * np.flatnonzero(ids == self.between)).tolist(), len(raw)] if len(group) > 1 else [len(raw)]
            self.known.update(zip(group, (raw[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends))))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, four bytes a token."""
        words = [text.lower().split() for text in texts]  # lowers ASCII letters only
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, part)) for part in words]


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)
