"""Finds benchmark passages in documents, small changes included.

An edit changes at most eight of a passage's 8-grams.  So a copy within the
edit budget shares at least ``length - 7 - 8 * budget`` of them with the
passage, on diagonals close together.  Shared grams are counted in bands of
diagonals that overlap by half; only regions that reach the bound are
verified, by banded alignment.  A gram that a passage repeats is indexed once
for each stretch of half a band, so repetitive texts stay cheap.

Benchmarks are indexed in blocks of bounded size, one broadcast each, so
their number is free.

Defined results: null texts match nothing.  Passages under 16 bytes, without
blanks and punctuation, match only as the same whole words; those under 8
bytes, a word or two, are no evidence and match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.alignment import GRAM, GramIndex, align, apart, characters, grams, plain
from reelrank.llm.batches import stored
from reelrank.llm.words import utf8

EDIT_SHARE = 0.1         # edits for each byte of a passage
WHOLE_WORDS = 16         # bytes; shorter passages match only whole words
PLACES_AT_ONCE = 50_000  # of a text, when grams are looked up
BLOCK_BYTES = 4_000_000  # benchmark text in one index
MATCHES = "doc_id long, item_id long, start long, end long, edits int"


@dataclass
class Benchmark:
    items: list[int]
    passages: list[bytes]
    index: GramIndex
    budgets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Benchmark:
        known = sorted((item, passage) for item, text in rows if len(passage := plain(text.encode())) >= GRAM)
        lengths = np.array([len(passage) for _, passage in known], np.int64)
        # The bound has to stay above zero, so short passages get fewer edits.
        budgets = np.minimum((EDIT_SHARE * lengths).astype(np.int64), (lengths - GRAM) // GRAM)
        entries = []
        for (_, passage), budget in zip(known, budgets.tolist()):
            found = grams(passage)
            stretches = np.arange(len(found)) // (budget + 1)
            (values, stretches), first, times = np.unique(
                np.stack([found, stretches.astype(np.uint64)]), axis=1, return_index=True, return_counts=True)
            # The last bit tells that a gram repeats; its place is then that of the stretch.
            repeats = times > 1
            places = np.where(repeats, stretches.astype(np.int64) * (budget + 1), first)
            entries.append((values, places << 1 | repeats))
        return cls([item for item, _ in known], [passage for _, passage in known], GramIndex(entries), budgets,
                   lengths - GRAM + 1 - GRAM * budgets)

    def _regions(self, text: bytes) -> list[tuple[int, int]]:
        """(passage, first diagonal) of every two adjacent bands that share enough grams with a passage."""
        values, keys, counts = grams(text), [], []
        for at in range(0, len(values), PLACES_AT_ONCE):
            places, passages, entries = self.index.hits(values[at:at + PLACES_AT_ONCE])
            if not len(places):
                continue
            bands = (places + at - (entries >> 1)) // (self.budgets[passages] + 1) + (1 << 32) | passages << 34
            found, count = np.unique(bands, return_counts=True)
            keys += [found, found - 1]
            counts += [count, count]
            # A gram that repeats in its stretch may also lie in the band before.
            if len(repeated := bands[entries & 1 == 1]):
                found, count = np.unique(repeated, return_counts=True)
                keys.append(found - 2)
                counts.append(count)
        if not keys:
            return []
        regions, at = np.unique(np.concatenate(keys), return_inverse=True)
        owners = regions >> 34
        reached = np.bincount(at, np.concatenate(counts), len(regions)) >= self.bounds[owners]
        owners, bands = owners[reached], (regions[reached] & (1 << 34) - 1) - (1 << 32)
        return list(zip(owners.tolist(), (bands * (self.budgets[owners] + 1)).tolist()))

    def find(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each passage, in characters of the text."""
        searched, found = plain(text), []
        for owner, first in self._regions(searched):
            budget = int(self.budgets[owner])
            edits, start, end = align(self.passages[owner], searched, first - budget, 4 * budget + 2)
            if edits <= budget:
                found.append((edits, owner, start, end))
        if not found:
            return []
        written = text.decode("utf-8", "replace")
        places = characters(written)

        def inside_word(at: int) -> bool:
            return 0 < at < len(written) and written[at - 1].isalnum() and written[at].isalnum()

        spans = [(edits, owner, int(places[start]), int(places[end - 1]) + 1) for edits, owner, start, end in found]
        return [(self.items[owner], start, end, edits) for edits, owner, start, end in apart([
            span for span in spans if len(self.passages[span[1]]) >= WHOLE_WORDS
            or not inside_word(span[2]) and not inside_word(span[3])])]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Takes docs (doc_id, text) and benchmark (item_id, text).

    Returns doc_id, item_id, start and end (characters of the text) and
    edits for each passage found.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Benchmark.of([tuple(row) for row in rows]))

        def matched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                rows = []
                for row, text in enumerate(utf8(batch.column("text"))):
                    if matches := known.find(text):
                        doc_id = batch.column("doc_id")[row].as_py()
                        rows += [(doc_id, *match) for match in matches]
                if rows:
                    kinds = [pa.int64()] * 4 + [pa.int32()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                        ["doc_id", "item_id", "start", "end", "edits"])

        part = docs.mapInArrow(matched, MATCHES)
        found = part if found is None else found.unionByName(part)
    return stored(found, "benchmark-passages")
