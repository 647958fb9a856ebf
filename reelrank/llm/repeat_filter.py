"""Which 64-bit keys may occur more than once: merged partition sketches.

A sketch has one or more rows of cells that count to two; a key adds one to
a cell of each row, and the smallest of its cells never underestimates how
often it came.  Partitions send only the cells they touched, in compressed
lists cut by cell range; each range is merged by itself.  What remains is
one bit for a cell ("two or more"), which is broadcast in compressed form.

The width follows the number of keys up to ``MAX_WIDTH_LOG2``, so the
broadcast has a fixed bound (two rows: 128 MB).  Beyond about 500 million
keys the cells fill up and more single keys pass as repeated.  That costs
shuffle in what follows, never a repeated key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reelrank.llm.batches import small_batches
from reelrank.llm.words import odd_multipliers

MAX_WIDTH_LOG2 = 29
MIN_WIDTH_LOG2 = 20
SHARD_LOG2 = 20          # cells of a range that is merged by itself
FLUSH_KEYS = 4_000_000   # keys that a task gathers before it sends their cells


@dataclass(frozen=True)
class Shape:
    rows: int
    width_log2: int

    @classmethod
    def for_keys(cls, keys: int, rows: int) -> Shape:
        """At least four cells a key in each row, within the bounds."""
        wanted = max(1, 4 * keys - 1).bit_length()
        return cls(rows, min(MAX_WIDTH_LOG2, max(MIN_WIDTH_LOG2, wanted)))

    def cells(self, keys: np.ndarray) -> list[np.ndarray]:
        """For each row the cell of every key, numbered through all rows."""
        shift = np.uint64(64 - self.width_log2)
        return [((keys * factor) >> shift) + np.uint64(row << self.width_log2)
                for row, factor in enumerate(odd_multipliers(self.rows, seed=71))]


def maybe_repeated(keys: np.ndarray, bits: np.ndarray, shape: Shape) -> np.ndarray:
    """True where every cell of the key was hit twice or more."""
    found = np.ones(len(keys), bool)
    for cells in shape.cells(keys):
        found &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


@dataclass(frozen=True)
class Sketch:
    """The merged sketch: compressed bits by cell range, as a broadcast."""

    shape: Shape
    parts: Broadcast

    def bits(self) -> np.ndarray:
        """The bits in one array; a task unpacks them once."""
        step = 2**SHARD_LOG2 >> 3
        bits = np.zeros(self.shape.rows << self.shape.width_log2 >> 3, np.uint8)
        for shard, packed in self.parts.value:
            bits[shard * step:(shard + 1) * step] = np.frombuffer(
                pa.decompress(packed, decompressed_size=step, codec="zstd"), np.uint8)
        return bits

    def maybe_repeated(self, keys: np.ndarray) -> np.ndarray:
        """True where every cell of the key was hit twice or more.

        Unpacks one range of cells after another, so it takes little memory;
        made for many keys at a time.
        """
        alive = np.arange(len(keys))
        for row, factor in enumerate(odd_multipliers(self.shape.rows, seed=71)):
            cells = (keys[alive] * factor) >> np.uint64(64 - self.shape.width_log2)
            ranges = (cells >> np.uint64(SHARD_LOG2)).astype(np.uint16)
            order = np.argsort(ranges, kind="stable")
            starts = np.searchsorted(ranges[order], np.arange((1 << self.shape.width_log2 - SHARD_LOG2) + 1))
            inside = (cells & np.uint64(2**SHARD_LOG2 - 1)).astype(np.uint32)
            hit = np.zeros(len(alive), bool)
            first = row << self.shape.width_log2 - SHARD_LOG2
            for shard, packed in self.parts.value:
                if 0 <= shard - first < len(starts) - 1:
                    mine = order[starts[shard - first]:starts[shard - first + 1]]
                    if len(mine):
                        bits = np.frombuffer(pa.decompress(packed, decompressed_size=2**SHARD_LOG2 >> 3, codec="zstd"), np.uint8)
                        hit[mine] = (bits[inside[mine] >> 3] >> (inside[mine] & 7).astype(np.uint8)) & 1 == 1
            alive = alive[hit]
        found = np.zeros(len(keys), bool)
        found[alive] = True
        return found


def _touched(keys: np.ndarray, shape: Shape) -> pa.RecordBatch:
    """The cells of the keys, each named twice at most, by cell range."""
    cells = np.empty(shape.rows * len(keys), np.uint32 if shape.rows << shape.width_log2 <= 2**32 else np.uint64)
    for row, factor in enumerate(odd_multipliers(shape.rows, seed=71)):
        cells[row * len(keys):(row + 1) * len(keys)] = (
            ((keys * factor) >> np.uint64(64 - shape.width_log2)) + np.uint64(row << shape.width_log2))
    cells.sort()
    third = np.zeros(len(cells), bool)
    third[2:] = cells[2:] == cells[:-2]
    cells = cells[~third]
    shards = cells >> SHARD_LOG2
    starts = np.flatnonzero(np.diff(shards, prepend=shards[:1] + 1))
    packed, sizes = [], []
    for part in np.split((cells & (2**SHARD_LOG2 - 1)).astype(np.uint32), starts[1:]):
        steps = np.diff(part, prepend=np.uint32(0))
        planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T)
        packed.append(pa.compress(planes.tobytes(), codec="zstd", asbytes=True))
        sizes.append(len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(shards[starts].astype(np.int32)), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())],
        ["shard", "cells", "packed"])


def _unpacked(size: int, packed: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=4 * size, codec="zstd"), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(4, size).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows of one range after another; returns the bits for "two or more"."""
    current, once, twice = None, None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([current], pa.int32()),
             pa.array([pa.compress(np.packbits(twice, bitorder="little").tobytes(), codec="zstd", asbytes=True)])],
            ["shard", "bits"])

    for batch in batches:
        for shard, size, packed in zip(*(column.to_pylist() for column in batch.columns)):
            if shard != current:
                if current is not None:
                    yield result()
                current, once, twice = shard, np.zeros(2**SHARD_LOG2, bool), np.zeros(2**SHARD_LOG2, bool)
            cells = _unpacked(size, packed)
            twice[cells[once[cells]]] = True
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            once[cells] = True
    if current is not None:
        yield result()


def build(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
          shape: Shape) -> Sketch:
    """Sketch the keys that keys_of takes from the batches of rows."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0

        def gathered() -> np.ndarray:
            keys = np.concatenate(waiting)
            waiting.clear()
            return keys

        for batch in batches:
            for keys in keys_of(batch):
                waiting.append(keys)
                count += len(keys)
                if count >= FLUSH_KEYS:
                    yield _touched(gathered(), shape)
                    count = 0
        if count:
            yield _touched(gathered(), shape)

    merged = (rows.mapInArrow(sketched, "shard int, cells int, packed binary")
              .repartition("shard").sortWithinPartitions("shard")
              .mapInArrow(_merged, "shard int, bits binary"))
    with small_batches(rows.sparkSession):
        parts = [(shard, bytes(bits)) for shard, bits in merged.collect()]
    return Sketch(shape, rows.sparkSession.sparkContext.broadcast(parts))
