"""Whitens embeddings: projects them on their leading components, each scaled to variance one.

Entries are rounded down to 64ths and, as far as statistics go, every
distinct vector counts once.  So copies of a vector, however many, don't bend
the components towards them.

Each task builds the spectrum of its distinct vectors step by step
(``spectrum``), and spectra are added up in two further steps, first in many
tasks, then in one.  The result is a good but rounded basis.  A last pass
over all distinct vectors measures their covariance in that basis, which
turns it into the components to double precision (Rayleigh-Ritz).

Defined results: a vector that is null, holds a null or an entry that isn't
finite, or has another length than most, is left out; entries beyond 2**62 / 64
count as that bound; components without variance are left out, so equal vectors
alone give no rows; an empty table gives an empty result.  Rows that repeat an
id, or have none, are whitened each for itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.spectrum import EPS, Spectrum
from reelrank.session import new_work_dir

STEPS = 64                # an entry counts in 64ths
SHIFT = 1_000_000         # added to every entry in results, which differences cancel
VECTORS_AT_ONCE = 8192    # vectors that enter a spectrum together
WIDTHS = (1, 2, 4, 8)     # bytes an entry may take in a stored vector
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def _grid(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of usable vectors in the batch, and their entries in whole 64ths."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(lengths == size)
    entries = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    usable = np.isfinite(entries).all(axis=1)
    return at[usable], np.clip(np.floor(entries[usable] * STEPS), -2.0**62, 2.0**62).astype(np.int64)


def _packed(rows: np.ndarray) -> list[bytes]:
    """Each vector in the fewest bytes that hold all its entries; equal vectors give equal bytes."""
    low, high = rows.min(axis=1), rows.max(axis=1)
    width = np.select([(low >= -2**(8 * w - 1)) & (high < 2**(8 * w - 1)) for w in WIDTHS[:3]], WIDTHS[:3], 8)
    packed = np.empty(len(rows), object)
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        raw, step = rows[at].astype(f"<i{w}").tobytes(), w * rows.shape[1]
        packed[at] = [raw[start:start + step] for start in range(0, len(raw), step)]
    return packed.tolist()


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    rows = column.to_pylist()
    found = np.empty((len(rows), size), np.int64)
    widths = np.fromiter(map(len, rows), int, len(rows)) // size
    for w in np.unique(widths):
        at = np.flatnonzero(widths == w)
        found[at] = np.frombuffer(b"".join(rows[k] for k in at), f"<i{w}").reshape(-1, size)
    return found


def _row(*arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(part).tobytes()]) for part in arrays],
                                      [f"part{k}" for k in range(len(arrays))])


def _total(rows: DataFrame, partial: Callable, add: Callable, parts: int) -> list[bytes] | None:
    """Reduce packed vectors to one row of arrays: by task, then in a few tasks, then in one."""
    schema = ", ".join(f"part{k} binary" for k in range(parts))
    few = max(1, int(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) ** 0.5))
    total = (rows.mapInArrow(partial, schema).repartition(few).mapInArrow(add, schema)
             .repartition(1).mapInArrow(add, schema).collect())
    return [bytes(part) for part in total[0]] if total else None


def _spectrum_row(sums: np.ndarray, found: Spectrum) -> pa.RecordBatch:
    return _row(np.append(sums, found.count), found.mean, found.values, found.vectors)


def fit_spectrum(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Number and exact sums of the packed vectors, and a basis near their components."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sums, held = Spectrum.empty(size), np.zeros(size, np.int64), []
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                rows = _unpacked(batch.column(0).slice(start, VECTORS_AT_ONCE), size)
                sums += rows.sum(axis=0)
                held.append(rows)
                if sum(map(len, held)) >= VECTORS_AT_ONCE:
                    found.add_vectors(np.concatenate(held).astype(np.float64))
                    held = []
        if held:
            found.add_vectors(np.concatenate(held).astype(np.float64))
        if found.count:
            yield _spectrum_row(sums, found)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sums = None, np.zeros(size, np.int64)
        for batch in batches:
            for whole, mean, values, basis in zip(*(column.to_pylist() for column in batch.columns)):
                whole = np.frombuffer(whole, np.int64)
                one = Spectrum(int(whole[-1]), np.frombuffer(mean), np.frombuffer(values),
                               np.frombuffer(basis).reshape(size, size))
                sums += whole[:-1]
                if found is None:
                    found = one
                else:
                    found.add_spectrum(one)
        if found is not None:
            yield _spectrum_row(sums, found)

    total = _total(vectors, partial, add, 4)
    if total is None:
        return None
    whole = np.frombuffer(total[0], np.int64)
    return int(whole[-1]), whole[:-1], np.linalg.qr(np.frombuffer(total[3]).reshape(size, size))[0]


def _covariance(vectors: DataFrame, count: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of the packed vectors in terms of the basis, centred before anything is multiplied."""
    size, width = basis.shape

    def added(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield _row(total)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def products() -> Iterator[np.ndarray]:
            for batch in batches:
                for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                    rows = _unpacked(batch.column(0).slice(start, VECTORS_AT_ONCE), size)
                    turned = ((count * rows - sums) / count) @ basis
                    yield turned.T @ turned
        yield from added(products())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from added(np.frombuffer(raw) for batch in batches for raw in batch.column(0).to_pylist())

    return np.frombuffer(_total(vectors, partial, add, 1)[0]).reshape(width, width) / count


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Project every usable embedding on the leading components of the distinct ones.

    Takes vec_id and embedding; returns one row for each vector and component
    (from 1, by falling variance): vec_id, component, n (distinct vectors),
    deviation (exact squared distance from the mean, times n * n * 64 * 64; null
    beyond 64 bits), whitened, explained (share of the total variance) and
    identity_error (how far the whitened covariance is from the identity).
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    size = rows.select(F.mode(F.when(F.size("embedding") > 0, F.size("embedding")))).first()[0]
    if size is None:
        return spark.createDataFrame([], RESULT)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = _grid(batch.column(0), size)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(_packed(found), pa.binary())], ["vector"])

    folder = new_work_dir(spark, "vectors")
    rows.select("embedding").mapInArrow(pack, "vector binary").distinct().write.parquet(folder)
    vectors = spark.read.schema("vector binary").parquet(folder)
    fitted = fit_spectrum(vectors, size)
    if fitted is None:
        return spark.createDataFrame([], RESULT)
    count, sums, basis = fitted
    values, turns = np.linalg.eigh(_covariance(vectors, count, sums, basis))
    total = values.sum()
    kept = [k for k in range(size - 1, -1, -1) if values[k] > size * EPS * total][:components]
    if not kept:
        return spark.createDataFrame([], RESULT)
    explained = values[kept] / total
    scaled = (basis @ turns[:, kept]) / np.sqrt(values[kept])
    error = float(np.abs(_covariance(vectors, count, sums, scaled) - np.eye(len(kept))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(1, len(kept) + 1, dtype=np.int32)
        for batch in batches:
            at, found = _grid(batch.column("embedding"), size)
            if not len(at):
                continue
            apart = count * found - sums
            near = (apart.astype(np.float64) ** 2).sum(axis=1)
            deviation = pa.array((apart * apart).sum(axis=1), mask=near >= 2.0**63)
            each = pa.array(np.repeat(np.arange(len(at)), len(kept)))
            whole = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(at)).take(each), pa.array(np.tile(numbers, len(at))),
                pa.array(np.full(whole, count)), deviation.take(each), pa.array(((apart / count) @ scaled).ravel()),
                pa.array(np.tile(explained, len(at))), pa.array(np.full(whole, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, RESULT)
