"""Removes passages that an earlier document already has.

A passage is a run of ``window`` consecutive words.  Of all documents that
hold a run, the one with the smallest doc_id keeps it; in the others every
word that such a run covers goes.  Runs are judged on the texts as given.

First the runs are sketched (repeat_filter), which rules out most runs that
occur once.  The second pass looks only at runs that may be repeated.  A
task settles the copies it holds itself and passes on just its smallest
doc_id for each run, so a run that a third of all documents share arrives
as one row a task, not as one row a document.

What goes from a document is stored as ranges of words, which take little room
even for long copies.  Only then are texts and ranges joined.

Defined results: a null text counts as empty; texts shorter than the window
stay whole; rows that repeat a doc_id are no copies of each other; a null
doc_id ranks after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from reelrank.llm import repeat_filter
from reelrank.llm.batches import stored
from reelrank.llm.words import hashes, odd_multipliers, run_hashes, utf8

LAST_ID = 2**63 - 1
LOOKED_UP_RUNS = 1_000_000  # runs that a task looks up in the sketch together
GATHERED_RUNS = 2_000_000   # repeated runs that a task holds before it passes them on
TEXTS_AT_ONCE = 256

# detail: 16 more bits of the run's hash, 16 bits of the text's hash, 32 bits for the place of the run.
CLAIMS = "run long, doc_id long, detail long, settled binary"
REMOVED = "removed_id long, removed_mark int, spans binary"
RESULT = "doc_id long, kept_text string, n_words long, n_removed long"
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # hash, doc_id and detail of each


def _spans(places: np.ndarray, window: int) -> bytes:
    """The words that runs at these sorted places cover, as first and last-plus-one of each stretch."""
    starts = np.flatnonzero(np.diff(places, prepend=places[0] - window - 1) > window)
    ends = np.append(starts[1:], len(places)) - 1
    return np.stack([places[starts], places[ends] + window], axis=1).astype("<u4").tobytes()


def _claims(held: list[Runs], window: int) -> pa.RecordBatch:
    """Split gathered runs into those settled here and the claims of the smallest doc_id.

    A claim names one place of one run.  What is settled travels in one row a
    text and takes no part in the comparison of claims.
    """
    runs, ids, details = (np.concatenate([part.pop(0) for part in held]) for _ in range(3))
    proofs = (details >> 48).astype(np.int16)
    order = np.lexsort((details, ids, proofs, runs))
    runs, ids, details, proofs = runs[order], ids[order], details[order], proofs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (proofs[1:] != proofs[:-1])
    smallest = ids[np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))]
    open_ = ids == smallest
    done_ids, done = ids[~open_], details[~open_] & (2**48 - 1)
    open_[1:] &= new[1:] | (ids[1:] != ids[:-1]) | (details[1:] != details[:-1])  # repeated rows claim once
    order = np.lexsort((done, done_ids))
    done_ids, marks, places = done_ids[order], done[order] >> 32, done[order] & 0xFFFFFFFF
    starts = np.flatnonzero((np.diff(done_ids, prepend=0) != 0) | (np.diff(marks, prepend=-1) != 0))
    settled = [_spans(part, window) for part in np.split(places, starts[1:])] if len(starts) else []
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([runs[open_].view(np.int64), done_ids[starts]])),
        pa.array(np.concatenate([ids[open_], done_ids[starts]])),
        pa.array(np.concatenate([details[open_], marks[starts] << 32])),
        pa.array([None] * int(open_.sum()) + settled, pa.binary()),
    ], ["run", "doc_id", "detail", "settled"])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut runs of ``window`` words that a document with a smaller doc_id has as well.

    Takes doc_id and text; returns a row for each input row: doc_id,
    kept_text (the words left, joined by one space), n_words and n_removed.
    """
    # The mark tells apart rows with one doc_id, or none, and different texts.
    docs = docs.select(F.col("doc_id").cast("long"), "text",
                       F.shiftrightunsigned(F.xxhash64("text"), 48).cast("int").alias("mark"))
    factors, proof_factors = odd_multipliers(window, seed=11), odd_multipliers(window, seed=12)

    def run_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in utf8(batch.column("text")):
            words = text.split()
            if len(words) >= window:
                yield run_hashes(hashes(words, len(words)), factors)

    # A word takes six bytes or so; only the width of the sketch depends on it.
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shape = repeat_filter.Shape.for_keys(size // 6, rows=2)
    sketch = repeat_filter.build(docs.select("text"), run_keys, shape)

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
        """The runs of many texts at a time."""
        held, count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                for doc_id, mark, text in zip(part.column("doc_id").to_pylist(), part.column("mark").to_pylist(),
                                              utf8(part.column("text"))):
                    words = text.split()
                    if len(words) < window:
                        continue
                    word_hashes = hashes(words, len(words))
                    runs = run_hashes(word_hashes, factors)
                    proofs = (run_hashes(word_hashes, proof_factors) >> np.uint64(48)).astype(np.int64) << 48
                    held.append((runs, np.full(len(runs), LAST_ID if doc_id is None else doc_id),
                                 proofs | (mark << 32) | np.arange(len(runs))))
                    count += len(runs)
                    if count >= LOOKED_UP_RUNS:
                        yield tuple(map(np.concatenate, zip(*held)))
                        held, count = [], 0
        if held:
            yield tuple(map(np.concatenate, zip(*held)))

    def claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for runs, ids, details in all_runs(batches):
            found = sketch.maybe_repeated(runs)
            held.append([runs[found], ids[found], details[found]])
            count += int(found.sum())
            if count >= GATHERED_RUNS:
                yield _claims(held, window)
                held, count = [], 0
        if count:
            yield _claims(held, window)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One set of ranges for each text, from its removed places and what was settled early."""
        for batch in batches:
            spans = []
            for places, settled in zip(batch.column("places"), batch.column("settled")):
                parts = [np.frombuffer(part, "<u4").reshape(-1, 2).astype(np.int64) for part in settled.as_py()]
                starts = places.values.to_numpy(zero_copy_only=False).astype(np.int64)
                parts.append(np.stack([starts, starts + window], axis=1))
                ranges = np.concatenate(parts)
                ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
                reach = np.maximum.accumulate(ranges[:, 1])
                first = np.flatnonzero(np.append(True, ranges[1:, 0] > reach[:-1]))
                spans.append(np.stack([ranges[first, 0], reach[np.append(first[1:], len(reach)) - 1]], axis=1)
                             .astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("removed_id"), batch.column("removed_mark"),
                                              pa.array(spans, pa.binary())], ["removed_id", "removed_mark", "spans"])

    same_run = Window.partitionBy("run", "proof").orderBy("doc_id")
    removed = (docs.mapInArrow(claims, CLAIMS).repartition("run")
               .withColumns({"proof": F.shiftrightunsigned("detail", 48),
                             "place": F.when(F.isnull("settled"), F.col("detail").bitwiseAND(2**32 - 1))})
               .withColumn("first_id", F.min(F.when(F.isnull("settled"), F.col("doc_id"))).over(same_run))
               .where("settled is not null or first_id < doc_id")
               .groupBy(F.col("doc_id").alias("removed_id"),
                        F.shiftright("detail", 32).bitwiseAND(2**16 - 1).cast("int").alias("removed_mark"))
               .agg(F.collect_list("place").alias("places"), F.collect_list("settled").alias("settled")))
    removed = stored(removed.mapInArrow(merged, REMOVED), "removed-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                kept, totals, gone = [], [], []
                for text, spans in zip(utf8(batch.column("text")), batch.column("spans").to_pylist()):
                    words = text.split()
                    totals.append(len(words))
                    for first, end in np.frombuffer(spans or b"", "<u4").reshape(-1, 2)[::-1].tolist():
                        del words[first:end]
                    gone.append(totals[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
                     pa.array(gone, pa.int64())], ["doc_id", "kept_text", "n_words", "n_removed"])

    same_text = (F.coalesce("doc_id", F.lit(LAST_ID)) == F.col("removed_id")) & (F.col("mark") == F.col("removed_mark"))
    return docs.join(removed, same_text, "left").select("doc_id", "text", "spans").mapInArrow(cut, RESULT)
