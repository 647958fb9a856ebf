"""Packs tokenised documents into sequences of a fixed capacity.

Longer documents are cut into pieces of full capacity.  How pieces share
sequences depends only on how many there are of each length, so the plan is
made from that histogram: it has one row for each length up to the
capacity, however large the corpus.

Pieces above a third of the capacity come first.  At most two of them fit a
sequence, so from the longest down each is matched with the longest one
that still fits.  Smaller pieces then go, again from the longest down, into
the smallest gap that holds them, and open new sequences when none does.

Each piece finds its place by its rank among pieces of its length.  Tasks
number their own pieces; the numbers of pieces before them are added from
counts by task and length.

Defined results: a null text counts as empty; every document ends with the
separator id, so an empty one takes a place of length 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from reelrank.llm.batches import small_batches
from reelrank.llm.tokens import encoder, share_tokenizer
from reelrank.llm.words import utf8
from reelrank.session import new_work_dir

SEPARATOR = b"\0\0\0\0"
PIECES = "doc_id long, piece int, start long, length long, ids binary"
TEXTS_AT_ONCE = 256
# Columns that a piece carries while it looks for its place.
TASK, RANK, BEFORE = "_packing_task", "_packing_rank", "_packing_before"
STEPS, PLACE = "_packing_steps", "_packing_place"
STEP = "first_rank long, sequence long, each long, offset long"


Batches = Iterator[pa.RecordBatch]


def _cutter(docs: DataFrame, tokenizer_path: str, capacity: int) -> Callable[[Batches], Batches]:
    """What cuts batches of doc_id and text into pieces."""
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)

    def cut(batches: Batches) -> Batches:
        words = encoder(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch, rows = whole.slice(at, TEXTS_AT_ONCE), []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(utf8(batch.column("text")))):
                    ids += SEPARATOR
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(part) // 4, part))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return cut


def _ranker(capacity: int) -> Callable[[Batches], Batches]:
    """What adds to batches of pieces their task and their rank among its pieces of the same length."""

    def rank(batches: Batches) -> Batches:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(ranks)],
                [*batch.schema.names, TASK, RANK])

    return rank


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens.

    Takes doc_id and text; returns doc_id, piece (from 0), start (ids of the
    document before it), length, and ids as little-endian 32-bit numbers.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cutter(docs, tokenizer_path, capacity), PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """The pieces of ``token_pieces`` with the places of ``assign_sequences``.

    Each task cuts and ranks in one Python process, so ids cross over once.
    """
    cut, rank = _cutter(docs, tokenizer_path, capacity), _ranker(capacity)
    ranked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: rank(cut(batches)), f"{PIECES}, {TASK} int, {RANK} long")
    return _placed(ranked, capacity)


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Place counts[n] pieces of each length n.

    Returns rows of (length, first rank, first sequence, pieces in a
    sequence, offset): from that rank on, pieces of the length fill one
    sequence after another, starting at the offset.
    """
    left = counts.astype(int).tolist()
    placed = [0] * (capacity + 1)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: first sequence, how many
    steps, sequences = [], 0

    def place(length: int, pieces: int, first: int, each: int, offset: int) -> None:
        steps.append((length, placed[length], first, each, offset))
        placed[length] += pieces
        left[length] -= pieces

    for length in range(capacity, capacity // 3, -1):
        partner = min(length, capacity - length)
        while left[length]:
            while partner > capacity // 3 and (not left[partner] or partner == length and left[length] < 2):
                partner -= 1
            matched = partner > capacity // 3
            pairs = left[length] if not matched else left[length] // 2 if partner == length else min(
                left[length], left[partner])
            place(length, pairs, sequences, 1, 0)
            if matched:
                place(partner, pairs, sequences, 1, length)
            gaps[capacity - length - (partner if matched else 0)].append((sequences, pairs))
            sequences += pairs

    for length in range(capacity // 3, 0, -1):
        size = length
        while left[length]:
            while size <= capacity and not gaps[size]:
                size += 1
            if size > capacity:
                each = capacity // length
                opened = -(-left[length] // each)
                gaps[capacity].append((sequences, opened))
                sequences += opened
                size = capacity
            first, free = gaps[size].pop()
            each = min(size // length, left[length])
            filled = min(free, left[length] // each)
            place(length, filled * each, first, each, capacity - size)
            gaps[size - each * length].append((first, filled))
            if filled < free:
                gaps[size].append((first + filled, free - filled))
            size = length
    return np.array(sorted(steps), np.int64).reshape(-1, 5)


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence_id and an offset there; other columns pass through.

    Needs a column length from 1 to ``capacity``.  The pieces are written
    to the shared folder once, so that ranks stay the same whatever happens
    to an executor.
    """
    ranked = StructType([*pieces.schema.fields, StructField(TASK, IntegerType()), StructField(RANK, LongType())])
    return _placed(pieces.mapInArrow(_ranker(capacity), ranked), capacity)


def _placed(ranked: DataFrame, capacity: int) -> DataFrame:
    """Sequence and offset of pieces that know their task and rank."""
    spark = ranked.sparkSession
    columns = [name for name in ranked.columns if name not in (TASK, RANK)]
    location = new_work_dir(spark, "pieces")
    with small_batches(spark):
        ranked.write.option("compression", "zstd").parquet(location)
    written = spark.read.schema(ranked.schema).parquet(location)

    by_task = written.groupBy("length", TASK).count()
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in by_task.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    steps: dict[int, list[tuple]] = {}
    for length, *step in plan_sequences(counts, capacity).tolist():
        steps.setdefault(length, []).append(tuple(step))
    plan = spark.createDataFrame(list(steps.items()), f"length long, {STEPS} array<struct<{STEP}>>")
    earlier = Window.partitionBy("length").orderBy(TASK).rowsBetween(Window.unboundedPreceding, -1)
    before = (by_task.select("length", TASK, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(BEFORE))
              .groupBy(TASK).agg(F.map_from_entries(F.collect_list(F.struct("length", BEFORE))).alias(BEFORE)))

    # Both sides have a row for each task or length, however many pieces there are; so the ids stay where they are.
    rank = F.col(RANK) + F.element_at(BEFORE, F.col("length"))
    step = F.array_max(F.filter(STEPS, lambda step: step["first_rank"] <= rank))  # the last one begun
    return (written.join(F.broadcast(before), TASK).join(F.broadcast(plan), "length")
            .withColumn(PLACE, step).withColumn(RANK, rank - F.col(f"{PLACE}.first_rank"))
            .select(*columns, F.expr(f"{PLACE}.sequence + {RANK} div {PLACE}.each").alias("sequence_id"),
                    F.expr(f"{PLACE}.offset + {RANK} % {PLACE}.each * length").alias("offset")))
