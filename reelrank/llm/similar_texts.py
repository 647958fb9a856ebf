"""Documents whose word 5-grams overlap: a MinHash LSH forest with exact checks.

1. Every text becomes a set of hashes of its 5-grams of words and a MinHash
   signature, cut into ``TREES`` labels.  Sets and labels go to the shared
   folder once.
2. Equal sets are one class from here on, so a group of copies costs as much
   as one document, however large it is.
3. Each tree of the forest is its labels in order, so one sort brings
   together what shares a prefix.  The prefix is as short as pairs at the
   threshold itself need to meet often enough, whatever the texts are.
4. Classes that meet are tied to the first that shares their prefix, never
   pair by pair; connected candidates are then compared exactly.  Large groups are
   split into blocks, and each task compares two blocks and returns only
   counts and one tie for each class.

Defined results: words are split at blanks and compared without case; a text
of one to four words is one 5-gram; null texts and texts without words are
similar to nothing; rows that repeat a doc_id count as documents.  Stored
5-grams are 32-bit hashes: two different ones agree once in four billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import small_batches
from reelrank.llm.components import components
from reelrank.llm.words import hashes, odd_multipliers, run_hashes, utf8
from reelrank.session import new_work_dir

WORDS = 5
TREES = 20
LABEL_VALUES = 6            # MinHash values in a label, two bytes each
BLOCK_HASHES = 400_000      # 5-grams that a task holds from one side
SETS = "doc_id long, set_key binary, size long, grams binary, labels array<binary>"


def recall(similarity: float, values: int) -> float:
    """How likely a pair is to share a prefix of so many values in some tree."""
    return 1 - (1 - similarity ** values) ** TREES


def shortest_prefix(threshold: float, target_recall: float) -> int:
    """The longest prefix, in values, at which pairs at the threshold itself still meet often enough."""
    return next((values for values in range(LABEL_VALUES, 1, -1) if recall(threshold, values) >= target_recall), 1)


def gram_set(text: bytes) -> np.ndarray:
    """The sorted, distinct hashes of the 5-grams of words."""
    words = text.decode("utf-8", "replace").lower().encode().split()
    if not words:
        return np.empty(0, np.uint64)
    found = hashes(words, len(words))
    return np.unique(run_hashes(found, odd_multipliers(min(WORDS, len(words)), seed=21)))


def _labels(grams: np.ndarray, factors: np.ndarray) -> list[bytes]:
    """The smallest product with each factor, mixed down to two bytes, by tree."""
    lowest = np.array([(grams * factor).min() for factor in factors])
    raw = ((lowest * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2").tobytes()
    return [raw[at:at + 2 * LABEL_VALUES] for at in range(0, len(raw), 2 * LABEL_VALUES)]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = (odd_multipliers(TREES * LABEL_VALUES, seed=22) & np.uint64(2**32 - 1)).astype(np.uint32)
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            sets = [gram_set(text) for text in utf8(batch.column("text"))]
            keys = [np.array([np.bitwise_xor.reduce(grams * np.uint64(3) ^ grams >> np.uint64(29)),
                              grams.sum(dtype=np.uint64)]).tobytes() for grams in sets]
            sets = [np.unique((grams >> np.uint64(32)).astype(np.uint32)) for grams in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array([grams.tobytes() for grams in sets], pa.binary()),
                 pa.array([_labels(grams, factors) if len(grams) else [] for grams in sets], pa.list_(pa.binary()))],
                ["doc_id", "set_key", "size", "grams", "labels"])


def shared_prefixes(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Tie each label to the first with which it shares as long a prefix as with the one before it.

    Takes tree, label and row in order of trees and labels.  Ties of so many
    values or more connect all labels that share a prefix of that length.
    """
    last = np.full((1, 1 + LABEL_VALUES), -1)
    first = np.zeros(1 + LABEL_VALUES, np.int64)  # the row that began the current prefix, by length
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch.column("row").to_numpy()
        labels = np.frombuffer(b"".join(batch.column("label").to_pylist()), ">u2").reshape(-1, LABEL_VALUES)
        keys = np.column_stack([batch.column("tree").to_numpy(), labels])
        common = np.logical_and.accumulate(keys == np.concatenate([last, keys[:-1]]), axis=1).sum(1) - 1
        ties = rows.copy()
        for values in range(shortest, 1 + LABEL_VALUES):
            begun = np.maximum.accumulate(np.where(common < values, np.arange(1, len(rows) + 1), 0))
            begins = np.where(begun > 0, rows[begun - 1], first[values])
            ties[common == values] = begins[common == values]
            first[values] = begins[-1]
        last, met = keys[-1:], common >= shortest
        yield pa.RecordBatch.from_arrays([pa.array(rows[met]), pa.array(ties[met]), pa.array(common[met], pa.int32())],
                                         ["a", "b", "shared"])


def compare(ids: np.ndarray, sides: np.ndarray, copies: np.ndarray, sets: list[np.ndarray],
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set how many documents are similar, and a similar set that ties it to its group.

    With two sides, only pairs across them count.  The pairs themselves
    never leave this function.
    """
    sizes = np.array([len(grams) for grams in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, value, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(value, kind="stable")
    by_value, first = owners[order], np.cumsum(shared) - shared
    links, group = np.zeros(len(sets), np.int64), np.arange(len(sets))
    bounds = np.cumsum(sizes) - sizes
    across = len(np.unique(sides)) > 1
    for k in range(len(sets)):
        own = value[bounds[k]:bounds[k] + sizes[k]]
        own = own[shared[own] > 1]
        counts = shared[own]
        places = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(by_value[places], minlength=len(sets))
        similar = common >= threshold * (sizes + sizes[k] - common) - 1e-9
        similar[k] = False
        if across:
            similar &= sides != sides[k]
        similar = np.flatnonzero(similar)
        links[k] = copies[similar].sum()
        groups = np.unique(group[np.append(similar, k)])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return links, ids[group]


def similar_texts(docs: DataFrame, threshold: float = 0.8, target_recall: float = 0.999) -> DataFrame:
    """Group documents whose 5-gram sets have a Jaccard similarity of ``threshold`` or more.

    Takes doc_id and text; returns a row for each input row: doc_id,
    class_id (the smallest doc_id that a chain of similar documents leads
    to) and n_links (how many other documents are similar to this one).
    """
    spark, location = docs.sparkSession, new_work_dir(docs.sparkSession, "gram-sets")
    with small_batches(spark):
        (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sets, SETS)
         .withColumn("row", F.monotonically_increasing_id()).write.parquet(location))
    rows = spark.read.schema(SETS + ", row long").parquet(location)
    classes = rows.where("size > 0").groupBy("set_key").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    classes.write.parquet(f"{location}-classes")
    classes = spark.read.parquet(f"{location}-classes")

    shortest = shortest_prefix(threshold, target_recall)
    trees = rows.select("row", "labels").join(classes.select("row"), "row").select(
        "row", F.posexplode("labels").alias("tree", "label"))
    # What shares the shortest prefix is in one partition, so no longer one is cut.
    (trees.repartition("tree", F.substring("label", 1, 2 * shortest)).sortWithinPartitions("tree", "label", "row")
     .mapInArrow(lambda batches: shared_prefixes(batches, shortest), "a long, b long, shared int")
     .select("a", "b").distinct().write.parquet(f"{location}-meetings"))
    meetings = spark.read.schema("a long, b long").parquet(f"{location}-meetings")
    candidates = components(meetings.select("a", "b"))
    candidates = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct())

    # Small groups share a task; a large one is cut into blocks, and every pair of blocks meets once.
    members = (candidates.join(rows.select(F.col("row").alias("node"), "size"), "node")
               .join(classes.select(F.col("row").alias("node"), "copies"), "node"))
    sizes = members.groupBy("root").agg(F.sum("size").alias("total")).withColumn(
        "blocks", F.ceil(F.col("total") / BLOCK_HASHES))
    small = sizes.where("blocks = 1").agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    tasks = 1 + small // BLOCK_HASHES
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    work = (members.join(sizes, "root").withColumn("own", own).withColumn("other", other)
            .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks)))
                        .otherwise(F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other"))))
            .select("task", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "own", "node", "copies"))
    sets = rows.select(F.col("row").alias("node"), "grams")

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([("root", "ascending"), ("low", "ascending"), ("high", "ascending"), ("node", "ascending")])
        keys = np.column_stack([table.column(name).to_numpy() for name in ("root", "low", "high")])
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        ids, sides, copies = (table.column(name).to_numpy() for name in ("node", "own", "copies"))
        grams = [np.frombuffer(raw, np.uint32) for raw in table.column("grams").to_pylist()]
        links, ties = np.zeros(len(ids), np.int64), ids.copy()
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            if keys[start, 1] == keys[start, 2] or len(np.unique(sides[start:end])) > 1:
                links[start:end], ties[start:end] = compare(
                    ids[start:end], sides[start:end], copies[start:end], grams[start:end], threshold)
        return pa.table({"node": ids, "links": links, "tie": ties})

    (work.join(sets, "node").groupBy("task").applyInArrow(compared, "node long, links long, tie long")
     .write.parquet(f"{location}-links"))
    found = spark.read.schema("node long, links long, tie long").parquet(f"{location}-links")
    links = found.groupBy(F.col("node").alias("row")).agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("tie").alias("b")))

    named = (rows.select("row", "doc_id", "set_key")
             .join(classes.join(links, "row", "left").join(groups.withColumnRenamed("node", "row"), "row", "left")
                   .select("set_key", F.coalesce("root", "row").alias("root"),
                           (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "set_key", "left")
             .withColumn("root", F.coalesce("root", "row")))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return named.join(smallest, "root").select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
