"""Measures how the tokens of two tokenizers fall on each other, over a whole corpus.

Copies of a text are brought together by a shuffle of the full text, so every
distinct text is tokenised and aligned once; it counts for each of its copies.
Texts are then handled in chunks of a few million links.  A chunk sends each
of its distinct id pairs once to be counted and gets the corpus-wide count of
just these back, so neither links nor counts have to fit in one place.  What
a text measures goes to its documents by the text's hash.  The few texts that
make up a large part of all documents are joined as a broadcast, which leaves
no key with more than a thousandth of the rows.

Defined results: texts that are null or empty, or that either tokenizer doesn't
give back byte for byte, have no tokens, only zeros; rows that repeat a doc_id, or
have none, are measured each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.batches import stored
from reelrank.llm.token_pairs import aligner

TEXTS_AT_ONCE = 256
CHUNK_LINKS = 2_000_000   # links after which a task begins a new chunk
HEAVY_SHARE = 1000        # a text with more than 1/1000 of all documents is broadcast

ALIGNED = ("text_hash binary, copies long, chunk long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, pairs binary, times binary")
CHUNK_PAIRS = "chunk long, pair long, documents long"
MEASURES = ("text_hash binary, copies long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
            "count_sum long, groups_sha256 string")
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _chunk_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each chunk, with the number of documents that hold them."""
    chunk, pairs, copies, held = None, [], [], 0

    def counted() -> pa.RecordBatch:
        found, place = np.unique(np.concatenate(pairs), return_inverse=True)
        documents = np.bincount(place, np.concatenate(copies)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), chunk)), pa.array(found), pa.array(documents)],
                                          ["chunk", "pair", "documents"])

    for batch in batches:
        for number, count, packed in zip(*(column.to_pylist() for column in batch.columns)):
            if held and (number != chunk or held >= 2 * CHUNK_LINKS):
                yield counted()
                pairs, copies, held = [], [], 0
            chunk = number
            found = np.frombuffer(packed, "<i8")
            pairs.append(found)
            copies.append(np.full(len(found), count))
            held += len(found)
    if held:
        yield counted()


def _measure(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts over the links of every text in a chunk."""
    known = counts.column("pair").to_numpy()
    order = np.argsort(known)
    known = known[order]
    documents, best = counts.column("documents").to_numpy()[order], counts.column("best").to_numpy()[order]
    count_sum, n_best = [], []
    for pairs, times in zip(texts.column("pairs").to_pylist(), texts.column("times").to_pylist()):
        place, times = np.searchsorted(known, np.frombuffer(pairs, "<i8")), np.frombuffer(times, "<i4").astype(np.int64)
        count_sum.append(int((documents[place] * times).sum()))
        n_best.append(int(times[best[place]].sum()))
    return (texts.drop_columns(["chunk", "pairs", "times"])
            .append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
            .select([part.split()[0] for part in MEASURES.split(", ")]))


def _by_document(docs: DataFrame, measures: DataFrame) -> DataFrame:
    """Give every document the measures of its text."""
    results = [*COUNTS, "groups_sha256"]
    keyed = docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("text_hash"))
    texts = measures.agg(F.sum("copies")).first()[0] or 0
    heavy = F.col("copies") * HEAVY_SHARE > texts
    common = measures.where(heavy).select(F.col("text_hash").alias("common_hash"), F.struct(*results).alias("common"))
    rest = measures.where(~heavy).select("text_hash", F.struct(*results).alias("own"))
    # Rows that are settled, or have no text, get a key of their own that meets none, so they spread.
    open_key = F.when(F.col("common").isNull() & F.col("text_hash").isNotNull(), F.col("text_hash")).otherwise(
        F.encode(F.col("row").cast("string"), "utf-8"))
    joined = (keyed.join(F.broadcast(common), F.col("text_hash") == F.col("common_hash"), "left")
              .withColumn("row", F.monotonically_increasing_id()).withColumn("text_hash", open_key)
              .join(rest, "text_hash", "left").withColumn("found", F.coalesce("common", "own")))
    return joined.select(
        "doc_id", *[F.coalesce(f"found.{name}", F.lit(0)).cast("long").alias(name) for name in COUNTS],
        F.coalesce("found.groups_sha256", F.lit("")).alias("groups_sha256"))


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of two tokenizers in every text, a space before it included.

    Takes doc_id and text, a byte-level BPE definition (A) and a sentencepiece
    model (B).  Returns a row for each input row: doc_id, n_a and n_b (tokens),
    n_groups (stretches between places where tokens of both end), n_links
    (pairs of tokens that overlap), n_best (links whose id pair is the most
    frequent of its A id), count_sum (how many documents hold the id pair,
    summed over links) and groups_sha256, the hash of all ids by group.
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as definition, open(piece_path, "rb") as model:
        files = spark.sparkContext.broadcast((definition.read(), model.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(*files.value)
        chunk, links = TaskContext.get().partitionId() << 32, 0
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                texts, rows = batch.column("text").to_pylist(), []
                for text, copies, found in zip(texts, batch.column("copies").to_pylist(), words.align(texts)):
                    pairs, times = np.unique(found.links, return_counts=True)
                    rows.append((hashlib.sha256(text.encode()).digest(), copies, chunk, found.first, found.second,
                                 found.groups, len(found.links),
                                 hashlib.sha256(found.names).hexdigest() if found.names else "",
                                 pairs.tobytes(), times.astype("<i4").tobytes()))
                    links += len(found.links)
                    if links >= CHUNK_LINKS:
                        chunk, links = chunk + 1, 0
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    names = [part.split()[0] for part in ALIGNED.split(", ")]
    texts = docs.select(F.col("text").cast("string")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    texts = stored(texts.mapInArrow(aligned, ALIGNED), "aligned-texts")

    chunk_pairs = stored(texts.select("chunk", "copies", "pairs").mapInArrow(_chunk_pairs, CHUNK_PAIRS), "chunk-pairs")
    same_first = Window.partitionBy(F.shiftright("pair", 32))  # at most the second vocabulary
    counts = (chunk_pairs.groupBy("pair").agg(F.sum("documents").alias("documents"))
              .withColumn("best", F.col("documents") == F.max("documents").over(same_first)))
    wanted = chunk_pairs.select("chunk", "pair").join(counts, "pair")
    measures = stored(texts.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(_measure, MEASURES), "measures")
    return _by_document(docs, measures)
