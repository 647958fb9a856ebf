"""Finds documents with equal texts; one of each group stays.

Texts are equal when they are the same after every space and every control
from tab to carriage return is deleted.  Of equal texts the longest original
(in code points) stays, then the one with the smallest doc_id.

The text is read once, into a narrow table of SHA-256 hashes in the shared
folder.  A Bloom filter over those hashes (repeat_filter) marks rows that
may have a twin; only those are grouped and joined.  The others pass
straight through as groups of one.

Defined results: a null text counts as empty, and all empty texts are equal;
a null doc_id ranks after all others; of fully identical rows one stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import repeat_filter
from reelrank.llm.batches import stored
from reelrank.llm.words import utf8

BLANKS = b" \t\n\v\f\r"
FINGERPRINTS = "doc_id long, text_sha256 binary, n_chars long"


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             pa.array([hashlib.sha256(text.translate(None, BLANKS)).digest() for text in texts], pa.binary()),
             pa.array([len(text.decode("utf-8", "replace")) for text in texts], pa.int64())],
            ["doc_id", "text_sha256", "n_chars"])


def _keys(hashes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digest[:8] for digest in hashes.to_pylist()), np.uint64)


def find_equal_texts(docs: DataFrame) -> DataFrame:
    """Name for every row the document of its text that stays.

    Takes doc_id and text; returns a row for each input row: doc_id,
    keep_id, group_size, kept and text_sha256 (lowercase hex, of the text
    without blanks).
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints, FINGERPRINTS)
                  .withColumn("row", F.monotonically_increasing_id()), "text-hashes")

    shape = repeat_filter.Shape.for_keys(rows.count(), rows=3)
    bloom = repeat_filter.build(rows.select("text_sha256"), lambda batch: iter([_keys(batch.column(0))]), shape)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bloom.bits()
        for batch in batches:
            found = repeat_filter.maybe_repeated(_keys(batch.column("text_sha256")), bits, shape)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "twin"])

    rows = rows.mapInArrow(marked, FINGERPRINTS + ", row long, twin boolean")
    twins = rows.where("twin")
    # The greatest of these is the row that stays; a null id comes last.
    rank = F.struct("n_chars", F.col("doc_id").isNotNull().alias("named"), (-F.col("doc_id")).alias("order"),
                    (-F.col("row")).alias("row"))
    groups = (twins.groupBy("text_sha256").agg(F.max(rank).alias("best"), F.count("*").alias("group_size"))
              .select("text_sha256", "group_size", (-F.col("best.order")).alias("keep_id"),
                      (-F.col("best.row")).alias("keep_row")))
    grouped = twins.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
    single = rows.where("not twin").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    return single.unionByName(grouped).withColumn("text_sha256", F.lower(F.hex("text_sha256")))
