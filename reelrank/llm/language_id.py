"""Language of texts, by a convolutional network over their bytes.

The network learns from a bounded sample: for each language up to
``SAMPLE_ROWS`` labelled rows, each giving one piece of its text from a
place that its id decides.  To label a text, all of it is cut into windows
of ``WINDOW_BYTES``; their class shares, weighted by length, are averaged.

Defined results: null texts and texts without a letter are ``und`` with a
score of 0, and so is every text when nothing was there to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.batches import stored
from reelrank.llm.text_cnn import TextCnn, softmax
from reelrank.llm.words import utf8

WINDOW_BYTES = 256
SAMPLE_ROWS = 1500       # labelled rows of each language that training uses at most
BATCH_BYTES = 200_000    # text that goes through the network at once
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    network: TextCnn | None


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model on doc_id, text and lang; rows without text or lang are left out."""
    labelled = labelled.where("lang is not null and text is not null").select(
        "doc_id", "text", "lang", F.xxhash64("doc_id", "text").alias("order"))
    # Only rows whose hash is low enough are ranked, so a common language stays a small group at any size.
    # The network has a class for each language, which keeps their totals small enough to broadcast.
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))
    share = F.col("order") / F.lit(2.0**64) + 0.5
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1)))
    pieces = (labelled.join(F.broadcast(totals), "lang").where(share * F.col("total") <= 2 * SAMPLE_ROWS)
              .select("lang", "order", F.substring("text", (place + 1).cast("int"), F.lit(WINDOW_BYTES)).alias("piece"))
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece")))
              .where(F.col("number") <= SAMPLE_ROWS).select("lang", "piece").toPandas().sort_values(["lang", "piece"]))
    languages = sorted(pieces["lang"].unique())
    if not languages:
        return LanguageModel([], None)
    draw = np.random.Generator(np.random.PCG64(2))
    segments = []
    for piece in pieces["piece"]:  # short texts must be known as well, so pieces vary in length
        raw = np.frombuffer(piece.encode()[:draw.integers(24, WINDOW_BYTES + 1)] or b"\0", np.uint8)
        segments.append(raw[None])
    labels = np.searchsorted(languages, pieces["lang"].to_numpy(str))[:, None]
    epochs = max(4, min(40, 24_000 // len(segments)))
    return LanguageModel(languages, TextCnn(256, [len(languages)]).fit(segments, labels, epochs=epochs))


def predict(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """The mean class shares of each text over all its windows."""
    windows, owners = [], []
    for owner, text in enumerate(texts):
        raw = np.frombuffer(text or b"\0", np.uint8)
        parts = [raw[None, at:at + WINDOW_BYTES] for at in range(0, len(raw), WINDOW_BYTES)]
        windows += parts
        owners += [owner] * len(parts)
    found = np.zeros((len(texts), len(model.languages)))
    lengths = np.array([window.shape[1] for window in windows])
    ends = np.flatnonzero(np.diff(np.cumsum(lengths) // BATCH_BYTES, prepend=0))
    for start, end in zip([0, *ends], [*ends, len(windows)]):
        if end > start:
            scores, = model.network.scores(windows[start:end])
            np.add.at(found, owners[start:end], softmax(scores) * lengths[start:end, None])
    return found / np.maximum(found.sum(1, keepdims=True), 1e-30)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every text: takes doc_id and text; returns doc_id, lang_pred and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = utf8(batch.column("text"))
            readable = np.array([any(map(str.isalpha, text.decode("utf-8", "replace"))) for text in texts], bool)
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model.languages and len(texts):
                shares = predict(texts, model)
                best = shares.argmax(1)
                names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, readable)]
                scores = np.where(readable, shares.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0))],
                ["doc_id", "lang_pred", "score"])

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        labelled, "doc_id long, lang_pred string, score double"), "languages")
