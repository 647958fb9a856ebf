"""Toxicity of texts, by a convolutional network over hashed words.

Words are lowercased, cleared of ASCII punctuation and digits and hashed to
``BUCKETS`` embeddings; so are their stems, the first ``STEM_BYTES`` bytes,
which lets the network know forms of a word that it never saw.  Words and
stems that hardly any training text has share one embedding, so it can't
learn texts by heart.  Filters of several
widths run over the whole text; their largest responses give the toxicity.

A second head of the network guesses the language from the same responses.
It serves only to choose the threshold, which is calibrated for each
language on texts kept out of training.  Scores are shifted so that the
threshold is always ``THRESHOLD``.

Every labelled text takes part, whole.  They are dealt over tasks.  The
network first learns from the texts of one task; then all tasks go on from
there at the same time, each with its own texts, and their weights are
averaged after every pass.

Defined results: null and empty texts get the score of a text without
words; with no labels to learn from every score is 0.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text_cnn import TextCnn, softmax
from reelrank.llm.words import hashes, utf8

BUCKETS = 1 << 15
TEXTS_A_TASK = 8192
SHARED_PASSES = 2       # over all texts, where one task can't hold them
MARGINS_A_UNIT = 64     # steps in which thresholds are told apart
PLACES = 1 << 24        # bits that tell most texts without a label before they are shuffled
LEAST_TEXTS = 3         # training texts that must have a word for an embedding of its own
STEM_BYTES = 4
BATCH_WORDS = 50_000
THRESHOLD = 0.7
DROPPED = (string.punctuation + string.digits).encode()


@dataclass
class ToxicityModel:
    network: TextCnn | None
    known: np.ndarray | None       # buckets with an embedding of their own
    thresholds: np.ndarray | None  # by language class of the second head


def word_buckets(text: bytes) -> np.ndarray:
    """The buckets of every word and of its stem; 0 is left for padding and 1 for what is rare."""
    words = text.decode("utf-8", "replace").lower().encode().translate(None, DROPPED).split()
    stems = hashes((word[:STEM_BYTES] for word in words), len(words)) ^ np.uint64(1)
    both = np.stack([hashes(words, len(words)), stems])
    return (both % np.uint64(BUCKETS - 2)).astype(np.int32) + 2


def _segment(buckets: np.ndarray, known: np.ndarray) -> np.ndarray:
    return np.where(known[buckets], buckets, 1) if buckets.size else np.ones((2, 1), np.int32)


def _best_threshold(margins: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The middle of the gap between two margins that gives the highest F1; each margin comes with its numbers of texts."""
    order = np.argsort(-margins)
    hits, flagged = np.cumsum(toxic[order]), np.cumsum(texts[order])
    f1 = 2 * hits / (flagged + toxic.sum())
    best = int(f1.argmax())
    below = margins[order[best + 1]] if best + 1 < len(order) else margins[order[best]] - 1
    return float((margins[order[best]] + below) / 2)


def _place() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(PLACES))


def _labelled_places(labels: DataFrame) -> np.ndarray:
    """One bit for every place, set where a labelled id falls."""
    bits = (labels.select(_place().alias("place")).groupBy(F.expr("place div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toPandas())
    words = np.zeros(PLACES // 64, np.int64)
    words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return words


def _bucketed(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, buckets, lang) of all labelled texts and of a few others, whose ids share a place with a labelled one."""
    shared = texts.sparkSession.sparkContext.broadcast(_labelled_places(labels))

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            some = batch.filter(pa.array((shared.value[place >> 6] >> (place & 63) & 1).astype(bool)))
            buckets = [word_buckets(text).astype(np.uint16).tobytes() for text in utf8(some.column("text"))]
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(buckets, pa.binary()), some.column("lang")],
                                             ["doc_id", "buckets", "lang"])

    return (texts.where("text is not null and doc_id is not null")
            .select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), _place().alias("place"))
            .mapInArrow(bucketed, "doc_id long, buckets binary, lang string"))


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(buckets, np.uint16).reshape(2, -1).astype(np.int32) for buckets in batch.column("buckets").to_pylist()]


def _total(texts: DataFrame, measure: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray:
    """The sum of what ``measure`` returns for each partition, added up by the executors."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = measure(batches)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.astype(np.float32).tobytes()], pa.binary())], ["numbers"])

    return texts.mapInArrow(measured, "numbers binary").rdd.map(lambda row: np.frombuffer(row[0], np.float32)).treeReduce(np.add)


def _learn(texts: DataFrame, network: TextCnn, known: np.ndarray, languages: list[str], **how: float) -> TextCnn:
    """The mean of the networks that the partitions make of this one with their texts."""
    shared = texts.sparkSession.sparkContext.broadcast((network, known))

    def fit(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        network, known = shared.value
        segments, targets = [], []
        for batch in batches:
            segments += [_segment(buckets, known) for buckets in _arrays(batch)]
            targets += [(toxic, languages.index(lang) if lang in languages else -1)
                        for toxic, lang in zip(batch.column("toxic").to_pylist(), batch.column("lang").to_pylist())]
        if not segments:
            return None
        # The broadcast network may serve other tasks of this process.
        own = TextCnn(network.vocabulary, network.heads, weights={name: value.copy() for name, value in network.weights.items()})
        epochs = how.get("epochs") or max(3, min(25, 12_000 // len(segments)))
        targets = np.array(targets)
        # The rarer label is met as often as the other one.
        counts = np.maximum(np.bincount(targets[:, 0], minlength=2), 1)
        order = np.repeat(np.arange(len(segments)), (counts.max() // counts)[targets[:, 0]])
        own.fit([segments[k] for k in order], targets[order], epochs=epochs, rate=how.get("rate", 0.01))
        return np.concatenate([[1.0], *(value.ravel() for value in own.weights.values())])

    total = _total(texts, fit)
    shared.unpersist()
    mean, weights, at = total[1:] / total[0], {}, 0
    for name, value in network.weights.items():
        weights[name] = mean[at:at + value.size].reshape(value.shape).astype(np.float32)
        at += value.size
    return TextCnn(network.vocabulary, network.heads, weights=weights)


def _thresholds(texts: DataFrame, network: TextCnn, known: np.ndarray, languages: list[str]) -> np.ndarray:
    """The best threshold for each language; the common one where few toxic texts are known."""
    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for segment in _arrays(batch):
                toxic = network.scores([_segment(segment, known)])[0][0]
                found.append(round(float(toxic[1] - toxic[0]) * MARGINS_A_UNIT))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(found, pa.int64())],
                                             ["lang", "toxic", "margin"])

    counted = (texts.mapInArrow(margins, "lang string, toxic int, margin long").groupBy("lang", "margin")
               .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).toPandas())
    if not counted["toxic"].sum():
        return np.zeros(len(languages))

    def best(rows) -> float:
        rows = rows.groupby("margin")[["toxic", "texts"]].sum().reset_index()
        return _best_threshold(rows["margin"].to_numpy(float) / MARGINS_A_UNIT, rows["toxic"].to_numpy(), rows["texts"].to_numpy())

    own = [counted[counted["lang"] == language] for language in languages]
    overall = best(counted)
    return np.array([best(rows) if rows["toxic"].sum() >= 20 else overall for rows in own])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on docs (doc_id, text, lang) and labels (doc_id, toxic)."""
    labels = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)"))
    tasks = 1 + labels.count() // TEXTS_A_TASK
    texts = (_bucketed(docs, labels).repartition(tasks, "doc_id").join(labels.repartition(tasks, "doc_id"), "doc_id")
             .select("doc_id", "buckets", "lang", "toxic").coalesce(tasks).sortWithinPartitions("doc_id", "buckets")
             .withColumn("part", F.spark_partition_id()).persist(StorageLevel.DISK_ONLY))
    try:
        found = texts.groupBy("lang", "toxic").count().collect()
        if len({row["toxic"] for row in found}) < 2:
            return ToxicityModel(None, None, None)
        languages = sorted({row["lang"] for row in found} - {None}) or ["any"]

        def texts_with(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            seen = np.zeros(BUCKETS)
            for batch in batches:
                for buckets in _arrays(batch):
                    seen[np.unique(buckets)] += 1
            return seen

        known = _total(texts, texts_with) >= LEAST_TEXTS
        kept_out = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(4)) == 0
        learned = texts.where(~kept_out)
        first = learned.agg(F.min("part")).first()[0]
        network = TextCnn(BUCKETS, [2, len(languages)])
        if first is not None:
            network = _learn(learned.where(F.col("part") == first), network, known, languages)
            for _ in range(SHARED_PASSES if tasks > 1 else 0):
                network = _learn(learned, network, known, languages, epochs=1, rate=0.003)
        return ToxicityModel(network, known, _thresholds(texts.where(kept_out), network, known, languages))
    finally:
        texts.unpersist()


def score_texts(texts: list[bytes], model: ToxicityModel) -> np.ndarray:
    found, waiting, count = [], [], 0

    def flush() -> None:
        toxic, spoken = model.network.scores(waiting)
        margin = toxic[:, 1] - toxic[:, 0] - softmax(spoken) @ model.thresholds
        odds = np.exp(-np.clip(margin.astype(float), -30, 30)) * (1 - THRESHOLD) / THRESHOLD
        found.append(1 / (1 + odds))

    for text in texts:
        buckets = word_buckets(text)
        waiting.append(_segment(buckets, model.known))
        count += buckets.shape[1]
        if count >= BATCH_WORDS:
            flush()
            waiting, count = [], 0
    if waiting:
        flush()
    return np.concatenate(found) if found else np.empty(0)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Takes doc_id and text; returns doc_id, score and predicted for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = utf8(batch.column("text"))
            scores = score_texts(texts, model) if model.network else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double, predicted int")
