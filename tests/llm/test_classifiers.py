"""Classifiers against held-out labels, a slow convolution and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.llm import language_id, toxicity
from reelrank.llm.text_cnn import TextCnn
from tests.llm.samples import prose

LANGUAGES = {"aa": "the stone of river and", "bb": "der stein vom fluß und", "cc": "река камень и вода"}


def written(language: str, seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(LANGUAGES[language].split(), words))


def test_scores_match_a_plain_convolution():
    network = TextCnn(50, [2, 3], widths=(2, 4), filters=3, size=5)
    draw = np.random.default_rng(1)
    segments = [draw.integers(1, 50, (2, n)) for n in (1, 9, 30)]
    found = np.concatenate(network.scores(segments), axis=1)
    w = network.weights
    for segment, scores in zip(segments, found):
        padded = np.concatenate([segment, np.zeros((2, 4), int)], 1)
        vectors = w["embedding"][padded[0]] + w["embedding"][padded[1]]
        pooled = []
        for width in (2, 4):
            pooled += [max(sum((vectors[at + k] * w[f"filter{width}"][k][:, f]).sum() for k in range(width))
                           for at in range(padded.shape[1] - width + 1)) for f in range(3)]
        features = np.maximum(np.array(pooled) + w["bias"], 0)
        assert np.allclose(features @ w["output"] + w["base"], scores, atol=1e-4)


def test_gradients_match_differences():
    network = TextCnn(20, [2], widths=(2,), filters=2, size=3)
    network.weights = {name: value.astype(float) for name, value in network.weights.items()}
    segments, labels = [np.arange(1, 9)[None], np.arange(9, 19)[None]], np.array([[0], [1]])

    def loss() -> float:
        scores, = network.scores(segments)
        return float(np.mean(np.log(np.exp(scores).sum(1)) - scores[[0, 1], labels[:, 0]]))

    found = network._gradients(segments, labels)
    for name, gradient in found.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = network.weights[name][at]
        network.weights[name][at] = before + 1e-3
        more = loss()
        network.weights[name][at] = before - 1e-3
        assert gradient[at] == pytest.approx((more - loss()) / 2e-3, rel=0.05, abs=1e-4)
        network.weights[name][at] = before


def test_languages_of_held_out_texts(spark):
    rows = [(k, written(lang, k, 5 + k % 90), lang, "x") for k, lang in enumerate(list(LANGUAGES) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language_id.train(table.where("doc_id % 5 != 0"))
    odd = [(900, None), (901, ""), (902, "123 !?"), (903, written("cc", 5, 50_000)), (None, written("aa", 1, 9)),
           (904, "река")]
    held_out = [(k, text) for k, text, _, _ in rows if k % 5 == 0]
    found = {row.doc_id: row for row in language_id.identify(
        spark.createDataFrame(held_out + odd, "doc_id long, text string"), model).collect()}
    right = [found[k].lang_pred == rows[k][2] for k, _ in held_out]
    assert len(found) == len(held_out) + len(odd) and np.mean(right) > 0.95
    assert [found[k].lang_pred for k in (900, 901, 902, 903, None, 904)] == ["und", "und", "und", "cc", "aa", "cc"]
    assert all(0 <= row.score <= 1 for row in found.values())


def test_toxicity_of_held_out_texts(spark):
    # "grobian" and "lummox" stand for insults; the texts are made up.
    texts = {k: prose(k, 60) + (" grobian" + "ab"[k % 2] + " lummox " if k % 4 == 0 else " ") + prose(k + 999, 40)
             for k in range(400)}
    docs = spark.createDataFrame([(k, text, "aa", 1) for k, text in texts.items()] + [(1000, None, None, 1)],
                                 "doc_id long, text string, lang string, predicted int")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in texts] + [(3, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id % 3 != 1"))
    found = {row.doc_id: row for row in toxicity.score(docs, model).collect()}
    held_out = [k for k in texts if k % 3 == 1]
    assert np.mean([found[k].predicted == int(k % 4 == 0) for k in held_out]) > 0.95
    assert len(found) == 401 and all(row.predicted == int(row.score >= 0.7) for row in found.values())


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    # "grobian" stands for an insult; the texts are made up. Only the longest ones and those of later tasks show it.
    monkeypatch.setattr(toxicity, "TEXTS_A_TASK", 150)
    texts = {k: prose(k, 4000 if k % 8 == 0 else 60) + (" grobian" if k % 4 == 0 else "") for k in range(600)}
    docs = spark.createDataFrame([(k, text, "aa") for k, text in texts.items()], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in texts], "doc_id long, toxic int")
    learned = []
    total = toxicity._total

    def counting(rows, measure):
        learned.append(rows.count())
        return total(rows, measure)

    monkeypatch.setattr(toxicity, "_total", counting)
    model = toxicity.train(docs, labels)
    kept_out = docs.where("pmod(xxhash64(doc_id, 6), 4) = 0").count()
    assert learned[0] == 600 and learned[-1] == 600 - kept_out
    found = {row.doc_id: row.predicted for row in toxicity.score(docs, model).collect()}
    assert np.mean([found[k] == int(k % 4 == 0) for k in texts]) > 0.95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert language_id.identify(docs, language_id.train(docs)).first().lang_pred == "und"
    assert toxicity.score(docs, toxicity.train(docs, labels)).first().score == 0
    assert language_id.identify(docs.limit(0), language_id.train(docs)).count() == 0
