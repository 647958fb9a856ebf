"""Packing and token totals: exact round trips and replays."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm.packing import assign_sequences, pack_documents, plan_sequences, token_pieces
from reelrank.llm.token_totals import TokenTotals, count_tokens
from tests.llm.samples import odd_documents

ODD_TEXT = "Ärger is İt's 'LL 12.5 a\x1cb é ΟΔΟΣ x y <b> 漢字"


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_two_steps(docs, path, capacity):
    return assign_sequences(token_pieces(docs, path, capacity), capacity)


@pytest.mark.parametrize("pack, capacity", [(in_two_steps, 64), (pack_documents, 64), (pack_documents, 2048)])
def test_sequences_give_all_documents_back(spark, tokenizer_path, pack, capacity):
    rows = [(k if doc_id is None else doc_id * 100 + k, text) for k, (doc_id, text) in enumerate(odd_documents())]
    rows.append((99_999, ODD_TEXT))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, length int").repartition(5)
    placed = pack(docs, tokenizer_path, capacity).collect()
    sequences, texts = {}, {}
    for row in placed:
        sequences.setdefault(row.sequence_id, []).append(row)
        texts.setdefault(row.doc_id, []).append(row)
    for members in sequences.values():
        at = 0
        for row in sorted(members, key=lambda row: row.offset):
            assert row.offset == at and row.length == len(row.ids) // 4
            at += row.length
        assert at <= capacity
    plain = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = b"".join(bytes(row.ids) for row in sorted(texts[doc_id], key=lambda row: row.piece))
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]
    total = sum(row.length for row in placed)
    assert len(sequences) <= 1.01 * total / capacity + 2


def test_empty_table_needs_no_sequence(spark, tokenizer_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert assign_sequences(token_pieces(none, tokenizer_path)).count() == 0
    assert pack_documents(none, tokenizer_path).count() == 0


def test_pieces_find_their_places_without_moving(spark, tokenizer_path):
    docs = spark.createDataFrame([(k, "a b " * k) for k in range(40)], "doc_id long, text string").repartition(4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pack_documents(docs, tokenizer_path, 32)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_large_pieces_are_matched_in_pairs():
    counts = np.zeros(101, int)
    counts[[60, 40, 35, 50, 34]] = [3, 2, 1, 4, 5]
    plan = plan_sequences(counts, 100)
    # 60+40 twice, 60+35, 50+50 twice, then 34s in pairs: all larger than a third.
    assert max(first + 1 for _, _, first, _, _ in plan) <= 8


def test_totals_follow_a_replay(spark, tmp_path):
    store = TokenTotals(spark, str(tmp_path / "totals"))
    columns = "source string, lang string, tokenizer_version string, change string, tokens long, previous_tokens long"
    batches = {
        "a": [("s", "en", "1", "insert", 10, None), ("s", "en", "1", "insert", 5, None), (None, None, "1", "insert", 3, None)],
        "b": [("s", "en", "1", "revise", 7, 5), ("s", "en", "1", "delete", 10, None), ("t", "de", "2", "insert", None, None)],
        "c": [(None, None, "1", "delete", 3, None)],
    }
    assert store.totals().count() == 0
    for name in ("a", "b", "a", "b", "c", "b"):
        store.commit(name, spark.createDataFrame(batches[name], columns))
        if name == "b":
            store.compact()
    assert not store.commit("c", spark.createDataFrame(batches["c"], columns))
    assert {tuple(row) for row in store.totals().collect()} == {("s", "en", "1", 1, 7), ("t", "de", "2", 1, 0)}


def test_an_unfinished_commit_counts_for_nothing(spark, tmp_path, monkeypatch):
    store = TokenTotals(spark, str(tmp_path / "totals"))
    changes = spark.createDataFrame([("s", "en", "1", "insert", 4, 0)],
                                    "source string, lang string, tokenizer_version string, change string, "
                                    "tokens long, previous_tokens long")
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            store.commit("a", changes)
    assert store.commit("a", changes) and store.totals().first().tokens == 4


def test_counts_match_the_tokenizer(spark, tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    docs = spark.createDataFrame([(1, ODD_TEXT, "s", "en"), (2, None, None, None)],
                                 "doc_id long, text string, source string, lang string")
    found = {row.doc_id: row.tokens for row in count_tokens(docs, tokenizer_path).collect()}
    assert found == {1: len(plain.encode(ODD_TEXT, add_special_tokens=False).ids), 2: 0}
