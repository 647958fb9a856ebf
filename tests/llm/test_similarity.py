"""Similar documents and benchmark passages against brute-force versions."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.alignment import align, plain
from reelrank.llm.decontaminate import Benchmark, find_passages
from reelrank.llm.similar_texts import recall, shared_prefixes, shortest_prefix, similar_texts
from tests.llm.samples import odd_documents, prose


def varied(text: str, changes: int, seed: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(999)}"
    return " ".join(words)


def similar_rows() -> list[tuple]:
    rows = [(doc_id, text) for doc_id, text in odd_documents() if text is None or len(text) < 50_000]
    base = prose(900, 120)
    rows += [(1000 + k, varied(base, k % 7, k)) for k in range(60)]
    rows += [(2000 + k, varied(prose(950 + k // 3, 60), k % 3, k)) for k in range(60)]
    return rows + [(3000, base.upper()), (3001, "One Two"), (3002, "one")]


@pytest.mark.parametrize("block", [400_000, 900])
def test_similar_texts_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("reelrank.llm.similar_texts.BLOCK_HASHES", block)
    rows = similar_rows()
    found = similar_texts(spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row string")
                          .repartition(4)).collect()
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 5 * len(a & b) >= 4 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            smallest[g] = min(doc_id, smallest.get(g, doc_id))
    expected = [(doc_id, smallest.get(g), n) for (doc_id, _), g, n in zip(rows, group, links)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert max(links) > 20


def test_sorted_labels_meet_at_every_length():
    draw = np.random.default_rng(3)
    labels = sorted((int(tree), tuple(map(int, label)), row) for row, (tree, *label) in enumerate(
        draw.integers(0, 2, (90, 7))))
    table = pa.table({"tree": pa.array([tree for tree, _, _ in labels], pa.int32()),
                      "label": [np.array(label, ">u2").tobytes() for _, label, _ in labels],
                      "row": [row for _, _, row in labels]})
    ties = [tie for batch in shared_prefixes(iter(table.to_batches(max_chunksize=7)), 2) for tie in batch.to_pylist()]
    for values in range(2, 7):
        group = {row: row for _, _, row in labels}
        for tie in ties:
            if tie["shared"] >= values:
                old, new = group[tie["a"]], group[tie["b"]]
                group = {row: new if g == old else g for row, g in group.items()}
        prefixes = {row: (tree, label[:values]) for tree, label, row in labels}
        assert len(set(group.values())) == len(set(prefixes.values())) == len({(group[row], prefixes[row]) for row in group})


@pytest.mark.parametrize("common, values", [(95, 5), (89, 5), (60, 5)])
def test_prefix_is_shortened_for_less_similar_matches(common, values):
    # The prefix suits the least similar pair that counts, whatever pairs the texts hold.
    assert shortest_prefix(0.8, 0.999) == values
    assert recall(max(0.8, common / (200 - common)), values) >= 0.999 > recall(0.8, values + 1)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts(none).count() == 0
    items = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    assert find_passages(none, items).count() == 0
    assert find_passages(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_alignment_matches_full_table():
    draw = np.random.default_rng(8)
    for trial in range(60):
        passage = bytes(draw.integers(97, 101, 40).tolist())
        copy = bytearray(passage)
        for _ in range(trial % 6):
            at = int(draw.integers(0, len(copy)))
            copy[at:at + int(draw.integers(0, 2))] = bytes(draw.integers(97, 101, int(draw.integers(0, 2))).tolist())
        text = bytes(draw.integers(97, 101, 25).tolist()) + bytes(copy) + bytes(draw.integers(97, 101, 25).tolist())
        cost = np.zeros(len(text) + 1, int)
        for row, byte in enumerate(passage, start=1):
            new = [row]
            for column in range(1, len(text) + 1):
                new.append(min(cost[column - 1] + (text[column - 1] != byte), cost[column] + 1, new[-1] + 1))
            cost = np.array(new)
        edits, start, end = align(passage, text, 10, 31)
        assert edits == cost.min()
        assert 0 <= start <= end <= len(text) and abs(end - start - len(passage)) <= edits


def test_short_passages_match_whole_words():
    known = Benchmark.of([(1, "Blue whale"), (2, "a b"), (3, "the end of it")])
    assert known.find(b"A blue, whale! And the end of it") == [(1, 2, 13, 0), (3, 19, 32, 0)]
    assert known.find(b"ablue whale, blue whales, blue while, a b, bathe end of it") == []


def test_repetitive_texts_take_little_time():
    laugh, began = "haha" * 300, time.perf_counter()
    known = Benchmark.of([(1, laugh), (2, prose(1, 40)), (3, "ha" * 6)])
    found = known.find(("ha" * 500_000 + " " + prose(1, 40)).encode())
    spans = sorted((start, end) for item, start, end, _ in found if item == 1)
    assert all(0 <= start - end < len(laugh) for (_, end), (start, _) in zip(spans, spans[1:]))  # no room for another
    assert spans[0][0] == 0 and spans[-1][1] > 1_000_000 - len(laugh) and 2 in {row[0] for row in found}
    assert time.perf_counter() - began < 60


def test_passages_with_small_changes_are_found(spark, monkeypatch):
    monkeypatch.setattr("reelrank.llm.decontaminate.BLOCK_BYTES", 900)
    items = [(k, prose(70 + k, 14 + k)) for k in range(12)] + [(50, None), (51, "short"), (3, prose(73, 17))]
    docs = [(k, f"{prose(200 + k, 40)} {items[k][1].upper()}, {prose(300 + k, 5)}") for k in range(12)]
    docs += [(100 + k, f"É {prose(400 + k, 9)} {items[k][1][:50]}#xY{items[k][1][52:]} end") for k in range(12)]
    docs += [(200 + k, prose(600 + k, 200)) for k in range(30)] + [(300, None), (301, ""), (None, items[0][1])]
    found = find_passages(spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, edits int"),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    texts = dict(docs)
    assert {(row.doc_id, row.item_id) for row in found} == {
        *((k, k) for k in range(12)), *((100 + k, k) for k in range(12)), (None, 0)}
    for row in found:
        span = plain(texts[row.doc_id][row.start:row.end].encode())
        assert abs(len(span) - len(plain(items[row.item_id][1].encode()))) <= row.edits
        assert row.edits <= (0 if row.doc_id is None or row.doc_id < 100 else 4)
