"""Source mixing against a plain calculation on small rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reelrank.llm.mixing import SCHEDULE, count_words, mix_documents, training_order
from tests.llm.samples import odd_documents, prose


def plain_targets(sizes: dict, most_repeats: float = 3.0) -> dict:
    """Share all words by weight; sources above their limit keep it and the others share the rest."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weights = {name: sum(SCHEDULE[k % 3]) / 2 for k, name in enumerate(names)}
    targets, open_names, left = {}, set(names), float(sum(sizes.values()))
    while open_names:
        total = sum(weights[name] for name in open_names)
        shares = {name: left * weights[name] / total for name in open_names}
        above = {name for name in open_names if shares[name] > most_repeats * sizes[name]}
        if not above:
            return targets | shares
        for name in above:
            targets[name] = most_repeats * sizes[name]
            left -= targets[name]
        open_names -= above
    return targets


@pytest.fixture(scope="module")
def mixed(spark):
    sources = ["b", "a", None, "a|b", "é", "tiny", ""]
    rows = [(doc_id, text, sources[k % 5] if k % 9 else "b") for k, (doc_id, text) in enumerate(odd_documents())]
    rows += [(900 + k, prose(k, 4), "tiny") for k in range(3)] + [(950, None, ""), (951, "", "")]
    # Columns of these names are the operator's own as well.
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows],
                                 "doc_id long, text string, source string, size int, copies string").repartition(5)
    return rows, mix_documents(docs).collect(), docs


def test_targets_and_taken_words(mixed):
    rows, found, _ = mixed
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets, taken = plain_targets(sizes), {}
    assert len(found) == len(rows)
    for row in found:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        assert row.taken == sum(copy.words for copy in row.copies)
        taken[row.source] = taken.get(row.source, 0) + row.taken
    assert any(targets[source] == 3 * sizes[source] for source in sizes if sizes[source])
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 0.5


def test_positions_follow_the_schedule(mixed):
    _, found, _ = mixed
    places = [row.copies[0].position for row in found if row.copies]
    assert places == sorted(places) and 0 <= places[0] and places[-1] < 1
    assert not any(row.copies for row in found[len(places):])
    ranks = {name: k for k, name in enumerate(sorted({row.source for row in found}, key=lambda n: (n is None, (n or "").encode())))}
    for source, rank in ranks.items():
        start, end = SCHEDULE[rank % 3]
        reads = sorted((copy.position, copy.words) for row in found if row.source == source for copy in row.copies)
        before, total = 0, sum(words for _, words in reads)
        for position, words in reads:
            demand = (start * position + (end - start) * position**2 / 2) / ((start + end) / 2) * total
            assert demand == pytest.approx(before, abs=1e-6 * total + 1)
            before += words


def test_reruns_agree_and_the_order_lists_every_copy(mixed):
    rows, found, docs = mixed
    again = mix_documents(docs.repartition(2))
    def key(row):
        return (row.doc_id is None, row.doc_id or 0, row.size, row.taken, str(row.copies))

    assert sorted(map(key, again.collect())) == sorted(map(key, found))
    order = training_order(again).collect()
    assert len(order) == sum(len(row.copies) for row in found)
    assert [row.position for row in order] == sorted(row.position for row in order)


def test_tables_without_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_documents(none).count() == 0
    blank = spark.createDataFrame([(1, " ", "a"), (2, None, None)], "doc_id long, text string, source string")
    assert [(row.target, row.taken, row.copies) for row in mix_documents(blank).collect()] == [(0.0, 0, [])] * 2


def test_words_are_counted_as_runs(spark):
    texts = [text for _, text in odd_documents()] + ["a\x1cb \x85 c\x0bd", " x\r\n"]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", count_words(F.col("text")).alias("n")).collect()
    assert all(row.n == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or "")) for row in found)
