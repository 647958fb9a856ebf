"""Exact and passage deduplication against brute-force versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from reelrank.llm import repeat_filter
from reelrank.llm.exact_dedup import find_equal_texts
from reelrank.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import odd_documents

SCHEMA = "doc_id long, text string, kept string, places string, twin string"  # some names clash on purpose


def frame(spark, rows, parts=3):
    return spark.createDataFrame([(*row, "x", None, "y") for row in rows], SCHEMA).repartition(parts)


def plain_passages(rows, window):
    order = lambda doc_id: 2**63 if doc_id is None else doc_id
    first = {}
    cut = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    for (doc_id, _), words in zip(rows, cut):
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            first[run] = min(first.get(run, 2**64), order(doc_id))
    found = []
    for (doc_id, _), words in zip(rows, cut):
        gone = {k + n for k in range(len(words) - window + 1) for n in range(window)
                if first[tuple(words[k:k + window])] < order(doc_id)}
        found.append((doc_id, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return found


def by_text(rows):
    return sorted((tuple(row) for row in rows), key=repr)


@pytest.mark.parametrize("window, parts, gathered", [(13, 3, 2_000_000), (5, 6, 40), (13, 1, 1)])
def test_passages_match_brute_force(spark, monkeypatch, window, parts, gathered):
    monkeypatch.setattr("reelrank.llm.substring_dedup.GATHERED_RUNS", gathered)
    rows = odd_documents()
    found = remove_repeated_passages(frame(spark, rows, parts), window).collect()
    assert by_text(found) == by_text(plain_passages(rows, window))
    assert sum(row.n_removed for row in found) > 100


def test_equal_texts_match_brute_force(spark):
    rows = odd_documents()
    found = find_equal_texts(frame(spark, rows)).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    expected = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(doc_id, keep, len(members), digest) for doc_id, _ in members]
    assert by_text((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == by_text(expected)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_empty_tables(spark):
    none = frame(spark, [], 1)
    assert remove_repeated_passages(none).count() == 0
    assert find_equal_texts(none).count() == 0


def test_filter_finds_every_repeated_key(spark):
    keys = np.random.default_rng(5).integers(0, 2**63, 40_000, dtype=np.uint64) * np.uint64(2)
    keys[-3000:] = keys[:3000]
    table = spark.createDataFrame([(int(k) - 2**63,) for k in keys], "key long").repartition(7)
    shape = repeat_filter.Shape.for_keys(len(keys), rows=2)
    sketch = repeat_filter.build(
        table, lambda batch: iter([batch.column(0).to_numpy().view(np.uint64) + np.uint64(2**63)]), shape)
    found = repeat_filter.maybe_repeated(keys, sketch.bits(), shape)
    assert found[:3000].all() and found[-3000:].all()
    assert found[3000:-3000].mean() < 0.05
