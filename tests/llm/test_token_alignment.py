"""Token alignment against plain tokenisation of whole texts, link by link."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from reelrank.llm.token_alignment import align_tokenizers
from reelrank.llm.token_pairs import Aligner
from tests.llm.samples import odd_documents

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Made up: blanks of all kinds, marks that tokenizers treat specially, letters of several scripts.
PARTS = [" "] * 6 + [*"ab'sé.\n\t\r\x1c\x85\xa0<>1２ﬁ漢字\0", chr(0x3000), chr(0x2009), chr(0x2581), chr(0x180E), "  ",
                    "<|endoftext|>", "<s>", " the", "'ll", "hello"]


@pytest.fixture(scope="module")
def paths() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


@pytest.fixture(scope="module")
def aligner(paths) -> Aligner:
    with open(paths[0], encoding="utf-8") as definition, open(paths[1], "rb") as model:
        return Aligner(definition.read(), model.read())


def plain(aligner: Aligner, text: str | None) -> tuple:
    """Tokens, groups, ids by group and linked pairs, from the whole text at once."""
    first = aligner.first.encode(" " + (text or ""), add_special_tokens=False).ids
    second = aligner.second.encode(text or "")
    spans = []
    for ids, table in ((first, aligner.first_bytes), (second, aligner.second_bytes)):
        if not text or b"".join(table[number] for number in ids) != (" " + text).encode():
            return 0, 0, 0, "", []
        at, part = 0, []
        for number in ids:
            part.append((at, at + len(table[number]), number))
            at = part[-1][1]
        spans.append(part)
    ends = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
    groups, links, begin = [], [], 0
    for end in ends:
        a, b = ([span for span in part if begin <= span[0] < end] for part in spans)
        groups.append("|".join(",".join(str(number) for _, _, number in side) for side in (a, b)))
        links += [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        begin = end
    return len(first), len(second), len(ends), ";".join(groups), sorted(links)


def odd_texts() -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randrange(1, 25))) for _ in range(1500)]


def test_units_give_the_tokens_of_whole_texts(aligner):
    texts = [*odd_texts(), "", " ", "x", "a  ", "\n"]
    for text, found in zip(texts, aligner.align(texts)):
        links = sorted((code >> 32, code & 0xFFFFFFFF) for code in found.links.tolist())
        assert (found.first, found.second, found.groups, found.names.decode(), links) == plain(aligner, text), text


def test_counts_cover_the_corpus(spark, paths, aligner):
    rows = [*odd_documents()[:-1], *enumerate(odd_texts()[:200], 1000)]
    rows += [(5000 + k, "the very same text here") for k in range(150)] + [(6000 + k, None) for k in range(30)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, n_a string, chunk int")
    found = align_tokenizers(docs.repartition(5), *paths).collect()

    expected = [(doc_id, *plain(aligner, text)) for doc_id, text in rows]
    documents = Counter(pair for row in expected for pair in set(row[5]))
    highest: dict = {}
    for (first, _), count in documents.items():
        highest[first] = max(count, highest.get(first, 0))
    lines = [(doc_id, a, b, groups, len(links), sum(documents[pair] == highest[pair[0]] for pair in links),
              sum(documents[pair] for pair in links), hashlib.sha256(names.encode()).hexdigest() if names else "")
             for doc_id, a, b, groups, names, links in expected]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, lines))


def test_empty_table(spark, paths):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(none, *paths).count() == 0
