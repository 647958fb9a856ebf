"""The corpus pipeline and the license scan on small tables."""

from __future__ import annotations

import corpus_pipeline
from reelrank.llm.license_scan import TEMPLATES, find_notices
from tests.llm.samples import odd_documents, prose


def test_stages_keep_one_clean_copy(spark, tmp_path):
    leak = prose(800, 40)
    rows = [(doc_id, text, "aa" if k % 9 else None, "s") for k, (doc_id, text) in enumerate(odd_documents())]
    rows += [(900 + k, prose(900 + k, 60), "aa", "s") for k in range(20)]
    rows += [(950, prose(900, 60) + "more", "aa", "s"), (960, prose(77, 30) + leak, "aa", "s"), (961, "12 .", "aa", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        before, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{number}")
        kept.append([row.doc_id for row in docs.select("doc_id").collect()])
        assert number == 4 or docs.columns == before
    language, exact, similar, clean, packed = kept
    assert not {70, 71, 72, 961} & set(language) and {900, 74} <= set(language)
    assert exact.count(80) == 2 and 60 not in exact and 3 in exact and 15 not in exact
    assert 950 in exact and 950 not in similar and set(range(900, 920)) <= set(similar)
    assert 960 in similar and set(similar) - set(clean) == {960} and set(packed) == set(clean)


def test_rows_with_the_same_or_no_id_are_judged_alone(spark, tmp_path):
    leak = prose(800, 40)
    texts = {"clean": prose(810, 60), "leaking": prose(811, 30) + leak, "copy": prose(810, 60) + "more", "letterless": "12 ."}
    rows = [(doc_id, f"{text} {prose(820 + k, 30)}" if name == "other" else text, "aa", name)
            for k, doc_id in enumerate([7, None]) for name, text in [*texts.items(), ("other", prose(830 + k, 60))]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    def kept(stage):
        found = stage(spark, docs, str(tmp_path)).select("doc_id", "source").collect()
        return sorted(map(tuple, found), key=repr)

    def both(*names):
        return sorted([(doc_id, name) for doc_id in (7, None) for name in names], key=repr)

    assert kept(corpus_pipeline.known_language) == both("clean", "leaking", "copy", "other")
    assert kept(corpus_pipeline.without_benchmarks) == both("clean", "copy", "letterless", "other")
    assert kept(corpus_pipeline.distinct_texts) == sorted(
        [(7, name) for name in [*texts, "other"]] + [(None, "other")], key=repr)
    similar = kept(corpus_pipeline.dissimilar_texts)
    assert len(similar) == 5 and {(7, "leaking"), (7, "letterless"), (7, "other"), (None, "other")} < set(similar)


def test_columns_pass_through_and_empty_tables_stay_empty(spark, tmp_path):
    names = ["file", "place", "row_id", "row", "group", "number", "first", "rank", "members"]
    schema = ", ".join(["doc_id long, text string, lang string, source string", *(f"`{name}` int" for name in names)])
    rows = [(k, prose(k, 40) if k % 5 else prose(5, 40), "aa", "s", *range(k, k + len(names))) for k in range(20)]
    for folder, table in (("some", rows), ("none", [])):
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        spark.createDataFrame([(1, prose(900, 40))], "item_id long, text string").write.parquet(
            f"{tmp_path}/{folder}/benchmark.parquet")
        docs = spark.read.parquet(f"{tmp_path}/{folder}/documents.parquet")
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            stage(spark, docs, f"{tmp_path}/{folder}").write.parquet(f"{tmp_path}/{folder}/{number}")
            docs = spark.read.parquet(f"{tmp_path}/{folder}/{number}")
            assert docs.columns == ["doc_id", "text", "lang", "source", *names]
        kept = {tuple(row) for row in docs.collect()}
        assert kept == {row for row in table if row[0] == 0 or row[0] % 5}


def test_notices_with_small_changes(spark):
    texts = {k: f"{prose(k, 20)}\n{text.upper().replace(' ', '  ')}.\n{prose(k + 50, 20)}"
             for k, (_, text) in enumerate(TEMPLATES)}
    texts[100] = prose(5, 10) + TEMPLATES[2][1].replace("copy", "version") + prose(6, 10)
    texts |= {101: None, 102: "", 103: prose(9, 400), 104: " ".join([TEMPLATES[0][1]] * 3), 105: "license"}
    docs = spark.createDataFrame([(k, text, "x") for k, text in texts.items()], "doc_id long, text string, license string")
    found = {}
    for row in find_notices(docs).collect():
        found.setdefault(row.doc_id, []).append((row.license, row.coverage, texts[row.doc_id][row.start:row.end]))
    assert sorted(found) == [*range(len(TEMPLATES)), 100, 104]
    for k, (name, text) in enumerate(TEMPLATES):
        assert found[k] == [(name, 1.0, text.upper().replace(" ", "  "))]
    assert found[100][0][0] == "MIT" and 0.9 < found[100][0][1] < 1 and len(found[104]) == 3


def test_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later "
           "version.")
    bsd = dict(TEMPLATES)["BSD-3-Clause"].replace("the copyright holder nor", "Some Company nor")
    texts = [
        (gnu.format("General Public License", 2), ["GPL-2.0-or-later"]),
        (gnu.format("General Public License", 3), ["GPL-3.0-or-later"]),
        (gnu.format("Affero General Public License", 3), ["AGPL-3.0-or-later"]),
        (gnu.format("Lesser General Public License", "2.1"), ["LGPL-2.1-or-later"]),
        ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]), ("Licensed under CC BY 3.0", ["CC-BY-3.0"]),
        ("Licensed under the MIT License", ["MIT"]), ("It is under the MIT licence.", ["MIT"]),
        ("Licensed under the GPLv2+", ["GPL-2.0-or-later"]), ("SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
        ("Licensed under either MIT or Apache-2.0", ["MIT", "Apache-2.0"]), (bsd, ["BSD-3-Clause"]),
        ("The book was published under MIT Press in 1990.", []), ("The data are provided under ISC rules.", []),
        ("It is released under the ISC license.", ["ISC"]), ("She studied under MIT professors", []), ("Released under the Mill License", []),
    ]
    docs = spark.createDataFrame([(k, f"{prose(k, 9)}\n{text}\n{prose(k, 9)}") for k, (text, _) in enumerate(texts)],
                                 "doc_id long, text string")
    found = [[] for _ in texts]
    for row in find_notices(docs).orderBy("doc_id", "start").collect():
        found[row.doc_id].append(row.license)
    assert found == [names for _, names in texts]
