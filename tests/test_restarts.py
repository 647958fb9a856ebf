"""Jobs that stop half-way or run again, and fields that must survive a CSV."""

from __future__ import annotations

import os
import shutil

import pytest
from reelrank.operators.catalog import search_movies
from reelrank.session import build_session
from reelrank.sources import exports
from reelrank.sources.tables import read_table


def test_fields_come_back_from_csv_unchanged(spark, tmp_path):
    titles = ["  Bar (1990) ", "", 'a "b", c', "d\re", None]
    parsed = spark.createDataFrame([("movies.dat", k, ["1", title, ""]) for k, title in enumerate(titles)],
                                   "file_name string, line_no long, fields array<string>")
    location = exports.write_csv_exports(parsed, str(tmp_path))["movies.dat"]
    found = exports.read_typed_csv(spark, location, "movies.dat").collect()
    assert [row.title for row in found] == titles and {row.genres for row in found} == {""}


def test_no_searches_no_matches(spark, tiny):
    assert search_movies(read_table(spark, tiny, "movies"), read_table(spark, tiny, "ratings"), []).count() == 0


def test_a_session_keeps_what_the_cluster_set(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.master
    again = build_session()
    assert (again.conf.get("spark.sql.shuffle.partitions"), again.sparkContext.master) == before
