"""Write jobs: report publishing, export conversion and import, catalog
enrichment and the exactly-once web-action merge."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from reelrank.sources import exports
from reelrank.sources.tables import SCHEMAS, Tables, read_table


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def bag(df):
    # NaN never equals itself, so it is counted under a marker.
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


# Made-up export lines: a quote and a comma in a title, a Latin-1 byte, CRLF.
LINES = [
    ("users.dat", 1, b"1::F::1::10::48067\r\n"),
    ("users.dat", 2, b"2::M::56::16::70072 \n"),
    ("movies.dat", 1, b'1::Toy "Story", The (1995)::Animation|Comedy\n'),
    ("movies.dat", 2, b"2::Caf\xe9 Noir (1999)::Drama\t\n"),
    ("ratings.dat", 1, b"1::1::5::978300760\n"),
    ("ratings.dat", 3, b"2::2::3::978302109\r\n"),
]


def dat_frame(spark, lines):
    return spark.createDataFrame(lines, SCHEMAS["dat_lines"])


def test_convert_round_trips_through_csv(spark):
    root = fresh("csv")
    parsed = exports.parse_lines(dat_frame(spark, LINES))
    fields = {(r.file_name, r.line_no): r.fields for r in parsed.collect()}
    assert fields[("movies.dat", 2)] == ["2", "Café Noir (1999)", "Drama"]
    assert fields[("users.dat", 2)] == ["2", "M", "56", "16", "70072"]
    locations = exports.write_csv_exports(parsed, root)
    movies = exports.read_typed_csv(spark, locations["movies.dat"], "movies.dat")
    titles = sorted(r.title for r in movies.collect())
    assert titles == ['Café Noir (1999)', 'Toy "Story", The (1995)']
    with open([os.path.join(locations["movies.dat"], f) for f in os.listdir(locations["movies.dat"])
               if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "movie_id,title,genres"


def test_missing_export_file_fails(spark):
    parsed = exports.parse_lines(dat_frame(spark, [l for l in LINES if l[0] != "ratings.dat"]))
    with pytest.raises(FileNotFoundError):
        exports.require_files(parsed)


@pytest.mark.parametrize("bad", [
    ("users.dat", 9, b"9::F::x::10::48067\n"),          # unparsable age
    ("movies.dat", 9, b"1::Again (2000)::Drama\n"),     # repeated movie id
    ("ratings.dat", 9, b"1::1::5\n"),                   # missing field
])
def test_failed_check_writes_nothing(spark, bad):
    root = fresh("import")
    with pytest.raises(exports.ExportValidationError):
        exports.import_tables(spark, dat_frame(spark, LINES + [bad]), f"{root}/work", f"{root}/tables")
    assert not os.path.exists(f"{root}/tables") and not os.path.exists(f"{root}/work")


def test_import_replaces_three_tables(spark):
    root = fresh("import")
    counts = {r.table_name: r.row_count for r in
              exports.import_tables(spark, dat_frame(spark, LINES), f"{root}/work", f"{root}/tables").collect()}
    assert counts == {"users": 2, "movies": 2, "ratings": 2}
    assert sorted(os.listdir(f"{root}/tables")) == ["movies.parquet", "ratings.parquet", "users.parquet"]
    users = read_table(spark, f"{root}/tables", "users").collect()
    assert sorted(u.zip_code for u in users) == ["48067", "70072"]
