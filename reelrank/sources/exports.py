"""Legacy '::' export files: decode, split, convert to CSV, import as tables.

The export arrives as one row per line (file name, line number, raw
ISO-8859-1 bytes).  Lines are decoded, stripped of surrounding blanks,
tabs and line endings, and split on the two-character separator '::'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layouts of the three export files: column name and type, in field order.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "users.dat": [("user_id", "bigint"), ("gender", "string"), ("age", "int"),
                  ("occupation", "int"), ("zip_code", "string")],
    "movies.dat": [("movie_id", "bigint"), ("title", "string"), ("genres", "string")],
    "ratings.dat": [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"),
                    ("timestamp", "bigint")],
}
# Table each export file loads into, and the key that must be unique in it.
TARGET_TABLES = {"users.dat": ("users", "user_id"), "movies.dat": ("movies", "movie_id"),
                 "ratings.dat": ("ratings", None)}
SEPARATOR = "::"
LINE_STRIP = r"^[ \t\r\n]+|[ \t\r\n]+\z"


class ExportValidationError(ValueError):
    """The export failed a check; nothing was written."""


def parse_lines(dat_lines: DataFrame) -> DataFrame:
    """(file_name, line_no, field_count, fields) for every line."""
    text = F.regexp_replace(F.decode(F.col("raw"), "ISO-8859-1"), LINE_STRIP, "")
    fields = F.split(text, SEPARATOR, -1)
    return dat_lines.select("file_name", "line_no", F.size(fields).alias("field_count"), fields.alias("fields"))


def require_files(parsed: DataFrame, names=tuple(LAYOUTS)) -> None:
    """Fail unless every export file has at least one line."""
    present = {r["file_name"] for r in parsed.select("file_name").distinct().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise FileNotFoundError(f"export files missing: {', '.join(missing)}")


def layout_columns(parsed: DataFrame, file_name: str, typed: bool = False) -> DataFrame:
    """The lines of one file as named columns, as text or cast to their types."""
    cols = []
    for i, (name, kind) in enumerate(LAYOUTS[file_name]):
        value = F.try_element_at(F.col("fields"), F.lit(i + 1))
        cols.append((value.try_cast(kind) if typed and kind != "string" else value).alias(name))
    return parsed.filter(F.col("file_name") == file_name).select("line_no", *cols)


# Blanks at the ends of fields stay, and a missing field differs from an empty one: it is written as a
# private-use character, which ISO-8859-1 text can't hold.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "\ue000",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_exports(parsed: DataFrame, output_root: str) -> dict[str, str]:
    """One UTF-8 CSV folder per export file, header first, lines in order.

    Fields are quoted with '"' and embedded quotes doubled, so titles with
    commas or quotes read back unchanged.
    """
    locations = {}
    for file_name in LAYOUTS:
        location = f"{output_root.rstrip('/')}/{file_name.replace('.dat', '')}"
        (layout_columns(parsed, file_name).orderBy("line_no").drop("line_no")
         .write.mode("overwrite").options(**CSV_OPTIONS).csv(location))
        locations[file_name] = location
    return locations


def read_typed_csv(spark: SparkSession, location: str, file_name: str) -> DataFrame:
    """Read one converted CSV folder, columns picked by header name and cast.

    A malformed file fails the read (FAILFAST) rather than yielding nulls.
    """
    raw = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST", inferSchema=False).csv(location)
    return raw.select(*[F.col(name).cast(kind).alias(name) for name, kind in LAYOUTS[file_name]])


def validation_report(parsed: DataFrame) -> DataFrame:
    """One row per export file: lines, wrong field counts, unparsable
    numbers and duplicated ids.

    Two passes over the lines whatever the number of layouts: one
    aggregation by file for counts and parse failures, one for the ids
    that occur more than once.
    """
    file_name = F.col("file_name")
    expected = F.lit(None).cast("int")
    bad_number = F.lit(False)
    key = F.lit(None).cast("bigint")
    for name, layout in LAYOUTS.items():
        expected = F.when(file_name == name, F.lit(len(layout))).otherwise(expected)
        failures = F.lit(False)
        for i, (_, kind) in enumerate(layout):
            if kind != "string":
                value = F.try_element_at(F.col("fields"), F.lit(i + 1))
                failures = failures | value.isNull() | value.try_cast(kind).isNull()
        bad_number = F.when(file_name == name, failures).otherwise(bad_number)
        if TARGET_TABLES[name][1]:
            key = F.when(file_name == name, F.try_element_at(F.col("fields"), F.lit(1)).try_cast("bigint")).otherwise(key)
    known = parsed.filter(file_name.isin(*LAYOUTS))
    counts = known.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("field_count") != expected).alias("bad_field_counts"),
        F.count_if(bad_number).alias("bad_numbers"))
    keyed = [n for n in LAYOUTS if TARGET_TABLES[n][1]]
    dups = (known.filter(file_name.isin(*keyed)).groupBy("file_name", key.alias("_k"))
            .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("duplicate_ids")))
    return (counts.join(dups, "file_name", "left")
            .select("file_name", "lines", "bad_field_counts", "bad_numbers",
                    F.coalesce(F.col("duplicate_ids"), F.lit(0)).alias("duplicate_ids")))


def check_export(parsed: DataFrame) -> dict[str, int]:
    """Raise ExportValidationError on any failed check; else lines per file."""
    require_files(parsed)
    rows = validation_report(parsed).collect()
    problems = [f"{r['file_name']}: {r['bad_field_counts']} bad field counts, {r['bad_numbers']} "
                f"unparsable numbers, {r['duplicate_ids']} duplicated ids"
                for r in rows if r["bad_field_counts"] or r["bad_numbers"] or r["duplicate_ids"]]
    if problems:
        raise ExportValidationError("; ".join(problems))
    return {r["file_name"]: int(r["lines"]) for r in rows}


def import_tables(spark: SparkSession, dat_lines: DataFrame, work_root: str, tables_root: str) -> DataFrame:
    """Validate the export, convert it to CSV, read the CSV back typed and
    replace the users, movies and ratings tables under ``tables_root``.

    Nothing is written when a check fails.  Returns (table_name, row_count).
    """
    parsed = parse_lines(dat_lines)
    lines = check_export(parsed)
    locations = write_csv_exports(parsed, f"{work_root.rstrip('/')}/csv")
    rows = []
    for file_name, location in locations.items():
        table, _ = TARGET_TABLES[file_name]
        read_typed_csv(spark, location, file_name).write.mode("overwrite").parquet(
            f"{tables_root.rstrip('/')}/{table}.parquet")
        rows.append((table, lines[file_name]))
    return spark.createDataFrame(rows, T.StructType([T.StructField("table_name", T.StringType()),
                                                     T.StructField("row_count", T.LongType())]))
