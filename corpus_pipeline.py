"""From crawled documents to packed training sequences.

Each stage takes what the one before it kept.  All but the last return rows
of the documents table; the last returns packed pieces with their token ids.
Stages are written to the shared folder, so each starts from a plain table.

Filters judge every row by its own text, whatever its doc_id: rows that
repeat one, or have none, stay or go each for itself.  Columns beyond doc_id,
text and lang pass through as they are, whatever their names.  An empty table
stays empty at every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontaminate, exact_dedup, language_id, packing, similar_texts
from reelrank.llm.batches import stored
from reelrank.llm.queries import read
from reelrank.session import new_work_dir

LEAST_LANGUAGE_SHARE = 0.4  # below this no language accounts for the text
ROW = "__corpus_row"        # names a row while a stage works on it


def _numbered(docs: DataFrame) -> DataFrame:
    """Stored documents with a row number: that of their file and their place in it, the same at every reading.

    The driver numbers the files; it holds their list anyway.
    """
    path = F.col("_metadata.file_path")
    files = sorted(row.file for row in docs.select(path.alias("file")).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "__corpus_number long, __corpus_file string")
    placed = docs.withColumns({ROW: F.col("_metadata.row_index"), "__corpus_path": path})
    return (placed.join(F.broadcast(numbers), F.col("__corpus_path") == F.col("__corpus_file"))
            .select(*[docs[name] for name in docs.columns],
                    (F.shiftleft("__corpus_number", 40) + F.col(ROW)).alias(ROW)))


def _texts(rows: DataFrame) -> DataFrame:
    """Texts under their row numbers, for operators that name documents by doc_id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row isn't among the rejected doc_ids.

    These are stored first: Spark then knows how few they are and, as long as
    they are, sends them to the texts instead of shuffling texts.
    """
    found = stored(rejected.select(F.col("doc_id").alias("__corpus_rejected")).distinct(), "rejected-rows")
    return rows.join(found, F.col(ROW) == F.col("__corpus_rejected"), "left_anti").drop(ROW)


def _others(rows: DataFrame, groups: DataFrame, order: list[Column]) -> DataFrame:
    """The doc_ids of all rows but the first of each group, from (doc_id, group)."""
    groups = stored(groups, "row-groups")
    several = groups.groupBy("group").agg(F.count("*").alias("members")).where("members > 1").select("group")
    members = groups.join(several, "group").join(
        rows.select(F.col(ROW).alias("number"), F.struct(*order, ROW).alias("rank")), F.col("doc_id") == F.col("number"))
    first = members.groupBy("group").agg(F.min_by("doc_id", "rank").alias("first"))
    return members.join(first, "group").where("doc_id != first")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go.

    Where no document has a language, none can be told and all go.
    """
    rows = _numbered(docs)
    found = language_id.identify(_texts(rows), language_id.train(docs))
    return _without(rows, found.where(
        (F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SHARE)))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the longest as written, then that with the smallest doc_id."""
    rows = _numbered(docs)
    equal = exact_dedup.find_equal_texts(_texts(rows)).where("group_size > 1")
    longest = [-F.coalesce(F.length("text"), F.lit(0)), F.col("doc_id").isNull(), F.col("doc_id")]
    return _without(rows, _others(rows, equal.select("doc_id", F.col("keep_id").alias("group")), longest))


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest doc_id."""
    rows = _numbered(docs)
    similar = similar_texts.similar_texts(_texts(rows), threshold=0.8)
    return _without(rows, _others(rows, similar.select("doc_id", F.col("class_id").alias("group")),
                                  [F.col("doc_id").isNull(), F.col("doc_id")]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    rows = _numbered(docs)
    return _without(rows, decontaminate.find_passages(_texts(rows), read(spark, sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their ids, sequence and offset."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("similar texts", dissimilar_texts),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, location = read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{location}/{number}")
        docs = spark.read.parquet(f"{location}/{number}")
    return docs
