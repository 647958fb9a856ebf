"""The operators of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    decontaminate, exact_dedup, html_text, language_id, license_scan, mixing, packing, similar_texts, substring_dedup,
    token_alignment, toxicity, whitening)
from reelrank.sources.tables import table_path


def _share(parts: int) -> Column:
    """A number from 0 to parts - 1 that doc_id alone decides; null ids get 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many an earlier document's passages cover, and the hash of the rest."""
    found = substring_dedup.remove_repeated_passages(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one of equal text that stays."""
    return exact_dedup.find_equal_texts(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return html_text.extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out of training."""
    docs = read(spark, data_dir, "documents")
    model = language_id.train(docs.where(_share(5) != 0))
    return language_id.identify(docs, model).select(
        "doc_id", (_share(5) == 0).alias("held_out"), "lang_pred", "score")


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; labels of a third of them are held out of training."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(_share(3) != 1))
    return toxicity.score(docs, model).select("doc_id", (_share(3) == 1).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2048 tokens.

    tokenizer_dir holds word_bpe_49k.json; it defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read(spark, data_dir, "documents"), path, capacity=2048)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.assign_sequences(digests, capacity=2048)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and coverage."""
    return license_scan.find_notices(read(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that a document repeats, with its place and edits."""
    return decontaminate.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its class of similar documents (Jaccard 0.8 of word 5-grams) and its number of links."""
    return similar_texts.similar_texts(read(spark, data_dir, "documents"), threshold=0.8)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer fall on each other in every document.

    tokenizer_dir holds byte_bpe_50k.json and piece_bpe_32k.model; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the 16 leading components of all, each scaled to variance one."""
    return whitening.whiten(read(spark, data_dir, "embeddings"), components=16)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in the order of a curriculum, with the words that the mix takes of each."""
    return mixing.mix_documents(read(spark, data_dir, "documents"))
