"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is reduced to signed sums for each group and written to a
folder of its own.  One row in the table of commits then makes it count.
That row is a single file, so a stopped commit leaves nothing behind that
readers see, and a batch that is delivered again finds its row and does
nothing.  Totals are the sums over committed batches; ``compact`` folds them
into one, which keeps reading cheap.

A store has one writer at a time.

Defined results: an insert adds its tokens and a document, a delete takes
both away, a revision adds the difference to the previous count; null
counts are zero; null sources and languages are groups like any other;
groups without documents and tokens are left out of the totals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tokens import encoder, share_tokenizer
from reelrank.llm.words import utf8

GROUP = ["source", "lang", "tokenizer_version"]
SUMS = "source string, lang string, tokenizer_version string, documents long, tokens long"
COMMITS = "batch_id string, folder string, replaces array<string>"
TEXTS_AT_ONCE = 256


def count_tokens(docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, source, lang, the columns to keep and the number of tokens of each text; null counts as empty."""
    names = ["doc_id", "source", "lang", *keep]
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                counts = [len(ids) // 4 for ids in words.encode(utf8(batch.column("text")))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in names), pa.array(counts, pa.int64())], [*names, "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
                       *keep, *(["text"] if "text" not in keep else []))
    return rows.mapInArrow(counted, rows.select(names).schema.add("tokens", "long"))


class TokenTotals:
    """A store of totals in a folder that all machines share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _commits(self) -> list:
        """The commits that count: those that no compaction has replaced."""
        try:
            rows = self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return rows

    def _write(self, batch_id: str, sums: DataFrame, replaces: list[str]) -> None:
        folder = f"{self.folder}/sums/{uuid.uuid4().hex}"
        sums.write.parquet(folder)
        (self.spark.createDataFrame([(batch_id, folder, replaces)], COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/commits"))

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch once; returns whether it was new.

        changes has source, lang, tokenizer_version, change (insert, delete
        or revise), tokens and previous_tokens (revisions only).
        """
        if any(row.batch_id == batch_id for row in self._commits()):
            return False
        sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
        tokens, previous = F.coalesce("tokens", F.lit(0)), F.coalesce("previous_tokens", F.lit(0))
        sums = changes.groupBy(*GROUP).agg(
            F.sum(sign).cast("long").alias("documents"),
            F.sum(F.when(F.col("change") == "revise", tokens - previous).otherwise(sign * tokens)).alias("tokens"))
        self._write(batch_id, sums, [])
        return True

    def totals(self) -> DataFrame:
        """The current sums of every group."""
        commits = self._commits()
        replaced = {folder for row in commits for folder in row.replaces}
        folders = [row.folder for row in commits if row.folder not in replaced]
        if not folders:
            return self.spark.createDataFrame([], SUMS)
        return (self.spark.read.schema(SUMS).parquet(*folders).groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))

    def compact(self) -> None:
        """Fold all committed batches into one set of sums; batch ids stay known."""
        commits = self._commits()
        if commits:
            self._write(f"compaction {uuid.uuid4().hex}", self.totals(), [row.folder for row in commits])
