"""Mixes documents of many sources by weights that change in the course of training.

Each source has a weight at the start and one at the end of training, with a
straight line between them.  The mean of that line sets how many words the
source gives; the line itself sets when.  The documents of a source follow
each other in an order drawn by hash.  Where the words before a document meet
the demand that the source's weights have built up by then, the document gets
its position, from 0 (start) to 1 (end).  Sorting by position gives the order
of training.

Shares are shares of all words.  No source gives more than ``most_repeats``
times its words; what it can't give goes to the others by weight.  A source
that gives more than it has is read again from its first document.  The last
document is cut where the demand of its source ends.

Everything is SQL expressions.  Texts are read once, for their number of
words; the rest works on a narrow table in the shared folder.

Defined results: a null text has no words; documents without words are never
taken and have no position; documents without a source are a source of their
own, ranked last; rows with equal id, source and text are interchangeable; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.numbering import number_rows, running_total
from reelrank.session import new_work_dir

# Weights at the start and at the end of training, for sources in order of their names, repeating.
# Their means are 5, 2 and 1: the first kind grows, the second stays, the third fades.
SCHEDULE = ((3.0, 7.0), (2.0, 2.0), (1.5, 0.5))

BROADCAST_SOURCES = 100_000  # more sources than this are joined by a shuffle
ROWS_A_STEP = 1_000_000      # documents of one source that one task sums up


def count_words(text: Column) -> Column:
    """Number of runs of characters other than space and the controls from tab to carriage return."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\v\f\r", "")), F.lit(0)).cast("long")


def _moment(share: Column, start: Column, end: Column) -> Column:
    """When a source has given this share of its words: the inverse of its integrated weights."""
    reached = share * (start + end) / 2
    return F.coalesce(F.try_divide(2 * reached, start + F.sqrt(start * start + 2 * (end - start) * reached)), F.lit(0.0))


def _level(sources: DataFrame, most_repeats: float) -> float:
    """Words for one unit of weight, so that all sources together give as many words as they have.

    Sources at their limit drop out and the level rises for the others, until
    no further one reaches its limit.
    """
    most, level = F.col("source_size") * F.lit(float(most_repeats)), 0.0
    while True:
        full = most <= F.lit(level) * F.col("weight")
        words, given, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not words or not weight or (words - given) / weight <= level:
            return level
        level = (words - given) / weight


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE,
                   most_repeats: float = 3.0) -> DataFrame:
    """The words every source has and is to give, from rows of source and size.

    Returns source, source_size, target and its weights at the start and end.
    """
    starts, ends = (F.array(*[F.lit(float(pair[side])) for pair in schedule]) for side in (0, 1))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = number_rows(totals, [F.col("source").asc_nulls_last()], name="rank")
    place = F.pmod(F.col("rank") - 1, F.lit(len(schedule)))
    sources = (ranked.select("source", "source_size", F.get(starts, place).alias("start"), F.get(ends, place).alias("end"))
               .withColumn("weight", (F.col("start") + F.col("end")) / 2))
    target = F.least(F.col("source_size") * F.lit(float(most_repeats)), F.lit(_level(sources, most_repeats)) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"), "start", "end")


def mix_documents(docs: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE,
                  most_repeats: float = 3.0) -> DataFrame:
    """Take words of every source by its weights and order the documents for training.

    Takes doc_id, source and text.  Returns a row for each input row, sorted
    by first position: doc_id, source, size (words), source_size, target
    (words its source is to give), taken (words the mix takes of it, repeats
    counted) and copies, an array of (position, words) with one entry for each
    time it is read.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mixing")
    (docs.select("doc_id", F.col("source").cast("string"), count_words(F.col("text")).alias("size"),
                 F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("draw"))
     .write.parquet(folder))
    sizes = spark.read.parquet(folder)
    sources = source_targets(sizes.select("source", "size"), schedule, most_repeats)
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)

    bits = max(6, (sizes.count() // ROWS_A_STEP).bit_length())
    placed = running_total(sizes, F.col("size"), ["draw", "doc_id", "size"], ["source"],
                           F.shiftright("draw", 63 - bits), "up_to")
    named = sources.withColumnRenamed("source", "of")
    rows = placed.join(named, placed["source"].eqNullSafe(named["of"]))

    before, demand = F.col("up_to") - F.col("size"), F.round("target").cast("long")
    times = F.sequence(F.lit(0), F.lit(int(-(-most_repeats // 1)) - 1))  # the source is read so often at most

    def copy(time: Column) -> Column:
        begin = time * F.col("source_size") + before
        return F.struct(_moment(begin / demand, F.col("start"), F.col("end")).alias("position"),
                        F.least(F.col("size"), demand - begin).alias("words"))

    copies = F.transform(F.filter(times, lambda time: (F.col("size") > 0)
                                  & (time * F.col("source_size") + before < demand)), copy)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, one: total + one["words"])
    first = F.get("copies", F.lit(0))["position"]
    return (rows.withColumn("copies", copies)
            .orderBy(first.asc_nulls_last(), "draw")
            .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "copies"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is read, in the order of training: doc_id, source, position, words."""
    return (mixed.select("doc_id", "source", F.inline("copies"))
            .orderBy("position", F.xxhash64("doc_id", "source")))
