"""Row numbers and running totals within groups, safe for hot groups.

``running_total`` splits each group by a coarse step of its order that the
caller names, such as the day of a comment, and stays lazy.  ``number_rows``
needs no such step, but runs a job when it is called.

``row_number().over(Window.partitionBy(key))`` sends each group to one
task, so a movie holding a tenth of all comments, or a user with millions
of ratings, becomes one straggler task that must sort the whole group.

``number_rows`` spreads every group over many tasks instead:

1. range-partition and sort on (group key, order); a hot group spans
   several partitions, each of bounded size;
2. give every row its ordinal inside its partition
   (``monotonically_increasing_id`` is consecutive within a partition);
3. aggregate one small row per (group, partition) holding the first ordinal
   and the row count, and turn the counts into running offsets with a
   window whose groups have at most one row per partition;
4. join the offsets back on (group, partition).

Steps 3 and 4 must see exactly the partitions of step 1, so the sorted
ranges are written once with a reliable ``checkpoint()`` to the cluster's
checkpoint folder: both branches read the same files, and a lost executor
re-reads them instead of re-sampling different range bounds.  (Relying on
exchange reuse is not enough: column pruning gives the two branches
different exchanges.)  The order must be total up to rows that are equal in
every order column; such rows get consecutive positions in any order.  A
random salt is the last sort key, so even a group of identical copies is
split across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = (),
                name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``by`` group following ``order``.

    ``by`` may be empty for one global numbering.  Null group keys form
    their own group.
    """
    by = list(by)
    order_cols = [_as_column(c) for c in order]
    sort_cols = [F.col(k).asc_nulls_first() for k in by] + order_cols + [F.col("_salt")]
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.withColumn("_salt", F.rand(7))
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_ordinal", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    blocks = ranged.groupBy(*by, "_part").agg(
        F.min("_ordinal").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    blocks = blocks.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(by)],
                           F.col("_part").alias("_key_part"), "_first", "_offset")
    cond = [ranged[k].eqNullSafe(blocks[f"_key_{i}"]) for i, k in enumerate(by)]
    cond.append(ranged["_part"] == blocks["_key_part"])
    joined = ranged.join(blocks, cond, "inner")
    position = (F.col("_ordinal") - F.col("_first") + F.col("_offset") + F.lit(1)).cast("int")
    return joined.select(*df.columns, position.alias(name))


def running_total(df: DataFrame, amount: Column, order: Sequence[str | Column], by: Sequence[str],
                  step: Column, name: str, falling: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the ``by`` group up to this row in ``order``.

    ``step`` must rise, or with ``falling`` fall, along ``order`` (nulls last);
    rows of one step of a group are summed in one task.  Sums of earlier steps
    are added from an aggregate with one row per step.  No job runs early, and
    filters on ``by`` pass to the scan.  Null keys form their own group.
    """
    stepped = df.withColumn("_step", step)
    along = F.col("_step").desc_nulls_last() if falling else F.col("_step").asc_nulls_last()
    earlier = Window.partitionBy(*by).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
    sums = (stepped.groupBy(*by, "_step").agg(F.sum(amount).alias("_sum"))
            .select(*[F.col(key).alias(f"_key_{key}") for key in by], F.col("_step").alias("_key__step"),
                    F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = (Window.partitionBy(*by, "_step").orderBy(*[_as_column(c) for c in order])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = stepped.withColumn("_within", F.sum(amount).over(within))
    same = [summed[key].eqNullSafe(sums[f"_key_{key}"]) for key in [*by, "_step"]]
    return summed.join(sums, same).select(*df.columns, (F.col("_within") + F.col("_before")).alias(name))
