"""Reading web actions as a stream and writing exactly-once batch deltas.

Every streaming job here follows one pattern:

1. read the action table as a file stream with its declared schema;
2. drop redelivered copies with a state-store ``dropDuplicates("seq")``,
   whose state lives in the query checkpoint, so a restart neither
   forgets nor repeats a seq;
3. in ``foreachBatch`` write the batch's effect to ``deltas/batch_id=<id>``
   with overwrite.  A batch replayed after a failure has the same id and the
   same rows (the offset log fixes them), so the rewrite is idempotent;
4. readers combine the deltas (sums, "highest seq wins", unions), which
   are all independent of arrival order.

Readers only use batches the query has committed (its checkpoint's commit
log), so a batch being written is never half visible.  Because every delta
is a mergeable summary, ``compact`` can fold all committed deltas into one
snapshot; readers then start from the newest snapshot and add only the
deltas after it, so read cost stays bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources.snapshots import path_exists
from reelrank.sources.tables import SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def action_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Web actions as a stream.  ``source`` is a folder of Parquet files or
    a single file (read through a glob, as file streams need folders)."""
    reader = spark.readStream.schema(SCHEMAS["web_actions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source if _is_directory(spark, source) else source.rstrip("/") + "*"
    return reader.parquet(path)


def distinct_actions(stream: DataFrame) -> DataFrame:
    """One row per seq over the whole stream, across restarts."""
    return stream.dropDuplicates(["seq"])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large dedup state in RocksDB unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def write_delta(batch: DataFrame, root: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/deltas/batch_id={batch_id}")


def read_deltas(spark: SparkSession, root: str, schema) -> DataFrame:
    path = f"{root.rstrip('/')}/deltas"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def committed_batch(spark: SparkSession, root: str) -> int | None:
    """Highest batch id in the query's commit log, or None before the first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_checkpoint/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = [int(st.getPath().getName()) for st in fs.listStatus(path) if st.getPath().getName().isdigit()]
    return max(ids) if ids else None


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/compacted")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    done = [int(n.split("=", 1)[1]) for n in names if n.startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/compacted/{n}/_SUCCESS"))]
    return max(done) if done else None


def read_state(spark: SparkSession, root: str, schema, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The reduced sink over every committed batch: newest snapshot plus the
    deltas written after it."""
    root = root.rstrip("/")
    upto = committed_batch(spark, root)
    snapshot_at = _latest_snapshot(spark, root)
    parts = []
    if snapshot_at is not None:
        parts.append(spark.read.schema(schema).parquet(f"{root}/compacted/upto={snapshot_at}"))
    if upto is not None and path_exists(spark, f"{root}/deltas"):
        deltas = spark.read.parquet(f"{root}/deltas").filter(
            (F.col("batch_id") <= upto) & (F.col("batch_id") > (-1 if snapshot_at is None else snapshot_at)))
        parts.append(deltas.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return reduce(out)


def compact(spark: SparkSession, root: str, schema, reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold every committed batch into a snapshot ``compacted/upto=<id>``."""
    upto = committed_batch(spark, root)
    if upto is None or upto == _latest_snapshot(spark, root):
        return upto
    state = read_state(spark, root, schema, reduce)
    state.write.mode("overwrite").parquet(f"{root.rstrip('/')}/compacted/upto={upto}")
    return upto


def start(stream: DataFrame, root: str, on_batch: Callable[[DataFrame, int], None],
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start the query with its checkpoint under ``root``."""
    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
