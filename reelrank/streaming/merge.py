"""The web-action merge run continuously over the action stream.

The merged tables are kept as the stored tables plus per-batch overlays
(merge on read), so a micro-batch writes work proportional to what it
touched, never a copy of the stored tables:

* every batch appends its de-duplicated actions to an action log;
* ratings and watchlist: for each (user, movie) pair the batch touches, the
  pair's final rows are recomputed from the stored rows and the whole log
  of that pair only, and written as the batch's overlay.  A later overlay
  of a pair supersedes earlier ones, because each is computed from all
  actions of the pair seen so far;
* accounts: registrations are renumbered from the whole log of
  registrations (ids depend on every lower seq) and written as the batch's
  snapshot of new accounts;
* comments: the batch's comments are written as an overlay; a comment by an
  account registered earlier in the batch order is named at read time.

A batch is visible once its id is recorded in ``_versions`` (written last),
and readers only use overlays of recorded batches, so no version exposes an
action twice or half a batch.  Effects follow seq order even when a lower
seq arrives late, because every overlay is recomputed from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators import merge
from reelrank.plans.jobs import MERGED_TABLES
from reelrank.session import new_work_dir
from reelrank.streaming import source
from reelrank.sources.snapshots import path_exists
from reelrank.sources.tables import SCHEMAS, read_table, table_path

VERSIONS = T.StructType([T.StructField("version", T.LongType())])
PAIR = merge.PAIR
WATCHLIST_KINDS = (merge.WATCHLIST_ADD, merge.WATCHLIST_REMOVE, merge.WATCHLIST_TOGGLE)

_PAIR_KEYS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType())])
_REGISTERED = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("username", T.StringType()),
                            T.StructField("email", T.StringType()), T.StructField("seq", T.LongType())])
_COMMENTS = T.StructType(list(SCHEMAS["movie_comments"].fields) + [T.StructField("seq", T.LongType())])


def _overlay_path(root: str, part: str, batch_id: int) -> str:
    return f"{root}/overlays/{part}/batch_id={batch_id}"


def _read_overlay(spark: SparkSession, root: str, part: str, schema, version: int) -> DataFrame:
    path = f"{root}/overlays/{part}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    return spark.read.parquet(path).filter(F.col("batch_id") <= version)


def current_version(spark: SparkSession, root: str) -> int | None:
    path = f"{root.rstrip('/')}/_versions"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(VERSIONS).parquet(path).agg(F.max("version").alias("v")).first()["v"]


def _touched(batch: DataFrame, kinds) -> DataFrame:
    return batch.filter(F.col("kind").isin(*kinds)).select(*PAIR).distinct()


def _restrict(df: DataFrame, keys: DataFrame) -> DataFrame:
    k = keys.select(F.col("user_id").alias("_u"), F.col("movie_id").alias("_m"))
    return df.join(k, df["user_id"].eqNullSafe(k["_u"]) & df["movie_id"].eqNullSafe(k["_m"]), "left_semi")


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, stored: dict[str, DataFrame],
                root: str) -> None:
    """Write the overlays of one de-duplicated batch, then record it."""
    source.write_delta(batch, root, batch_id)
    # Every use of the stream's own batch would look up its actions in the state store again.
    batch = source.read_deltas(spark, root, SCHEMAS["web_actions"]).filter(F.col("batch_id") == batch_id).drop("batch_id")
    log = source.read_deltas(spark, root, SCHEMAS["web_actions"]).filter(F.col("batch_id") <= batch_id) \
        .drop("batch_id")

    rated = _touched(batch, [merge.RATE])
    ratings = merge.upsert_ratings(_restrict(stored["ratings"], rated), _restrict(log, rated))
    ratings.write.mode("overwrite").parquet(_overlay_path(root, "ratings", batch_id))

    saved = _touched(batch, WATCHLIST_KINDS)
    saved.write.mode("overwrite").parquet(_overlay_path(root, "watchlist_keys", batch_id))
    watchlist = merge.replay_watchlist(_restrict(stored["watchlist"], saved), _restrict(log, saved))
    watchlist.write.mode("overwrite").parquet(_overlay_path(root, "watchlist", batch_id))

    registrations = log.filter(F.col("kind") == merge.REGISTER)
    merge.registered_accounts(stored["accounts"], registrations).write.mode("overwrite").parquet(
        _overlay_path(root, "accounts", batch_id))

    comments = merge.new_comments(batch, stored["accounts"], keep_seq=True)
    comments.write.mode("overwrite").parquet(_overlay_path(root, "movie_comments", batch_id))

    spark.createDataFrame([(batch_id,)], VERSIONS).write.mode("append").parquet(f"{root}/_versions")


def start_web_action_merge(spark: SparkSession, actions_source: str, stored_dir: str, root: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    source.use_rocksdb_state(spark)
    root = root.rstrip("/")
    stream = source.distinct_actions(source.action_stream(spark, actions_source, max_files_per_trigger))
    stored = {name: read_table(spark, stored_dir, name) for name in MERGED_TABLES}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, stored, root)

    return source.start(stream, root, on_batch, available_now)


def _latest_pairs(rows: DataFrame) -> DataFrame:
    """Rows of each pair from the latest batch that touched it."""
    newest = rows.groupBy(*PAIR).agg(F.max("batch_id").alias("_newest"))
    n = newest.select(F.col("user_id").alias("_u"), F.col("movie_id").alias("_m"), "_newest")
    cond = rows["user_id"].eqNullSafe(n["_u"]) & rows["movie_id"].eqNullSafe(n["_m"]) \
        & (rows["batch_id"] == n["_newest"])
    return rows.join(n, cond, "left_semi")


def _compaction(spark: SparkSession, root: str, name: str, version: int) -> int | None:
    """Newest compacted version of ``name`` at or below ``version``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/compacted/{name}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        label = status.getPath().getName()
        if label.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{status.getPath()}/_SUCCESS")):
            done.append(int(label.split("=", 1)[1]))
    done = [v for v in done if v <= version]
    return max(done) if done else None


def _after(df: DataFrame, since: int | None) -> DataFrame:
    return df if since is None else df.filter(F.col("batch_id") > since)


def read_merged(spark: SparkSession, stored_dir: str, root: str, name: str,
                version: int | None = None) -> DataFrame:
    """Table ``name`` as of a recorded batch (default: the latest one).

    Ratings and watchlist start from the newest compaction at or below the
    version, or from the stored table, and apply the later overlays.
    """
    root = root.rstrip("/")
    stored = read_table(spark, stored_dir, name)
    version = current_version(spark, root) if version is None else version
    if version is None:
        return stored
    cols = [f.name for f in SCHEMAS[name].fields]
    if name in ("ratings", "watchlist"):
        since = _compaction(spark, root, name, version)
        if since is not None:
            stored = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/compacted/{name}/upto={since}")
    if name == "ratings":
        overlay = _latest_pairs(_after(_read_overlay(spark, root, "ratings", SCHEMAS["ratings"], version), since))
        return merge.without_pairs(stored, overlay).select(*cols).unionByName(overlay.select(*cols))
    if name == "watchlist":
        keys = _after(_read_overlay(spark, root, "watchlist_keys", _PAIR_KEYS, version), since)
        newest = keys.groupBy(*PAIR).agg(F.max("batch_id").alias("batch_id"))
        rows = _read_overlay(spark, root, "watchlist", SCHEMAS["watchlist"], version)
        rows = rows.join(newest, [rows["user_id"].eqNullSafe(newest["user_id"]),
                                  rows["movie_id"].eqNullSafe(newest["movie_id"]),
                                  rows["batch_id"] == newest["batch_id"]], "left_semi")
        return merge.without_pairs(stored, newest).select(*cols).unionByName(rows.select(*cols))
    registered = _read_overlay(spark, root, "accounts", _REGISTERED, version).filter(
        F.col("batch_id") == version).drop("batch_id")
    if name == "accounts":
        created = registered.select("user_id", "username", "email", F.lit(None).cast("string").alias("password_hash"))
        return stored.select(*cols).unionByName(created)
    if name == "movie_comments":
        comments = _read_overlay(spark, root, "movie_comments", _COMMENTS, version)
        new = registered.select("user_id", F.col("username").alias("_new_name"), F.col("seq").alias("_reg_seq"))
        named = (comments.join(new, "user_id", "left")
                 .withColumn("username", F.coalesce(F.col("username"),
                                                    F.when(F.col("_reg_seq") < F.col("seq"), F.col("_new_name")))))
        return stored.select(*cols).unionByName(named.select(*cols))
    raise ValueError(name)


def compact_merged(spark: SparkSession, stored_dir: str, root: str) -> int | None:
    """Write ratings and watchlist as of the latest recorded batch, so later
    reads apply only the overlays after it."""
    root = root.rstrip("/")
    version = current_version(spark, root)
    if version is None:
        return None
    for name in ("ratings", "watchlist"):
        if _compaction(spark, root, name, version) != version:
            read_merged(spark, stored_dir, root, name, version).write.mode("overwrite").parquet(
                f"{root}/compacted/{name}/upto={version}")
    return version


def merge_counts(spark: SparkSession, stored_dir: str, root: str) -> DataFrame:
    rows = []
    for name in MERGED_TABLES:
        before = read_table(spark, stored_dir, name).count()
        rows.append((name, before, read_merged(spark, stored_dir, root, name).count()))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def stream_web_action_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-merge")
    start_web_action_merge(spark, table_path(data_dir, "web_actions"), data_dir, root).awaitTermination()
    return merge_counts(spark, data_dir, root)
