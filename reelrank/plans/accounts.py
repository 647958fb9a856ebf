"""The job that joins accounts registered twice with one email.

Each run writes new versions of all five tables into a folder of its own.  A
single row written last makes them current, so readers see all new tables or
all old ones, and a run that stops anywhere changes nothing that they see.
One run at a time may write to an output folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import accounts
from reelrank.session import new_work_dir
from reelrank.sources.snapshots import path_exists
from reelrank.sources.tables import read_table, table_path

TABLES = ("accounts", "ratings", "watchlist", "movie_comments", "recommendations")
VERSIONS = "number int, tables string"


def current_tables(spark: SparkSession, output_root: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete version; 0 and None before the first."""
    path = f"{output_root.rstrip('/')}/versions"
    if not path_exists(spark, path):
        return 0, None
    newest = spark.read.schema(VERSIONS).parquet(path).orderBy(F.col("number").desc()).first()
    return (newest["number"], newest["tables"]) if newest else (0, None)


def run_account_merge(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Join repeated accounts in the current tables, at first those of ``data_dir``.

    Returns one row per removed account: its id, the id that stays, the email
    and its number of rows in each table before.
    """
    root = output_root.rstrip("/")
    number, source = current_tables(spark, root)
    old = {name: read_table(spark, source or data_dir, name) for name in TABLES}
    target = f"{root}/runs/{uuid.uuid4().hex}"

    counted = accounts.count_rows(accounts.repeated_accounts(old["accounts"]), {
        "ratings": old["ratings"], "watchlist_rows": old["watchlist"], "comments": old["movie_comments"],
        "recommendations": old["recommendations"]})
    counted.write.parquet(table_path(target, "removed_accounts"))
    removed = spark.read.schema(counted.schema).parquet(table_path(target, "removed_accounts"))

    new = {
        "accounts": accounts.without_removed(old["accounts"], removed),
        "ratings": accounts.move_rows(old["ratings"], removed),
        "watchlist": accounts.move_watchlist(old["watchlist"], removed),
        "movie_comments": accounts.move_rows(old["movie_comments"], removed),
        "recommendations": accounts.without_removed(old["recommendations"], removed),
    }
    for name, rows in new.items():
        rows.write.parquet(table_path(target, name))
    spark.createDataFrame([(number + 1, target)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return removed


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accounts with one email under the lowest id; one row per removed account with its rows per table."""
    return run_account_merge(spark, data_dir, new_work_dir(spark, "accounts"))


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH removed AS (
  SELECT user_id, min(user_id) OVER (PARTITION BY email) AS kept, email FROM accounts WHERE email IS NOT NULL)
SELECT user_id AS removed_user_id, kept AS kept_user_id, email,
       (SELECT count(*) FROM ratings t WHERE t.user_id = removed.user_id) AS ratings,
       (SELECT count(*) FROM watchlist t WHERE t.user_id = removed.user_id) AS watchlist_rows,
       (SELECT count(*) FROM movie_comments t WHERE t.user_id = removed.user_id) AS comments,
       (SELECT count(*) FROM recommendations t WHERE t.user_id = removed.user_id) AS recommendations
FROM removed WHERE user_id > kept"""
