"""Joins accounts that one person registered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_accounts(accounts: DataFrame) -> DataFrame:
    """(removed_user_id, kept_user_id, email) of accounts whose email has an account with a lower id.

    Emails must be exactly equal.  Accounts without an email repeat none.
    """
    kept = (accounts.where("email is not null").groupBy("email")
            .agg(F.min("user_id").alias("kept_user_id"), F.max("user_id").alias("_last"))
            .where("kept_user_id < _last").drop("_last"))
    return (accounts.join(kept, "email").where("user_id > kept_user_id")
            .select(F.col("user_id").alias("removed_user_id"), "kept_user_id", "email").distinct())


def without_removed(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Rows of users that stay, and those without a user."""
    return rows.join(removed, rows["user_id"] == removed["removed_user_id"], "left_anti")


def _moved(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Rows under the account that stays; _received tells which ones changed hands."""
    links = removed.select("removed_user_id", "kept_user_id")
    return (rows.join(links, rows["user_id"] == links["removed_user_id"], "left")
            .select(*[F.coalesce("kept_user_id", "user_id").alias(name) if name == "user_id" else rows[name]
                      for name in rows.columns], F.col("kept_user_id").isNotNull().alias("_received")))


def move_rows(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Every row, repeated ones too, under the account that stays."""
    return _moved(rows, removed).drop("_received")


def move_watchlist(watchlist: DataFrame, removed: DataFrame) -> DataFrame:
    """The watchlist under the accounts that stay.

    A (user, movie) pair that received rows keeps one, with the latest
    added_at; all other rows stay as they are.
    """
    rows, pair = _moved(watchlist, removed), ["user_id", "movie_id"]
    received = rows.where("_received").select(*pair).distinct()
    joined = rows.join(received, pair, "left_semi").groupBy(*pair).agg(F.max("added_at").alias("added_at"))
    return rows.join(received, pair, "left_anti").drop("_received").unionByName(joined)


def count_rows(removed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add to each removed account its number of rows in each table, 0 if none."""
    for name, rows in tables.items():
        counts = rows.groupBy(F.col("user_id").alias("removed_user_id")).agg(
            F.count(F.lit(1)).alias(name))
        removed = removed.join(counts, "removed_user_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return removed
