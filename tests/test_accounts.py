"""Accounts registered twice: whose rows move, and all new or all old tables."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelrank.operators import accounts
from reelrank.plans.accounts import TABLES, current_tables, run_account_merge
from reelrank.sources.tables import read_table


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_rows_move_to_the_account_that_stays(spark):
    # Made-up accounts: 3 and 5 repeat the email of 2; 4 differs by case; 6 and 7 have none.
    known = spark.createDataFrame([(5, "a@x"), (2, "a@x"), (3, "a@x"), (4, "A@x"), (6, None), (7, None)],
                                  "user_id long, email string")
    removed = accounts.repeated_accounts(known)
    assert rows(removed) == [(3, 2, "a@x"), (5, 2, "a@x")]
    saved = spark.createDataFrame([(2, 1, 10), (2, 1, 10), (3, 1, 30), (5, 8, 5), (5, 8, 6), (2, 9, 1), (2, 9, 1), (4, 1, 7)],
                                  "user_id long, movie_id long, added_at long")
    assert rows(accounts.move_watchlist(saved, removed)) == [(2, 1, 30), (2, 8, 6), (2, 9, 1), (2, 9, 1), (4, 1, 7)]
    rated = spark.createDataFrame([(3, 1), (3, 1), (None, 1), (4, None)], "user_id long, movie_id long")
    assert rows(accounts.move_rows(rated, removed)) == [(2, 1), (2, 1), (4, None), (None, 1)]
    assert rows(accounts.without_removed(rated, removed)) == [(4, None), (None, 1)]


def test_a_stop_before_the_end_changes_nothing_and_a_second_run_finds_nothing(spark, sf001, tmp_path, monkeypatch):
    root, write = str(tmp_path), DataFrameWriter.parquet

    def stop(writer, path, *args, **kwargs):
        if path.endswith("/versions"):
            raise RuntimeError("stopped")
        return write(writer, path, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(DataFrameWriter, "parquet", stop)
        run_account_merge(spark, sf001, root)
    assert current_tables(spark, root) == (0, None)
    removed = run_account_merge(spark, sf001, root)
    _, folder = current_tables(spark, root)
    new, old = ({name: read_table(spark, place, name) for name in TABLES} for place in (folder, sf001))
    assert removed.count() == old["accounts"].count() - new["accounts"].count() > 0
    assert new["accounts"].groupBy("email").count().where("count > 1").isEmpty()
    for name in ("ratings", "movie_comments"):
        assert new[name].count() == old[name].count()
        assert new[name].join(removed, F.col("user_id") == F.col("removed_user_id"), "left_semi").isEmpty()
    assert run_account_merge(spark, sf001, root).isEmpty()
