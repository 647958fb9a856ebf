"""Merges of the web-action batch into ratings, watchlist, comments,
accounts and stored recommendations, as queries returning the new table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import merge
from reelrank.sources.tables import Tables

# The batch's actions with redelivered copies collapsed, in SQL.
_ACTIONS_CTE = """
acts AS (SELECT DISTINCT ON (seq) * FROM web_actions ORDER BY seq)"""


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings after the batch's rate actions: the highest-seq action of a pair replaces all its rows."""
    t = Tables(spark, data_dir)
    return merge.upsert_ratings(t.ratings, t.web_actions)


UPSERT_RATINGS_SQL = f"""
WITH {_ACTIONS_CTE},
last AS (SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating,
                CAST(floor(epoch_us(arg_max(event_time, seq)) / 1000000) AS BIGINT) AS timestamp
         FROM acts WHERE kind = 'rate' GROUP BY user_id, movie_id)
SELECT r.user_id, r.movie_id, r.rating, r.timestamp FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.user_id IS NOT DISTINCT FROM r.user_id
                  AND l.movie_id IS NOT DISTINCT FROM r.movie_id)
UNION ALL SELECT user_id, movie_id, rating, timestamp FROM last"""


def apply_watchlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist after the batch's adds and removes: the highest-seq change of a pair decides."""
    t = Tables(spark, data_dir)
    return merge.apply_watchlist_changes(t.watchlist, t.web_actions)


APPLY_WATCHLIST_CHANGES_SQL = f"""
WITH {_ACTIONS_CTE},
last AS (SELECT user_id, movie_id, arg_max(kind, seq) AS kind,
                CAST(floor(epoch_us(arg_max(event_time, seq)) / 1000000) AS BIGINT) AS added_at
         FROM acts WHERE kind IN ('watchlist_add', 'watchlist_remove') GROUP BY user_id, movie_id)
SELECT w.user_id, w.movie_id, w.added_at FROM watchlist w
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.user_id IS NOT DISTINCT FROM w.user_id
                  AND l.movie_id IS NOT DISTINCT FROM w.movie_id)
UNION ALL SELECT user_id, movie_id, added_at FROM last WHERE kind = 'watchlist_add'"""


def toggle_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist after the batch's toggles: each toggle flips a pair's membership."""
    t = Tables(spark, data_dir)
    return merge.toggle_watchlist(t.watchlist, t.web_actions)


TOGGLE_WATCHLIST_SQL = f"""
WITH {_ACTIONS_CTE},
tg AS (SELECT user_id, movie_id, count(*) AS n,
              CAST(floor(epoch_us(arg_max(event_time, seq)) / 1000000) AS BIGINT) AS added_at
       FROM acts WHERE kind = 'watchlist_toggle' GROUP BY user_id, movie_id),
st AS (SELECT tg.*, EXISTS (SELECT 1 FROM watchlist w WHERE w.user_id IS NOT DISTINCT FROM tg.user_id
                            AND w.movie_id IS NOT DISTINCT FROM tg.movie_id) AS was FROM tg)
SELECT w.user_id, w.movie_id, w.added_at FROM watchlist w
WHERE NOT EXISTS (SELECT 1 FROM tg WHERE tg.user_id IS NOT DISTINCT FROM w.user_id
                  AND tg.movie_id IS NOT DISTINCT FROM w.movie_id)
UNION ALL SELECT user_id, movie_id, added_at FROM st WHERE was <> (n % 2 = 1)"""


def append_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments plus the batch's non-blank comment actions, stripped, named from the accounts."""
    t = Tables(spark, data_dir)
    return merge.append_comments(t.movie_comments, t.web_actions, t.accounts)


APPEND_COMMENTS_SQL = f"""
WITH {_ACTIONS_CTE},
c AS (SELECT seq, user_id, movie_id, event_time,
             regexp_replace(body, '{merge.STRIP_PATTERN}', '', 'g') AS text
      FROM acts WHERE kind = 'comment')
SELECT comment_id, user_id, username, movie_id, text, created_at FROM movie_comments
UNION ALL
SELECT 'web-' || CAST(c.seq AS VARCHAR), c.user_id, a.username, c.movie_id, c.text, timezone('UTC', c.event_time)
FROM c LEFT JOIN accounts a USING (user_id) WHERE c.text IS NOT NULL AND c.text <> ''"""


def register_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts plus the batch's accepted registrations, numbered after the greatest id."""
    t = Tables(spark, data_dir)
    return merge.register_accounts(t.accounts, t.web_actions).select("user_id", "username", "email")


REGISTER_ACCOUNTS_SQL = f"""
WITH {_ACTIONS_CTE},
reg AS (SELECT seq, username, email FROM acts
        WHERE kind = 'register' AND username IS NOT NULL AND email IS NOT NULL),
ok AS (SELECT * FROM reg r
       WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.email = r.email)
         AND r.seq = (SELECT min(seq) FROM reg r2 WHERE r2.email = r.email)),
start AS (SELECT coalesce(max(user_id) + 1, 6041) AS s FROM accounts)
SELECT user_id, username, email FROM accounts
UNION ALL
SELECT CAST((SELECT s FROM start) + row_number() OVER (ORDER BY seq) - 1 AS BIGINT), username, email FROM ok"""


def prune_rated_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored recommendations less the movies each user rated in the batch, renumbered 1..n."""
    t = Tables(spark, data_dir)
    return merge.prune_rated_recommendations(t.recommendations, t.web_actions)


PRUNE_RATED_RECOMMENDATIONS_SQL = f"""
WITH {_ACTIONS_CTE},
rated AS (SELECT DISTINCT user_id, movie_id FROM acts WHERE kind = 'rate'),
targets AS (SELECT DISTINCT user_id FROM rated),
mine AS (SELECT r.* FROM recommendations r
         WHERE r.user_id IN (SELECT user_id FROM targets)
           AND NOT EXISTS (SELECT 1 FROM rated x WHERE x.user_id = r.user_id AND x.movie_id = r.movie_id))
SELECT * FROM recommendations WHERE user_id NOT IN (SELECT user_id FROM targets WHERE user_id IS NOT NULL)
       OR user_id IS NULL
UNION ALL
SELECT user_id, movie_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY position, movie_id) AS INT),
       predicted_rating, raw_prediction, generated_at FROM mine"""
