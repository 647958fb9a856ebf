"""Streaming jobs end in the same tables as their batch versions, whatever
the arrival order and batch size, and across a stop and restart.

The action table is cut into several files in shuffled order, with some
rows redelivered in a later file; the stream reads one file per batch.
"""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from reelrank.sources.tables import read_table, table_path
from reelrank.streaming import movie_activity, rating_upserts
from tests.oracle import duck, rows_of_spark, rows_of_sql


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def split_actions(data_dir: str, parts: int = 4, seed: int = 11) -> list[str]:
    """Write the action table as ``parts`` shuffled files plus redeliveries."""
    table = pq.read_table(table_path(data_dir, "web_actions"))
    n = table.num_rows
    order = list(range(n))
    random.Random(seed).shuffle(order)
    chunks = [order[i::parts] for i in range(parts)]
    chunks[-1] = chunks[-1] + chunks[0][: max(1, n // 50)]
    files = []
    folder = fresh("actions-src")
    for i, idx in enumerate(chunks):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.take(idx), path)
        files.append(path)
    return files


def staged(files, upto):
    """A source folder holding the first ``upto`` files (others arrive later)."""
    folder = fresh("actions")
    for path in files[:upto]:
        os.link(path, os.path.join(folder, os.path.basename(path)))
    return folder


def add_rest(folder, files, start):
    for path in files[start:]:
        os.link(path, os.path.join(folder, os.path.basename(path)))


RATING_UPSERTS_SQL = """
WITH a AS (SELECT DISTINCT ON (seq) * FROM web_actions WHERE kind = 'rate' ORDER BY seq)
SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating,
       CAST(floor(epoch_us(arg_max(event_time, seq)) / 1000000) AS BIGINT) AS rated_at,
       max(seq) AS last_seq, count(*) AS actions
FROM a GROUP BY user_id, movie_id"""

MOVIE_ACTIVITY_SQL = """
WITH a AS (SELECT DISTINCT ON (seq) * FROM web_actions ORDER BY seq)
SELECT movie_id, CAST(timezone('UTC', event_time) AS DATE) AS day, kind, count(*) AS actions,
       CASE WHEN kind = 'rate' THEN avg(rating) END AS mean_rating
FROM a WHERE movie_id IS NOT NULL GROUP BY 1, 2, 3"""


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_rating_upserts_survive_restart(spark, data):
    from tests.conftest import data_dir
    path = data_dir(data)
    files = split_actions(path)
    src, root = staged(files, 2), fresh("upserts")
    rating_upserts.start_rating_upserts(spark, src, root, max_files_per_trigger=1).awaitTermination()
    assert rating_upserts.compact_rating_upserts(spark, root) == 1
    add_rest(src, files, 2)
    rating_upserts.start_rating_upserts(spark, src, root, max_files_per_trigger=1).awaitTermination()
    assert rows_of_spark(rating_upserts.read_rating_upserts(spark, root)) == rows_of_sql(duck(path), RATING_UPSERTS_SQL)


def test_movie_activity_counts_late_rows(spark, tiny):
    files = split_actions(tiny)
    src, root = staged(files, 1), fresh("activity")
    movie_activity.start_movie_activity(spark, src, root, max_files_per_trigger=1).awaitTermination()
    movie_activity.compact_movie_activity(spark, root)
    add_rest(src, files, 1)
    movie_activity.start_movie_activity(spark, src, root, max_files_per_trigger=2).awaitTermination()
    assert rows_of_spark(movie_activity.read_movie_activity(spark, root)) == rows_of_sql(duck(tiny), MOVIE_ACTIVITY_SQL)


def bag(df, cols):
    # NaN never equals itself, so it is counted under a marker.
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.select(*cols).collect())
