"""reelrank: ratings analytics and recommendations on Spark.

The package turns a movie-rating service's tables (catalog, users,
accounts, ratings, watchlists, comments, stored recommendations and
batches of web actions) into reports, cleaned model inputs, merged
table versions and ALS recommendations.  Everything is expressed as
DataFrame plans so that the same code runs on a laptop or a cluster.

Layout:

* ``sources``   - declared-schema table reads, legacy export conversion,
                  report snapshots and versioned table writes.
* ``functions`` - column expressions shared by many operators
                  (title parsing, rounding, rating validity).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - named queries over a data directory and batch jobs.
* ``streaming`` - Structured Streaming versions of the merge jobs.
"""

__version__ = "0.1.0"
