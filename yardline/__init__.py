"""yardline: a Spark analytics engine for play-by-play and head-to-head contest data.

Raw season feeds (plays, games, betting lines, ratings, team snapshots,
stored pages and payloads) become a tested star schema with a versioned team
dimension, form features computed from earlier games only, statistical model
fits whose every pass over rows runs in Spark, and evaluations of forecasts
against baselines and the betting market.

Subpackages:

* ``sources``   - declared feed schemas, readers, landing, write-once partitions, sinks.
* ``functions`` - column expressions shared by operators (normal CDF, keys, guards).
* ``operators`` - DataFrame-to-DataFrame transforms: conforming, dimensions, facts,
  features, aggregates, rankings, data-quality checks.
* ``models``    - regression, GLM, mixed-model, PCA and k-means fits as Spark aggregates.
* ``plans``     - the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - an incremental landing job on Structured Streaming.
"""

__version__ = "0.1.0"
