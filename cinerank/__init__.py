"""cinerank: a Spark-native recommendation and interaction-analytics engine.

The package turns a raw audit log of user events and a normalised movie/series
catalog into clean ratings, data-quality and exploration tables, user and item
features, SVD and popularity candidates, a boosted-tree ranker and top-N
recommendations for every user in one job.

Layout:

* ``sources``   - declared schemas, table readers, versioned table and model stores
* ``functions`` - reusable column expressions (signal rules, hashing, ranking)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - composed jobs (prepare, train, recommend, reports)
* ``streaming`` - Structured Streaming jobs that keep tables current
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
