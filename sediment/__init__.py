"""sediment: Spark-native operators for historical and ordered data.

The package turns recurring warehouse recipes -- type-2 dimension loads,
validity-history joins, change-log compaction, latest-row-per-key, runs and
streaks, connected components, JSON and text reshaping -- into composable
``DataFrame -> DataFrame`` functions built only from Spark expressions, so
Catalyst plans them and they scale out with the cluster.

Layout:

* ``sediment.sources``   -- declared table schemas, readers and snapshot writers
* ``sediment.functions`` -- column expressions (hashing, camel case, JSON values)
* ``sediment.operators`` -- the generic operators
* ``sediment.plans``     -- jobs over the project tables, one module per table
* ``sediment.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
