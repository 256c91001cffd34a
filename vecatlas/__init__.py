"""vecatlas: vector search and embedding maps on Apache Spark.

The package turns a table with one vector column into a browsable 2-D map
(neighbour graph, layout, level-of-detail tiles, per-column deciles), runs
exact, approximate and filtered similarity search under six distance
measures, reports the precision of approximate search, and keeps the account
and map registry tables that go with a map service.

Every operator is a ``DataFrame -> DataFrame`` function (or a Structured
Streaming query) so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["session"]
