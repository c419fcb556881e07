"""squadlake: PySpark jobs that land nested squad documents and publish raw, Silver and Gold layers.

The package is organised as:

* ``functions`` - Column -> Column helpers (lenient casts, metrics, time parsing, JSON types).
* ``operators`` - DataFrame -> DataFrame building blocks (document checks, unnesting, scoring,
  ranking, snapshot selection, sequences, graph and estimation operators).
* ``sources`` - readers and writers (landed files, HTTP fetch, stored layers, catalog).
* ``plans`` - composite jobs and the named queries, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the ingestion and reporting jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
