"""statlake: Spark jobs that prepare public statistical data at scale.

The package turns landed time series, gazetteers, microdata, API responses and
portal pages into clean tables:

* ``operators`` hold ``DataFrame -> DataFrame`` building blocks,
* ``functions`` hold column expressions (name keys, variable IDs, JSON and
  HTML helpers),
* ``sources`` read and write the landed and published tables,
* ``plans`` compose operators into whole jobs that take ``(spark, folder)``,
* ``streaming`` runs the incremental variants with Structured Streaming.
"""

__version__ = "0.1.0"
