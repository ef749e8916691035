"""Economic-activity scoring of hexagonal map cells on Spark.

The package turns four geospatial sources -- place listings, building
footprints, a night-light raster and a population raster -- into one feature
row per target cell, combines nine features into a relative 0-100 score with
tiers, and writes the scores and population as map layers.

Layout:

* ``functions``  Column-expression building blocks (cell ids, Plus Codes,
  listing text, planar geometry).  No Spark jobs of their own.
* ``sources``    Readers and writers: the input tables, CSV place files,
  stage tables, and map exports.
* ``operators``  DataFrame -> DataFrame steps: targets, spatial joins,
  feature branches, scoring, clustering and monitoring reports.
* ``plans``      Composite stages and the whole run, plus one job per named
  query taking ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["settings"]
