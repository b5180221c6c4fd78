"""clicktrail: batch and streaming analysis of recommendation-service behaviour logs on PySpark.

The package is organised by layer:

* ``functions``  -- Column -> Column expressions (tokenizing, dates, JSON fields).
* ``sources``    -- declared schemas, table readers, text and JSON-lines documents.
* ``operators``  -- DataFrame -> DataFrame building blocks that compose with ``df.transform``.
* ``plans``      -- end-to-end jobs over a folder of tables, each ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming versions of the jobs that must stay current.

Everything is expressed with built-in Spark SQL expressions so Catalyst can push filters and
prune columns; Python only runs inside tasks where a sketch or model needs it.
"""

__version__ = "0.1.0"
