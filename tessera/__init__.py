"""tessera: batch and streaming jobs over delimited text, expressed as Spark DataFrame plans.

Subpackages:

* ``functions``  -- column expressions (Java-style splitting, strict number parsing, dates, distances)
* ``sources``    -- loaders that turn raw lines or files into typed tables plus a quarantine of rejects,
                    and text sinks
* ``operators``  -- reusable relational, ranking, matrix, clustering and neighbour operators
* ``plans``      -- the named jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  -- the incremental versions of the jobs, built on Structured Streaming
"""

__version__ = "0.1.0"
