"""weft: text indexing, graph triangles and basket mining as Spark DataFrame jobs.

The package is organised by role:

* ``weft.functions`` - column expressions shared by every job (tokenising,
  document names, edge-line validation, basket parsing, number rendering).
* ``weft.sources`` / ``weft.sinks`` - readers and writers for the plain-text
  formats the jobs exchange, plus the parquet table loader.
* ``weft.operators`` - ``DataFrame -> DataFrame`` building blocks: the inverted
  index, triangle listing and counting, itemset mining and sketches.
* ``weft.plans`` - named queries over a folder of tables and whole
  file-to-file jobs.
* ``weft.streaming`` - Structured Streaming versions that keep results current.
"""

__version__ = "0.1.0"
