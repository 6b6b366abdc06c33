"""countwise: batch and streaming statistics over ratings, friends, weather,
purchases, text and a co-appearance graph, written as plain Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (word split, strict dates, truncated means,
  report number formats).
* ``sources`` - readers for the raw text layouts (delimited records, adjacency
  lists, quoted name lines, pipe-separated catalogues) and for Parquet tables.
* ``operators`` - reusable table operators (grouped statistics, latest value per
  key, skew-safe row positions, splits, graph iterations, sketches, validation).
* ``plans`` - the end-to-end jobs, one function per question, each taking
  DataFrames and returning one; ``*_job(spark, data_dir)`` runners bind them to
  a folder of Parquet tables.
* ``streaming`` - the same counters kept up to date over arriving files.
* ``sinks`` - report lines, split sets, quarantine tables and keyed upserts.
"""

__version__ = "0.1.0"
