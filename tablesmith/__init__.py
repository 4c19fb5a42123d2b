"""tablesmith: relational design, repair and reporting as Spark DataFrame jobs.

Subpackages:

- ``sources``   declared table schemas, typed reads and versioned writes
- ``functions`` column expressions shared by the jobs (months, tenure, trimming)
- ``operators`` reusable DataFrame -> DataFrame operators: constraints, dependencies,
  normalization, hierarchies, repair, reshaping, profiling, layout and summaries
- ``plans``     the domain jobs (shop, bookshop, courses, staff, categories), each a
  function of ``(spark, folder)`` that reads the raw tables and returns a DataFrame
- ``streaming`` Structured Streaming jobs that keep tables and summaries current
"""

__version__ = "0.1.0"
