"""quarry: table, text, page and model jobs written as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- readers and writers (Parquet, CSV, text, JSON pages, sheet exports).
* ``functions`` -- column expressions shared by many jobs (casts, tokens, numbers, HTML).
* ``operators`` -- reusable DataFrame operators (joins, profiling, dependencies, text,
  cleaning, features, models).
* ``plans``     -- named jobs over the project's tables, each ``f(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs that survive restarts.
"""

__version__ = "0.1.0"
