"""tablewise: composable Spark DataFrame operators for analytics on tables.

The package is organised by what code does:

* ``sources``   - typed readers and writers (Parquet, CSV, JSON records, snapshots).
* ``functions`` - column expressions (text, dates, hashing, distribution tails).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, ordering,
  statistics, models, mutations, integrity checks, warehousing, lake reports).
* ``plans``     - end-to-end jobs over named tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming forms of the incremental loads.
"""

__version__ = "0.1.0"
