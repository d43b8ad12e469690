"""End-to-end jobs over named tables.

Each job is a function ``job(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` with their declared schemas and returns its result
as a DataFrame. Jobs that must persist results write new snapshots under the
shared storage folder (see ``tablewise.session``). Where a result can be
stated in SQL, a constant named ``<JOB>_SQL`` beside the job states it for
DuckDB over the same tables; the tests compare the two.
"""
