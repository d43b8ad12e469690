"""Tables stored in one folder per value of a column, of which a load replaces
only the folders that it adds rows to."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablewise.session import checkpoint, new_folder
from tablewise.sources.files import read_table_or_empty, write_snapshot


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` to ``path`` by the values of ``column``. Values that ``path``
    holds already are replaced; all others stay as they are.

    Rows are dealt so that a value has few files, and one with many rows several.
    """
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).parquet(path))


def add_rows(arrivals: DataFrame, path: str, key: str, column: str) -> DataFrame:
    """Add the rows of ``arrivals`` whose ``key`` is not stored at ``path`` yet, and
    return all rows of the partitions that grew, with ``added`` telling old from new.

    ``arrivals`` has the stored table's columns, one row per ``key``, and a key
    always belongs to the same partition. Only partitions named in ``arrivals`` are
    read, and only those that get new rows are written. Running it again adds and
    writes nothing. The new state of the partitions is stored apart before it
    replaces the old one, so the table is never read while it changes, and
    ``write_partitions`` can finish a replacement that was cut off.
    """
    spark = arrivals.sparkSession
    arrivals = checkpoint(arrivals)
    names = lambda df: [r[0] for r in df.select(column).distinct().collect()]
    stored = read_table_or_empty(spark, path, arrivals.schema).select(*arrivals.columns)
    stored = stored.where(F.col(column).isin(names(arrivals)))
    fresh = checkpoint(arrivals.join(stored.select(key), key, "left_anti").withColumn("added", F.lit(True)))
    grown = names(fresh)
    merged = stored.where(F.col(column).isin(grown)).withColumn("added", F.lit(False)).unionByName(fresh)
    merged = write_snapshot(merged, new_folder(spark, "grown_partitions"))
    if grown:
        write_partitions(merged.drop("added"), path, column)
    return merged
