"""File readers and writers: CSV, JSON record envelopes, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.errors import AnalysisException


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None,
             sep: str = ",") -> DataFrame:
    """Read CSV files with a header row.

    With a schema the types are fixed; without one they are inferred, which
    costs an extra pass and should be reserved for exploration.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header-carrying CSV part files under ``path``."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
       .csv(path))
    return path


def read_json_records(spark: SparkSession, path: str, record_schema: StructType,
                      field: str = "results") -> tuple[DataFrame, DataFrame]:
    """The elements of the ``field`` array of JSON envelopes, one or an array of
    them in each file, and the files that could not be read: ``(file, content)``.

    A file that isn't JSON, or holds a value of another type than the schema
    says, is set aside whole and stops nothing. An envelope without the array, or
    with an empty one, has no records.
    """
    schema = StructType().add(field, ArrayType(record_schema)).add("_unreadable", "string")
    raw = (spark.read.schema(schema).option("multiLine", True)
           .option("columnNameOfCorruptRecord", "_unreadable").json(path))
    records = raw.where(F.col("_unreadable").isNull()).select(F.inline(F.col(field)))
    parsed = F.coalesce(F.size(field), F.lit(0)) >= 0  # always true: Spark wants a parsed column read beside the raw text
    unreadable = raw.where(F.col("_unreadable").isNotNull() & parsed).select(
        F.col("_metadata.file_path").alias("file"), F.col("_unreadable").alias("content"))
    return records, unreadable


def read_table_or_empty(spark: SparkSession, path: str,
                        schema: str | StructType) -> DataFrame:
    """Read a stored Parquet table; a table not written yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and read it back.

    The returned frame scans the written files, so later steps never
    re-evaluate the lineage that produced them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
