"""The user-feed load as a stream.

``stream_ingest`` runs the same load as the batch job on every micro-batch
(``foreachBatch``), keeping its progress in a checkpoint so that a stop and
restart resumes where it left off. A micro-batch's number is the number of its
load run: one that stopped halfway is loaded anew, and a replay of a complete
one is skipped, so the users, audit and control tables always agree.

``stream_dedup`` keeps seen keys in Spark's state store instead
(``dropDuplicates`` without a watermark, so keys never expire) and appends
each new email once to a file sink, exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.etl import USERS_SCHEMA
from tablewise.plans.users import load_run, loaded_table
from tablewise.session import new_folder
from tablewise.sources.tables import SCHEMAS, table_path


def stream_source(spark: SparkSession, path: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder, a glob, or a single Parquet
    file (turned into a glob that matches just that file, because the file
    source lists folders)."""
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_ingest(spark: SparkSession, source: DataFrame, root: str,
                  checkpoint_dir: str, available_now: bool = True,
                  processing_time: str = "10 minutes"):
    """Run the incremental load on each micro-batch of ``source``; the users,
    control and audit tables live under ``root``. With ``available_now`` the
    query processes what has arrived and stops; otherwise it polls every
    ``processing_time``. Returns the started query."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        load_run(batch, root, run=epoch_id)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def user_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table after the feed stream is consumed, stopped and
    restarted from its checkpoint (the restart adds nothing)."""
    root = new_folder(spark, "user_stream_load")
    ck = f"{root}/_checkpoint"
    for _ in range(2):
        src = stream_source(spark, table_path(data_dir, "user_feed"), SCHEMAS["user_feed"])
        stream_ingest(spark, src, root, ck).awaitTermination()
    return loaded_table(spark, root, "users", USERS_SCHEMA)


def stream_dedup(source: DataFrame, keys: list[str], sink: str, checkpoint_dir: str):
    """Emit each key once ever into a Parquet sink (append mode)."""
    q = (source.dropDuplicates(keys).writeStream.format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint_dir)
         .outputMode("append").trigger(availableNow=True).start())
    return q


def user_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sign-up email once (NULL is one more key), from the feed read as
    a stream and restarted once from its checkpoint."""
    root = new_folder(spark, "user_stream_dedup")
    for _ in range(2):
        src = stream_source(spark, table_path(data_dir, "user_feed"), SCHEMAS["user_feed"])
        stream_dedup(src.select("email", "seq"), ["email"], f"{root}/out",
                     f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema("email STRING, seq BIGINT").parquet(f"{root}/out")
