"""Reading the channel request feed as a stream and writing idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import TABLES

def request_stream(spark: SparkSession, feed_dir: str, file_name: str | None = "channel_requests.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream with its declared schema.

    ``feed_dir`` is a folder of Parquet files, at any depth; with ``file_name``
    only files of that name in the folder itself are read.
    """
    reader = spark.readStream.schema(TABLES["channel_requests"])
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)


def first_deliveries(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The requests of a micro-batch that neither repeat in it nor occur in ``earlier``, however old they are.

    Copies of a request share its ``ts``, so only rows of the batch's own time
    span are read from ``earlier`` (``request_id``, ``ts``).
    """
    distinct = batch.dropDuplicates(["request_id"])
    first, last = batch.agg(F.min("ts"), F.max("ts")).first()
    if first is not None:
        earlier = earlier.where(F.col("ts").between(F.lit(first), F.lit(last)) | F.col("ts").isNull())
    return distinct.join(earlier.select("request_id"), "request_id", "left_anti").select(*batch.columns)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def overwrite_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replayed batch overwrites it, adding no rows."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path_exists(spark, path) and hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def read_batches(spark: SparkSession, root: str, schema: str, but: int | None = None) -> DataFrame:
    """All micro-batches written under ``root`` (empty with ``schema`` when none), without batch ``but``."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, root):
        return empty
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(root)
    if but is not None:
        rows = rows.where(F.col("batch_id") != but)
    return rows.select(*empty.columns)
