"""Writing snapshots and appending to logs.

Tables are immutable: a change is written as a new snapshot at a new path and
read back, which also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_snapshots(tables: dict[str, tuple[DataFrame, str]], parallelism: int = 4) -> dict[str, DataFrame]:
    """Write independent snapshots (name -> (DataFrame, path)) as concurrent jobs; return them read back."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = {name: pool.submit(write_snapshot, df, path) for name, (df, path) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def drop_snapshot(spark, path: str) -> None:
    """Delete a snapshot that the calling job wrote itself and has since replaced."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def _existing(spark, path: str, key: str) -> DataFrame | None:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return spark.read.parquet(path).select(key)


def stored_rows(spark, path: str, schema: str) -> DataFrame:
    """The table stored at ``path``, or an empty one if nothing was stored there yet."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_new_rows(batch: DataFrame, log_path: str, key: str, date_col: str | None = None,
                    partition_by: tuple[str, ...] = ()) -> None:
    """Insert-select sink: append the rows of ``batch`` whose ``key`` the log lacks.

    The log is written in append mode and, when ``date_col`` names a timestamp,
    partitioned by its UTC date (``<date_col>_date``) so readers prune by day;
    ``partition_by`` adds leading partition columns.  Rows already stored are
    skipped with an anti join on the key, so appending the same batch twice
    adds nothing.  The stored files are listed when the write is planned, so
    the files this append adds are never read by it.
    """
    spark = batch.sparkSession
    stored = _existing(spark, log_path, key)
    fresh = batch.dropDuplicates([key])
    if stored is not None:
        fresh = fresh.join(stored, key, "left_anti")
    parts = list(partition_by)
    if date_col is not None:
        fresh = fresh.withColumn(f"{date_col}_date", utc_date(F.col(date_col)))
        parts.append(f"{date_col}_date")
    if parts:
        # One task per partition value where it is small; AQE splits a hot day into several.
        fresh = fresh.hint("rebalance", *parts)
    writer = fresh.write.mode("append")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(log_path)
