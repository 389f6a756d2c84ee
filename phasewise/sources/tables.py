"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from phasewise.session import fresh_dir, path_exists


ROWS_PER_TASK = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than there are task slots.

    A table stored as one large file or row group is read by one task; the
    text parsing and unnesting that follow would then run on one core. Such a
    scan is repartitioned to the default parallelism; a scan that already has
    enough partitions (the usual case for large tables of many files) is left
    as it is, with no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """:func:`read_table`, spread over the task slots when it arrives in few partitions."""
    return spread(read_table(spark, data_dir, name))


def in_tasks(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df`` dealt, by the columns ``by`` if given, to so many tasks that each makes about :data:`ROWS_PER_TASK` of ``rows``.

    A small file can hold many rows, and a row can make many more. The groups that a task
    gathers before a shuffle then take the same memory whatever the size of the table.
    """
    tasks = max(-(-rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *by) if df.rdd.getNumPartitions() < tasks else df


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; a table written without rows has no file that tells its schema."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back, for plans that read it several times."""
    path = fresh_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
