"""Intermediate tables in the folder shared by the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phasewise.session import fresh_dir


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage and keeps the rows readable when an executor is lost. The
    schema is given to the reader, so a table without rows reads as one.

    The shuffle files of a table that was stored before are of no more use, but Spark
    deletes them only when the driver's JVM has collected their plan. It is asked to, so
    that a chain of stored tables does not keep the files of all its steps on disk. A plan
    can outlive one collection, so there are two from one table to the next.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, kind)
    spark.sparkContext._jvm.System.gc()
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
