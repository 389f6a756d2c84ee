"""Number the rows of each group without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tasks that can number the rows of one group side by side.
SALTS = 256


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add column ``name``: each row's number, from 0 and without gaps, among the rows equal in ``keys``.

    The rows of a group are dealt by a hash of ``order``, numbered within each
    part, and shifted by the counts of the parts before. Null keys are equal;
    rows equal in ``order`` are numbered in any order. ``df`` is read twice.
    """
    parts = [*keys, "_salt"]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int"))
    counts = salted.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    first = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_salt")) - F.col("_n")
    counts = counts.select(*[F.col(c).alias(f"_of_{c}") for c in parts], first.alias("_first"))
    own = F.row_number().over(Window.partitionBy(*parts).orderBy(*order)) - 1
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in parts]
    both = salted.withColumn("_own", own).join(counts, same)
    return both.select(*df.columns, (F.col("_first") + F.col("_own")).cast("long").alias(name))
