"""Connected components of links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.sources.tables import stored


def _towards_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to the least one instead of to each other.

    ``links`` are rows (``a``, ``b``) with ``a > b``. With ``both_ways``, every
    greater neighbour of a node is linked to the least of all its neighbours and
    itself; without, a node and its smaller neighbours are linked to the least.
    """
    if both_ways:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = ends.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(least.withColumnRenamed("m", "b"))
    return moved.distinct()


def components(links: DataFrame) -> DataFrame:
    """The least member (``component``) of the component of each ``id`` that has a link.

    ``links`` are rows of two ids; their direction, repeats and links of an id to
    itself do not matter. Links are moved towards the least members until every
    component is a star; the number of rounds grows with the logarithm of the
    links. Each round's links are written, and only their count and checksum
    reach the driver.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        links, before = stored(_towards_least(_towards_least(links, True), False), "links"), now
    centres = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres)
