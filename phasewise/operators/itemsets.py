"""Frequent sets of ids: combinations that many lists hold together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.sources.tables import stored


def frequent_sets(lists: DataFrame, ids: str, least_percent: int = 1) -> DataFrame:
    """Every set of ids that at least ``least_percent`` of the rows hold in list column ``ids``.

    One ``(ids, rows, total)`` row per set of one or more ids, in ascending text
    order; ``total`` is the number of all rows. Order and repeats in a list do not
    matter, and the threshold is tested in whole numbers.

    Sets grow by one id a round. Equal lists are counted once with their number, and
    a list is carried on only as the ids that can still follow the set found so far:
    an id that is too rare beside a set is too rare beside every larger one. Lists
    that look alike from there on are counted together, so the rows shrink from round
    to round. There are as many rounds as the largest frequent set has ids.
    """
    distinct = lists.select(F.array_sort(F.array_distinct(ids)).alias("rest")).groupBy("rest").agg(F.count(F.lit(1)).alias("n"))
    distinct = stored(distinct, "distinct-lists")
    total = distinct.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("rows") * 100 >= F.lit(total * least_percent)
    open_lists = distinct.select(F.array().cast("array<string>").alias("found"), "rest", "n")
    rounds = []
    while True:
        longer = open_lists.select("found", "n", F.explode("rest").alias("id")).groupBy("found", "id").agg(F.sum("n").alias("rows"))
        longer = stored(longer.where(frequent), "frequent-sets")
        rounds.append(longer.select(F.concat("found", F.array("id")).alias("ids"), "rows", F.lit(total).cast("bigint").alias("total")))
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        # An id in 1% of the rows is one of at most a hundred times the mean list's length.
        following = longer.groupBy("found").agg(F.collect_set("id").alias("following"))
        kept = open_lists.join(following, "found").select("found", "n", F.array_intersect("rest", "following").alias("rest"))
        grown = kept.select("found", "n", "rest", F.posexplode("rest").alias("place", "id")).where(F.col("place") + 1 < F.size("rest"))
        after = F.slice("rest", F.col("place") + 2, F.size("rest"))
        grown = grown.select(F.concat("found", F.array("id")).alias("found"), after.alias("rest"), "n")
        open_lists = stored(grown.groupBy("found", "rest").agg(F.sum("n").alias("n")), "open-lists")
