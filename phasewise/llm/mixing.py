"""Mix sources to target token weights by entropy balancing.

Every document gets a rate between 0 and the most copies allowed, as close to an
even rate as its source's target permits. The entropy-optimal rates are an
exponential tilt by size, ``most / (1 + exp(-m * pull))``, with one multiplier
``m`` for each source. The multipliers minimise a convex dual, which Newton steps
solve for all sources side by side, over the distinct sizes of each source
instead of its documents. Rates are then rounded to whole copies so that each
source's words stay next to its target.

Size means words: runs of characters other than space, tab and line ends.

Rules: a null text has size 0; a document of size 0 is taken once, which adds no
word; null is a source of its own, the last in order; which documents get a copy
more depends on their rows alone, so reruns agree; no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phasewise.llm.numbering import numbered
from phasewise.llm.scratch import stored
from phasewise.sources.tables import read_spread

# Weights of the sources, in turn, and what all sources together contribute, as
# a share of their words.
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 12
# Rounds that close the gap left by rounding; each halves it at least.
REPAIR_ROUNDS = 5


def words(text: str) -> Column:
    """Number of words of column ``text``; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, total: float = TOTAL_SHARE) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``), which has one row per source.

    By code point of their name, null last, the sources weigh ``weights`` in
    turn and share ``total`` times all words by weight. A target stops at
    :data:`MOST_COPIES` times its source's size, and the excess goes to the
    others by weight until none is above. In the order in which sources reach
    their limit, the level they share rises until the first that stays below its
    limit and falls after it, so the greatest level is the final one.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    s = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    s = s.withColumn("_limit", F.col("source_size") * float(MOST_COPIES))
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    s = s.withColumn("_level", words_left / weight_left)
    s = s.withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
    return s.drop("_weight", "_limit", "_level")


def balanced_copies(sizes: DataFrame) -> DataFrame:
    """Add ``copies`` to ``sizes``: how many copies the documents of one size and source get together.

    ``sizes`` has one row (``source``, ``size`` > 0, ``n`` documents,
    ``source_size``, ``target``) per source and size. All steps are windows over
    the same partitioning, so the table is shuffled once.
    """
    source = Window.partitionBy("source")
    most = float(MOST_COPIES)
    mean = F.sum(F.col("size") * F.col("n")).over(source) / F.sum("n").over(source)
    # Kept within bounds, so that one very long document cannot carry a source.
    s = sizes.withColumn("pull", F.least(F.greatest(F.col("size") / mean, F.lit(0.25)), F.lit(4.0)))
    s = s.withColumn("m", F.lit(0.0))
    rate = most / (1 + F.exp(-F.col("m") * F.col("pull")))
    for _ in range(NEWTON_STEPS):
        # From 0 the steps approach the solution from one side. Where the target is
        # all copies, the slope vanishes on the way and the multiplier stays.
        gap = F.col("target") - F.sum(rate * F.col("size") * F.col("n")).over(source)
        slope = F.sum(rate * (1 - rate / most) * F.col("pull") * F.col("size") * F.col("n")).over(source)
        s = s.withColumn("m", F.when(slope > 1e-9, F.col("m") + gap / slope).otherwise(F.col("m")))

    # Rounding the running sum of copies, longest documents first, keeps a source
    # within half its longest document of the target.
    falling = source.orderBy(F.desc("size"))
    s = s.withColumn("expected", F.least(rate, F.lit(most)) * F.col("n"))
    up_to = F.floor(F.sum("expected").over(falling) + 0.5)
    s = s.withColumn("up_to", up_to)
    s = s.withColumn("copies", F.col("up_to") - F.coalesce(F.lag("up_to").over(falling), F.lit(0)))
    before = falling.rowsBetween(Window.unboundedPreceding, -1)
    for _ in range(REPAIR_ROUNDS):
        # Fill the gap with copies of the longest documents that fit into it.
        s = s.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        free = F.when(F.col("gap") > 0, F.col("n") * MOST_COPIES - F.col("copies")).otherwise(F.col("copies"))
        s = s.withColumn("free", F.when(F.col("size") <= F.abs("gap"), free).otherwise(0))
        room = F.abs("gap") - F.coalesce(F.sum(F.col("free") * F.col("size")).over(before), F.lit(0))
        moved = F.least(F.col("free"), F.floor(F.greatest(room, F.lit(0.0)) / F.col("size")))
        s = s.withColumn("copies", F.col("copies") + F.signum("gap").cast("long") * moved)
    return s.select(*sizes.columns, "copies")


def mix(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``source``): its size, its source's size and target, and its copies."""
    own = stored(docs.select("doc_id", "source", words("text").alias("size")), "mix-sizes")
    counts = own.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals).withColumnRenamed("source", "_source")
    known = counts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    copies = balanced_copies(known.where("size > 0")).unionByName(known.where("size = 0").withColumn("copies", F.col("n")))
    copies = stored(copies.withColumnsRenamed({"source": "_source", "size": "_size"}), "mix-copies")
    each = numbered(own, ["source", "size"], ["doc_id"], "number")
    each = each.join(copies, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    more = (F.col("number") < F.col("copies") % F.col("n")).cast("long")
    copied = F.floor(F.col("copies") / F.col("n")) + more
    return each.select("doc_id", "size", "source_size", "target", (copied * F.col("size")).alias("taken"), copied.alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; rows that repeat an id are taken equally often."""
    copies = mix(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    same = docs.join(copies.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return same.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each of ``documents``, with its source's target."""
    return mix(read_spread(spark, data_dir, "documents"))
