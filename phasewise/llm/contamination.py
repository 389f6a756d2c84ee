"""Find benchmark texts inside documents, word for word.

An item's windows are its runs of ten consecutive words; a shorter item is one window.
A document holds a window only if it holds each of its shingles, five words in a row.
So a window is looked up by one shingle alone, the rarest in the documents. Where that
stands, the place of the window follows, and it has to lie within the document. There
the shingles that cover the window are compared, word by word, and every word inside
an occurrence counts as hit.

The documents' texts are read in place and never shuffled. The benchmark's shingles and
windows are broadcast if it has at most :data:`BROADCAST_WORDS` words; those of a larger
one are joined by shuffles. Only built-in column functions are used.

Rules: words are runs of digits, letters and characters beyond ASCII, with A to Z in
lower case; null and empty texts have none, and an item without words occurs nowhere;
rows that repeat an id are judged by their own text; no documents give no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phasewise.llm.scratch import stored
from phasewise.sources.tables import read_spread, read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# A word takes about 200 bytes of the broadcast tables.
BROADCAST_WORDS = 500_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCUMENT = ["doc_id", "h"]


def words(text: Column) -> Column:
    """The words of ``text`` as they stand; null for null."""
    return F.array_remove(F.split(text, NO_WORD), "")


def lower_words(text: str) -> Column:
    """The words of column ``text`` with A to Z in lower case."""
    return words(F.translate(text, UPPER, UPPER.lower()))


def item_windows(items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The windows of ``items`` (``item_id``, ``text``): (``item_id``, ``window``, ``length``, ``shingles``).

    ``window`` holds its words with blanks between them, as do its ``shingles``, in order.
    """
    read = items.select("item_id", lower_words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    runs = read.select("item_id", length.alias("length"), F.explode(F.transform(starts, lambda s: F.slice("words", s, length))).alias("run"))
    own = F.least("length", F.lit(shingle))
    places = F.sequence(F.lit(1), F.col("length") - own + 1)
    shingles = F.transform(places, lambda s: F.array_join(F.slice("run", s, own), " "))
    return runs.select("item_id", F.array_join("run", " ").alias("window"), "length", shingles.alias("shingles")).distinct()


def shingle_places(docs: DataFrame, shingles: DataFrame, length: int, small: bool) -> DataFrame:
    """Where ``docs`` hold any of ``shingles`` of ``length`` words: (``doc_id``, ``h``, ``words``, ``place``, ``shingle``).

    ``h`` tells apart rows that repeat an id; ``words`` is the number of words.
    """
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("h"), lower_words("text").alias("all"))
    count = F.greatest(F.size("all") - (length - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice("all", k + 1, count).alias(f"w{k}") for k in range(length)])
    runs = texts.select(*DOCUMENT, F.size("all").alias("words"), F.posexplode(runs).alias("place", "run"))
    own = [F.col(f"run.w{k}") for k in range(length)]
    split = F.split("shingle", " ")
    known = shingles.where(F.size(split) == length).select("shingle", F.xxhash64(*[split[k] for k in range(length)]).alias("hash"))
    # The words themselves are compared where the hashes are equal.
    same = (F.xxhash64(*own) == F.col("hash")) & (F.concat_ws(" ", *own) == F.col("shingle"))
    return runs.join(F.broadcast(known) if small else known, same).select(*DOCUMENT, "words", "place", "shingle")


def window_places(docs: DataFrame, windows: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Every occurrence of ``windows`` in ``docs``: (``doc_id``, ``h``, ``start``, ``length``, ``window``), starts from 0."""
    distinct = windows.select("window", "length", "shingles").distinct()
    size = distinct.agg(F.count(F.lit(1)), F.collect_set(F.least("length", F.lit(shingle)))).first()
    small = size[0] <= BROADCAST_WORDS
    each = distinct.select("window", "length", F.size("shingles").alias("all"), F.posexplode("shingles").alias("offset", "shingle"))
    shingles = each.select("shingle").distinct()
    places = [shingle_places(docs, shingles, n, small) for n in sorted(size[1]) or [shingle]]
    places = stored(reduce(DataFrame.unionByName, places), "shingle-places")

    # A window whose shingles do not all occur is nowhere. Of the others the rarest shingle is looked up.
    seen = each.join(places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "shingle")
    rarest = seen.groupBy("window", "length", "all").agg(F.count(F.lit(1)).alias("found"), F.min(F.struct("n", "shingle", "offset")).alias("rare"))
    rarest = rarest.where("found = all").select("window", "length", "rare.shingle", "rare.offset")
    start = F.col("place") - F.col("offset")
    possible = places.join(F.broadcast(rarest) if small else rarest, "shingle").withColumn("start", start)
    possible = possible.where("start >= 0 and start + length <= words").select(*DOCUMENT, "start", "length", "window").distinct()

    # The shingles that lie side by side and the last one cover the window.
    own = F.least("length", F.lit(shingle))
    cover = F.array_union(F.sequence(F.lit(0), F.col("length") - own, own), F.array(F.col("length") - own))
    text = F.split("window", " ")
    parts = F.transform(cover, lambda k: F.struct((F.col("start") + k).alias("place"), F.array_join(F.slice(text, k + 1, own), " ").alias("shingle")))
    parts = possible.select("*", F.size(cover).alias("parts"), F.explode(parts).alias("part"))
    there = places.select(*[F.col(c).alias(f"_{c}") for c in (*DOCUMENT, "place", "shingle")]).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("h") == F.col("_h"))
    same &= (F.col("part.place") == F.col("_place")) & (F.col("part.shingle") == F.col("_shingle"))
    covered = parts.join(there, same).groupBy(*DOCUMENT, "start", "length", "window", "parts").agg(F.count(F.lit(1)).alias("met"))
    return covered.where("met = parts").select(*DOCUMENT, "start", "length", "window")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_words``, the words hit (``n_hit``) and the ``items`` found, as sorted text."""
    windows = stored(item_windows(items), "item-windows")
    found = stored(window_places(docs, windows), "window-places")
    before = Window.partitionBy(*DOCUMENT).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("start") + F.col("length")
    new = stop - F.greatest(F.col("start"), F.coalesce(F.max(stop).over(before), F.lit(0)))
    hits = found.withColumn("new", F.greatest(new, F.lit(0))).groupBy(*DOCUMENT).agg(F.sum("new").alias("n_hit"))
    of_items = found.select(*DOCUMENT, "window").join(windows.select("window", F.col("item_id").cast("string").alias("item")), "window")
    of_items = of_items.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_set("item")).alias("items"))
    both = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DOCUMENT]
    hits = hits.join(of_items.withColumnsRenamed({c: f"_{c}" for c in DOCUMENT}), both, "left").select(*DOCUMENT, "n_hit", "items")
    hits = hits.withColumnsRenamed({c: f"_{c}" for c in DOCUMENT})
    every = docs.select("doc_id", F.xxhash64("text").alias("h"), F.coalesce(F.size(words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    return every.join(hits, both, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` stands in texts of ``benchmark``, and in which."""
    found = contamination(read_spread(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
