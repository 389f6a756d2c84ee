"""Rebuild conversations from messages that quote what they answer.

A line with ``>`` in front is quoted, and each further ``>`` is one level deeper.
A message answers the one it quotes most of at the first level. Whole texts, paragraphs
and sentences are compared, and, where there is a second level, the text together with
its own quotes. They are compared by hashes of their words, so rewrapped and respaced
quotes match, and so do parts with answers between them. Each message comes
out without its quotes, with its conversation and its place in the order of
answers, ready to be written as a chat turn.

Rules: ids ascend in the order of sending, and a message answers only earlier
ones; of several that hold the same passage, the latest. A message that quotes nothing, or
nothing known, starts a conversation. A null text is empty, and empty texts are
never matched. Rows that repeat an id count once, with the least role and text.
No messages give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasewise.llm.scratch import stored

# The line that mail programs put above a quote.
ATTRIBUTION = r"(?m)^[^>\n]{1,200} wrote:\s*$"
QUOTED_LINE = r"(?m)^[ \t]?>.*(\r?\n|$)"
SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])"


def own_words(text: Column) -> Column:
    """``text`` without quoted lines and the lines that introduce them."""
    unquoted = F.regexp_replace(text, QUOTED_LINE, F.lit(""))
    return F.regexp_replace(F.regexp_replace(unquoted, ATTRIBUTION, F.lit("")), r"^\s+|\s+$", F.lit(""))


def quoted(text: Column) -> Column:
    """The quoted lines of ``text``, one level up, with a blank line for each other line."""
    lines = F.regexp_replace(text, r"(?m)^(?![ \t]?>).*(\r?\n|$)", F.lit("\n"))
    return F.regexp_replace(lines, r"(?m)^[ \t]?> ?", F.lit(""))


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", F.lit(" ")))


def _passages(text: Column, whole: Column, context: Column) -> Column:
    """The hashes (``h``, ``g``) and lengths (``size``) of what can be quoted of ``text``.

    That is its own words as a ``whole``, alone and with the ``context`` it quotes,
    and each of its paragraphs and sentences.
    """
    parted = F.regexp_replace(F.regexp_replace(text, QUOTED_LINE, F.lit("\n")), ATTRIBUTION, F.lit("\n"))
    paragraphs = F.transform(F.split(parted, r"\n\s*\n"), _plain)
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, SENTENCE_END)))
    both = F.when((whole != "") & (context != ""), F.concat_ws("\n", whole, context)).otherwise("")
    passages = F.filter(F.array_distinct(F.concat(F.array(whole, both), paragraphs, sentences)), lambda p: p != "")
    return F.transform(passages, lambda p: F.struct(F.xxhash64(p).alias("h"), F.xxhash64(F.lit(1), p).alias("g"), F.length(p).alias("size")))


def answers(messages: DataFrame) -> DataFrame:
    """The message that each of ``messages`` (``id``, ``text``) answers: (``id``, ``parent``), answers only."""
    levels = messages.select("id", F.coalesce("text", F.lit("")).alias("t0")).withColumn("t1", quoted(F.col("t0")))
    levels = levels.withColumn("t2", quoted(F.col("t1")))
    words = levels.select("*", *[_plain(own_words(F.col(f"t{k}"))).alias(f"w{k}") for k in range(3)])
    own, quotes = (_passages(F.col(f"t{k}"), F.col(f"w{k}"), F.col(f"w{k + 1}")) for k in range(2))
    # Ids are cut into ranges, so that a passage in very many messages is searched in parts.
    ranges = words.select("id", own.alias("own"), quotes.alias("quotes")).repartitionByRange("id")
    ranges = stored(ranges.withColumn("range", F.spark_partition_id()), "passages")
    said = ranges.select("id", "range", F.explode("own").alias("p")).select("p.h", "p.g", "range", "id", F.col("id").alias("said"), F.lit(None).cast("int").alias("size"))
    asked = ranges.select("id", "range", F.explode("quotes").alias("p")).select("p.h", "p.g", "range", "id", F.lit(None).cast(said.schema["said"].dataType).alias("said"), "p.size")

    # The latest message before each quote: within its range, or else in an earlier one.
    before = Window.partitionBy("h", "g", "range").orderBy("id", F.col("said").isNotNull())
    near = said.unionByName(asked).withColumn("parent", F.last("said", ignorenulls=True).over(before))
    near = stored(near.where("size is not null").select("h", "g", "range", "id", "size", "parent"), "quotes")
    open_quotes = near.where("parent is null").drop("parent")
    latest = said.join(open_quotes.select("h", "g").distinct(), ["h", "g"], "left_semi").select("h", "g", "range", "said")
    latest = latest.unionByName(open_quotes.select("h", "g", "range"), allowMissingColumns=True).groupBy("h", "g", "range").agg(F.max("said").alias("said"))
    earlier = Window.partitionBy("h", "g").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.select("h", "g", "range", F.last("said", ignorenulls=True).over(earlier).alias("parent")).where("parent is not null")
    found = near.where("parent is not null").unionByName(open_quotes.join(latest, ["h", "g", "range"]))
    matches = found.groupBy("id", "parent").agg(F.sum("size").alias("size"))
    return matches.groupBy("id").agg(F.max(F.struct("size", "parent")).alias("best")).select("id", "best.parent")


def conversation_order(links: DataFrame) -> DataFrame:
    """Per ``id`` of ``links`` (``id``, ``parent``): its parent, the start of its conversation, and its depth.

    Each round doubles how far every message looks up, so a conversation of a
    thousand turns takes ten rounds. Messages that see the start are done.
    """
    looking = stored(links.select("id", "parent", F.col("parent").alias("start"), F.lit(1).cast("long").alias("depth")), "answers")
    done = looking.limit(0)
    while not looking.isEmpty():
        above = looking.select(F.col("id").alias("start"), F.col("start").alias("higher"), F.col("depth").alias("more"))
        # Those that are done are seen from below as well.
        known = above.unionByName(done.select(F.col("id").alias("start"), F.col("start").alias("higher"), F.col("depth").alias("more")))
        seen = stored(looking.join(known, "start", "left"), "answers")
        done = done.unionByName(seen.where("higher is null").select("id", "parent", "start", "depth"))
        looking = seen.where("higher is not null").select("id", "parent", F.col("higher").alias("start"), (F.col("depth") + F.col("more")).alias("depth"))
    return done


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (``id``, ``role``, ``text``) by answers and drop their quotes.

    ``conversation`` is the id of the message that started it, ``turn`` the
    number of answers up to it, and ``chat`` the turn as JSON with ``role`` and
    ``content``. Sort by ``conversation``, ``turn`` and ``id`` to read them.
    """
    content = F.struct("role", F.coalesce("text", F.lit("")).alias("text"))
    once = messages.groupBy("id").agg(F.min(content).alias("m")).select("id", "m.role", "m.text")
    once = stored(once, "messages")
    order = conversation_order(answers(once))
    turns = once.select("id", "role", own_words(F.col("text")).alias("content")).join(order, "id", "left")
    return turns.select(
        F.coalesce("start", "id").alias("conversation"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("turn"),
        "id",
        "parent",
        F.to_json(F.struct("role", "content")).alias("chat"),
    )
