"""Running many stored pattern searches against the phases in one pass.

A search asks for phases holding every wanted id as a whole list item, with
a stored pattern count of at least the number of wanted items. Each phase row
is unnested to its distinct pattern ids and equi-joined with the searches on
the search's first wanted id (its *anchor*); the full test then runs on each
candidate pair. A phase meets a search at most once this way, and no pair is
made that does not share the anchor.

The searches are broadcast when their number is below
:data:`BROADCAST_SEARCHES` (counted first). Above it, pattern ids are few and
hot, so both sides are salted: phase rows get one of :data:`SALTS` salts and
every search is copied once per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of searches that is broadcast to every task.
BROADCAST_SEARCHES = 100_000
# Salts for the shuffle join used above that.
SALTS = 64


def _contains_all(patterns: str, wanted: str):
    return F.forall(F.col(wanted), lambda w: F.array_contains(F.col(patterns), w))


def match_searches(phases: DataFrame, searches: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``(search_id, *keep)`` for every search and phase row that meets it.

    ``searches`` has ``search_id`` and ``wanted``; empty searches match
    nothing. Repeated phase rows give repeated results.
    """
    s = searches.where(F.size("wanted") > 0).select(
        "search_id", "wanted", F.col("wanted")[0].alias("_anchor")
    )
    cols = [*keep, "patterns", "npatterns"]
    p = phases.select(*cols, F.explode(F.array_distinct("patterns")).alias("_anchor"))
    if s.count() <= BROADCAST_SEARCHES:
        cand = p.join(F.broadcast(s), "_anchor")
    else:
        salt = F.pmod(F.xxhash64(*cols), F.lit(SALTS))
        p = p.withColumn("_salt", salt)
        s = s.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        cand = p.join(s, ["_anchor", "_salt"])
    hit = (F.col("npatterns") >= F.size("wanted")) & _contains_all("patterns", "wanted")
    return cand.where(hit).select("search_id", *keep)
